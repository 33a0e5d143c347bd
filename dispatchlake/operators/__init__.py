"""DataFrame -> DataFrame building blocks of the ingest, analysis and export jobs."""
