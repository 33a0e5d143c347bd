"""dispatchlake: distributed ingest, analysis and export of emergency-call records.

The library turns raw dispatch feeds (comma-separated lines with positional fields)
into a keyed calls table, ranks call types, and exports each day's fire calls as a
JSON document, with reports and quality checks around those three flows. Every job
is a Spark DataFrame plan built from Spark's own functions.

Layout:
    functions  column expressions (field split, label cleansing, fire test, day key, JSON)
    sources    readers and writers for feeds, tables and exported documents
    operators  DataFrame -> DataFrame building blocks
    plans      runnable jobs taking (spark, data_dir)
    streaming  Structured Streaming versions of the ingest and its derived outputs
"""

__version__ = "0.1.0"
