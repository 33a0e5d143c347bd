"""Runnable jobs. Each public job takes (spark, data_dir) where data_dir holds the input
tables as Parquet (call_feed_lines, incident_store, export_objects, prior_call_types) and
returns a DataFrame."""
