"""Parquet scans and sinks, landed-file audit and scans, table paths and shared work folders."""
