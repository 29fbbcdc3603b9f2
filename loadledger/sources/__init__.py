"""Data sources and sinks: Parquet logs, text exports, databases and output tables."""
