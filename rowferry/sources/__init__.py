"""Data sources and sinks: Parquet directories, catalog tables, SQL databases and CSV files."""
