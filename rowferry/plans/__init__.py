"""Jobs configured for a warehouse database stored as a folder of Parquet tables.

Each plan takes a SparkSession and the folder path, and returns a DataFrame. Plans that write use
sandbox copies (see ``rehearsal``) and return the written data, so they are safe on production data.

Each module has a ``<module>_sql`` counterpart with independent DuckDB reference queries over views
named after the tables. The tests compare each plan's output with its reference query.
"""
