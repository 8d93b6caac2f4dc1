"""Schema definitions and Parquet I/O for any Hadoop-compatible storage."""
