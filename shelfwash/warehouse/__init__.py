"""Partitioned, clustered Parquet tables in the session's catalog."""
