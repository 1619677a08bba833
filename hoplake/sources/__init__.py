"""Readers and writers: HTTP, raw JSON, partitioned Parquet, JDBC and shared scratch space."""
