"""Schemas, readers and writers: Parquet, CSV, JSON, JDBC and keyed tables."""
