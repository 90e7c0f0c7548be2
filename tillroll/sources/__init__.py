"""Readers and writers: Parquet landing tables, CSV, JDBC and stored marts."""
