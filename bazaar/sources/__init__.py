"""Readers and writers: Parquet tables, count files, CSV, nested orders, sensor folders."""
