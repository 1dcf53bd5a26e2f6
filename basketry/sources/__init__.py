"""Readers and writers: Parquet tables, CSV drop files, CSV and snapshot sinks."""
