"""Readers and writers: text formats, Parquet tables and committed snapshots."""
