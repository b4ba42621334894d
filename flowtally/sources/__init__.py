"""Readers and writers: parquet tables, message topics and versioned table folders."""
