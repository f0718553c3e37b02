"""Readers and writers: CSV extracts, Parquet tables, topics and the console."""
