"""Readers and writers: typed Parquet tables, XML dump lines, CSV and a versioned table store."""
