"""Readers and writers: Parquet tables, delimited files, zip archives, CSV results and versioned tables."""
