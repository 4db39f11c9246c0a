"""Readers and writers: parquet tables, tester exports, fetched reports."""
