"""Readers: Parquet tables by name and CSV exports, as files or as tables of text lines."""
