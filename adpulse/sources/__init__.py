"""Readers: Parquet tables, raw log text, report files and the area lookup."""
