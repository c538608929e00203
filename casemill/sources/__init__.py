"""Readers and writers for feeds, CSV exports, keyed Parquet tables and relational databases."""
