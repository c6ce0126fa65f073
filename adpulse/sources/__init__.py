"""Readers: Parquet tables, message topics, text folders and JDBC tables."""
