"""Readers: delimited text, Parquet, ORC, JSON, catalog tables and JDBC."""
