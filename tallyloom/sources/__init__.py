"""Readers and writers for Parquet, delimited text, databases and web pages."""
