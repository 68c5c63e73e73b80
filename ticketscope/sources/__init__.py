"""Readers and writers: Parquet folders, catalog tables, CSV files, relational databases."""
