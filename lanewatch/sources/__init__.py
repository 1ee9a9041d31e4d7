"""Readers and writers for raw exports, staged CSV files, the Parquet store and SQL databases."""
