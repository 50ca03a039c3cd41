"""Readers and writers for source extracts, published Parquet tables, CSV files and sample data."""
