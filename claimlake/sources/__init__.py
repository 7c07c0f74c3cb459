"""Data sources and storage: extracts, CSV files, Parquet tables and databases."""
