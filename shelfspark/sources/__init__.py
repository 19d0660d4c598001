"""Readers and writers for Parquet tables, JSON Lines, CSV files, the saved model and incremental tables."""
