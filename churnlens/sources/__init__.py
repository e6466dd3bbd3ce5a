"""Readers and writers: Parquet source tables, CSV datasets, snapshot stores and catalog tables."""
