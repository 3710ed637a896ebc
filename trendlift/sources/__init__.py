"""Readers and writers for the warehouse, Parquet tables, the taxonomy and the trend store."""
