"""Readers and writers for Parquet tables, CSV exports, the warehouse and keyed tables."""
