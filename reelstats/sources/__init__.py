"""Readers and writers: Parquet tables, CSV deliveries, result folders and versioned tables."""
