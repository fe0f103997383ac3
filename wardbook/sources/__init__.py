"""Readers and writers: Parquet extracts, CSV deliveries, published tables and databases."""
