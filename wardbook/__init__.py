"""Spark ETL and analytics for loading raw clinic records into an audited star schema."""

__version__ = "0.1.0"
