"""Onboard new sources into a Parquet data warehouse and load them incrementally with PySpark."""

__version__ = "0.1.0"
