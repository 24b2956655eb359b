"""Marketplace analytics on Spark: CSV exports to staging, clean tables, a star schema and reports."""

__version__ = "0.1.0"
