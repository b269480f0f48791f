"""Warehouse, reports and recommendations for a short-term rental marketplace, built on Spark and Parquet."""

__version__ = "0.1.0"
