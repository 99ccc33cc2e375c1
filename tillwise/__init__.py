"""Retail purchase analytics on Spark: sales data cleaning, repeat-buyer models and product recommendations."""

__version__ = "0.1.0"
