"""Marketplace analytics, review sentiment and product recommendations on Apache Spark."""

__version__ = "0.1.0"
