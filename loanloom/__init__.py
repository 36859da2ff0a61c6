"""A monthly feature store for consumer lending, built on PySpark."""

__version__ = "0.1.0"
