"""Load, validate, warehouse and analyse annual corporate income-tax filings on Spark."""

__version__ = "0.1.0"
