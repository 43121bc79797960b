"""Spark ETL and analytics for a shop's sales and customer retention marts."""

__version__ = "0.1.0"
