"""Data validation, training, scoring and monitoring on Spark for a home valuation service."""

__version__ = "0.2.0"
