"""Tillwright turns messy retail transaction extracts into validated reporting tables on Spark."""

__version__ = "0.1.0"
