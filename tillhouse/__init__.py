"""Retail analytics on Spark: from CSV invoice lines to cleaned tables, marts and models."""

__version__ = "0.1.0"
