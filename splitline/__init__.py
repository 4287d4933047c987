"""Spark pipelines for marathon results and split times, from saved result pages to models and reports."""

__version__ = "0.1.0"
