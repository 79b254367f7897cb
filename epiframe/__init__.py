"""Outbreak analytics on Spark: staging, mortality, infection, recovery, series and drill-down reports."""

__version__ = "0.1.0"
