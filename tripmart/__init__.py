"""Taxi trip analytics on Spark: ingestion, profiling, cleaning, modelling, star schema loading and reporting."""

__version__ = "0.1.0"
