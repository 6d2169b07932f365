"""Filmloom: Spark ingestion, models, data quality checks and history for a movie catalogue."""

__version__ = "0.1.0"
