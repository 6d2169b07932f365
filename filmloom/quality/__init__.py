"""Declarative data quality checks and source data audits."""
