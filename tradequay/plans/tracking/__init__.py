"""Carrier scan cleaning, tracking analysis and data quality checks."""
