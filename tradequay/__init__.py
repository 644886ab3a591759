"""A daily data warehouse for cross-border e-commerce, built on Spark DataFrames."""

__version__ = "0.1.0"
