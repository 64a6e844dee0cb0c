"""Churn and retention analytics for monthly account activity, built on Spark DataFrames."""

__version__ = "0.1.0"
