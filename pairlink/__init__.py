"""Supervised link prediction for citation graphs, on Spark DataFrames."""

__version__ = "0.1.0"
