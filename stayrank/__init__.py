"""Spark-based lodging recommender that builds ranked lists from a listing catalogue and booking history."""

__version__ = "0.1.0"
