"""Profit-and-loss analytics for proof-of-work mining fleets, on Apache Spark."""

__version__ = "0.1.0"
