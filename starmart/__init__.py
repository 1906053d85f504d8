"""Starmart: load flat transaction files into a validated star schema on Spark and report on it."""

__version__ = "0.1.0"
