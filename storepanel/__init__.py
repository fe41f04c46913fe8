"""Spark jobs that load, explore and forecast the daily sales of a retail chain."""

__version__ = "0.1.0"
