"""Workforce reporting over effective-dated personnel transactions, on Spark."""

__version__ = "0.1.0"
