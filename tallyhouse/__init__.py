"""Tallyhouse turns raw operational tables into validated ledgers and business reports on Spark."""

__version__ = "0.1.0"
