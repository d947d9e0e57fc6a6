"""Migrate open purchase-order receipts from a legacy ERP to a new one using Spark."""

__version__ = "0.1.0"
