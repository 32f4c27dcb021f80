"""Municipal open data on Spark: yearly ingestion, staging, ZIP-level marts and downstream reports."""

__version__ = "0.1.0"
