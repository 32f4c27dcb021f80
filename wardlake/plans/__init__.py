"""Batch jobs: ingestion, transformation, the full-year pipeline, history tables and lake maintenance."""
