"""Data quality checks that gate a run, and audits that trace the data from source to marts."""
