"""Audits of raw input batches: data quality issues and how a load would handle the data."""
