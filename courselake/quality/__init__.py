"""Data quality audits for source responses and raw tables."""
