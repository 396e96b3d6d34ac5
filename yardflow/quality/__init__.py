"""Data quality checks for the extracts and audits of the mart metrics."""
