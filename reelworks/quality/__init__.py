"""Data quality audits for API responses, landed files and stored tables."""
