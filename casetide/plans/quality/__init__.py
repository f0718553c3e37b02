"""Data quality audits of the case list, extracts and topic."""
