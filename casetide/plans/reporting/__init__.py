"""Aggregate reports and breakdowns of the cleaned case list."""
