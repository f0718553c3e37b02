"""Incremental case updates from subsequent extracts."""
