"""Streaming jobs run against the archived topic."""
