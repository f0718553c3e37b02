"""Structured Streaming jobs that consume the case report topic."""
