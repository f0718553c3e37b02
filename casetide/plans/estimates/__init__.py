"""Approximate queries over stored sketches."""
