"""Spatial analysis of the epidemic."""
