"""Epidemiological rates, epidemic curves and delay distributions."""
