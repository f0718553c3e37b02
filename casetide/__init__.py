"""PySpark batch and streaming analytics for epidemic case reports."""

from casetide.operators.cleaning import clean_cases
from casetide.rules import DEFAULT_RULES, LENIENT_RULES, CleaningRules, Vocabulary

__all__ = [
    "DEFAULT_RULES",
    "LENIENT_RULES",
    "CleaningRules",
    "Vocabulary",
    "clean_cases",
]
