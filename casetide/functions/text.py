"""String expressions for codes and place names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_pad(code: Column, width: int) -> Column:
    """Restore leading zeros dropped by spreadsheets, without truncating codes over ``width``."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_name(name: Column) -> Column:
    """Strip accents from a name, then uppercase and trim it.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names to
    limit the overhead.
    """

    @F.pandas_udf("string")
    def strip_accents(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD").map(
            lambda text: "".join(
                c for c in text if not unicodedata.category(c).startswith("M")
            ),
            na_action="ignore",
        )

    return F.trim(F.upper(strip_accents(name)))
