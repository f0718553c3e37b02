"""Column expressions for case labels, age bands and outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.functions.columns import map_lookup
from casetide.rules import DEFAULT_RULES, Vocabulary

# Clinical severity levels, from least to most severe.
SEVERITIES = ("Leve", "Moderado", "Grave", "Fallecido")

AGE_BAND_YEARS = 10
MAX_AGE_BAND = 80
MAX_PLAUSIBLE_AGE = 120


def recode(label: Column, vocabulary: Vocabulary) -> Column:
    """Map ``label`` to its canonical value, using the fallback for unknown spellings and nulls."""
    mapping = {
        spelling.upper(): canonical
        for spelling, canonical in vocabulary.spellings.items()
    }
    return F.coalesce(map_lookup(mapping, F.upper(label)), F.lit(vocabulary.fallback))


def standardize_label(col_name: str) -> Column:
    """Recode a column using its default vocabulary."""
    return recode(F.col(col_name), DEFAULT_RULES.vocabularies[col_name])


def is_severe() -> Column:
    """Return whether an event reports a severe or fatal condition."""
    return standardize_label("estado").isin("Grave", "Fallecido")


def age_band() -> Column:
    """Return the census age band's lower bound, clamping out-of-range ages to the nearest band."""
    lower_bound = F.floor(F.col("edad_anios") / AGE_BAND_YEARS) * AGE_BAND_YEARS
    return F.least(F.greatest(lower_bound, F.lit(0)), F.lit(MAX_AGE_BAND)).cast("int")


def has_plausible_age() -> Column:
    """Return whether a clean case's age is between 0 and ``MAX_PLAUSIBLE_AGE``."""
    return F.col("edad_anios").between(0, MAX_PLAUSIBLE_AGE)


def died() -> Column:
    """Return whether a clean case ended in death from the disease."""
    return F.col("recuperado") == "Fallecido"


def is_recovered() -> Column:
    """Return whether a clean case ended in recovery."""
    return F.col("recuperado") == "Recuperado"


def is_closed() -> Column:
    """Return whether a clean case ended in death or recovery."""
    return died() | is_recovered()


def is_imported() -> Column:
    """Return whether a clean case was infected abroad."""
    return F.col("tipo_contagio") == "Importado"


def is_minority() -> Column:
    """Return whether a clean case belongs to an ethnic minority (codes 1 to 5)."""
    return F.col("cod_etnia").between(1, 5)


def case_count() -> Column:
    """Count the rows in each group, aliased as ``cases``."""
    return F.count("*").alias("cases")


def death_count() -> Column:
    """Count the fatal cases in each group, aliased as ``deaths``."""
    return F.count_if(died()).alias("deaths")
