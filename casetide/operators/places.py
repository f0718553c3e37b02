"""Match reported codes and place names against the municipal register.

Each operator first reduces its input to distinct places, so matching runs once per spelling
rather than once per case.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import case_count
from casetide.functions.columns import all_not_null, first_matching_condition_name
from casetide.functions.text import normalize_name, zero_pad
from casetide.operators.skew import join_lookup
from casetide.schemas import PLACE_FIELDS
from casetide.workspace import materialize

DEPARTMENT_CODE_WIDTH = 2
MUNICIPALITY_CODE_WIDTH = 5

# Maps the place columns of a clean case to the corresponding register columns.
REGISTER_COLUMNS = {
    "cod_departamento": "cod_departamento",
    "departamento": "nom_departamento",
    "ciudad_municipio": "cod_municipio",
    "municipio": "nom_municipio",
}


def audit_place_codes(raw_cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Label each reported combination of codes and municipality name with its most severe error."""
    places = raw_cases.groupBy(
        "departamento", "ciudad_municipio", "ciudad_municipio_nom"
    ).agg(case_count())
    department = F.col("departamento")
    municipality = F.col("ciudad_municipio")
    padded_department = zero_pad(department, DEPARTMENT_CODE_WIDTH)
    padded_municipality = zero_pad(municipality, MUNICIPALITY_CODE_WIDTH)
    error_conditions = {
        "no_code": municipality.isNull(),
        "unknown_code": F.col("cod_municipio").isNull(),
        "wrong_department": ~padded_department.eqNullSafe(F.col("cod_departamento")),
        "name_differs": ~F.col("ciudad_municipio_nom").eqNullSafe(
            F.col("nom_municipio")
        ),
        "zero_lost": (padded_department != department)
        | (padded_municipality != municipality),
    }
    return places.join(
        municipalities, padded_municipality == F.col("cod_municipio"), "left"
    ).select(
        department,
        municipality,
        "ciudad_municipio_nom",
        "cod_municipio",
        first_matching_condition_name(error_conditions, otherwise="ok").alias(
            "verdict"
        ),
        "cases",
    )


def _bounded_edit_distance(
    reported_col: str, official_col: str, max_edits: int
) -> Column:
    """Return the Levenshtein distance between two columns, or null if it exceeds ``max_edits``."""
    return F.nullif(F.levenshtein(reported_col, official_col, max_edits), F.lit(-1))


def _fuzzy_matches(places: DataFrame, register: DataFrame, max_edits: int) -> DataFrame:
    """Join each place to every register entry within an edit distance of ``max_edits``.

    Candidates are pruned in two steps without losing any match: first to departments with a close
    enough name length and edit distance, then to the municipalities of those departments.
    """
    length = F.length("official_department")
    departments = (
        register.select("official_department")
        .distinct()
        .withColumn(
            "length", F.explode(F.sequence(length - max_edits, length + max_edits))
        )
    )
    department_edits = _bounded_edit_distance(
        "department", "official_department", max_edits
    )
    municipality_edits = _bounded_edit_distance(
        "municipality", "official_municipality", max_edits
    )
    return (
        places.join(departments, F.length("department") == F.col("length"))
        .filter(department_edits.isNotNull())
        .withColumn("edits", department_edits)
        .join(register, "official_department")
        .withColumn("edits", F.col("edits") + municipality_edits)
        .filter(F.col("edits") <= max_edits)
    )


def resolve_places(
    events: DataFrame, municipalities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the official code for each pair of department and municipality names in ``events``.

    Matching ignores case, accents and surrounding spaces, and allows up to ``max_edits`` edits
    across both names. A code is assigned only when the closest register entry is unique.
    """
    department, municipality = map(F.col, PLACE_FIELDS)
    places = materialize(
        events.filter(all_not_null(*PLACE_FIELDS))
        .groupBy(*PLACE_FIELDS)
        .agg(F.count("*").alias("messages"))
        .withColumns(
            {
                "department": normalize_name(department),
                "municipality": normalize_name(municipality),
            }
        )
    )
    register = materialize(
        municipalities.select(
            "cod_municipio",
            normalize_name(F.col("nom_departamento")).alias("official_department"),
            normalize_name(F.col("nom_municipio")).alias("official_municipality"),
        )
    )
    best_matches = (
        _fuzzy_matches(places, register, max_edits)
        .withColumn(
            "rank", F.rank().over(Window.partitionBy(*PLACE_FIELDS).orderBy("edits"))
        )
        .filter(F.col("rank") == 1)
        .groupBy(*PLACE_FIELDS)
        .agg(
            F.when(F.count("*") == 1, F.min("cod_municipio")).alias("cod_municipio"),
            F.min("edits").alias("edits"),
            F.count("*").cast("int").alias("candidates"),
        )
    )
    return (
        places.select(*PLACE_FIELDS, "messages")
        .join(best_matches, list(PLACE_FIELDS), "left")
        .fillna(0, ["candidates"])
    )


def _match_register_entries(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the ``official`` register entry and match type for each matched ``written`` place."""
    name_cols = dict(
        zip(PLACE_FIELDS, map(F.col, ["written.departamento", "written.municipio"]))
    )
    with_names = places.withColumns(name_cols)
    name_matches = resolve_places(with_names, municipalities).withColumnRenamed(
        "cod_municipio", "by_names"
    )
    valid_codes = municipalities.select(F.col("cod_municipio").alias("by_code"))
    padded_code = zero_pad(F.col("written.ciudad_municipio"), MUNICIPALITY_CODE_WIDTH)
    match_types = {
        "code_and_names": F.col("by_names") == F.col("by_code"),
        "names_against_code": F.col("by_names") != F.col("by_code"),
        "names": all_not_null("by_names"),
    }
    return (
        with_names.join(name_matches, list(PLACE_FIELDS))
        .join(valid_codes, padded_code == F.col("by_code"), "left")
        .withColumn("cod_municipio", F.coalesce("by_names", "by_code"))
        .join(municipalities, "cod_municipio")
        .select(
            "written",
            F.struct(*REGISTER_COLUMNS.values()).alias("official"),
            first_matching_condition_name(match_types, otherwise="code").alias(
                "located_by"
            ),
        )
    )


def with_official_places(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Standardize clean cases to the register's codes and names, so each place has one spelling.

    Cases are matched on both names, as in `resolve_places`, falling back to the municipality code.
    Names take precedence because a mistyped code is often another valid code. ``located_by`` holds
    the match type; it is null for unmatched cases, which keep their reported values.
    """
    keyed = cases.withColumn(
        "written", F.struct("ciudad_municipio", "departamento", "municipio")
    )
    matches = _match_register_entries(
        materialize(keyed.select("written").distinct()), municipalities
    )
    corrected_cols = {
        name: F.coalesce(F.col("official")[register_col], name)
        for name, register_col in REGISTER_COLUMNS.items()
    }
    standardized = join_lookup(keyed, matches, ["written"]).withColumns(corrected_cols)
    return standardized.select(*cases.columns, "located_by")
