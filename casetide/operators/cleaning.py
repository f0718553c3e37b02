"""Cleaning transformations for raw case records.

Every step is a projection or a filter, so cleaning needs no shuffle and works on both batch and
streaming DataFrames. Extra columns, such as a line number, pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.cases import recode
from casetide.functions.columns import (
    all_not_null,
    any_of,
    evaluate_once,
    map_lookup,
    matching_condition_names,
)
from casetide.functions.dates import parse_date
from casetide.rules import DEFAULT_RULES, CleaningRules
from casetide.schemas import AGE_INPUTS, CLEAN_NAMES, DATE_COLUMNS


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename columns to their clean names in a single step, so that renames cannot cascade."""
    return raw.toDF(*(CLEAN_NAMES.get(name, name) for name in raw.columns))


def parse_dates(cases: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse the six date columns from strings. Invalid dates become null."""
    return cases.withColumns(
        {name: parse_date(F.col(name), rules.date_layouts) for name in DATE_COLUMNS}
    )


def normalize_labels(
    cases: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Standardise the labels for sex, severity, outcome, infection source and care location.

    Pass ``columns`` to standardise only a subset of them.
    """

    def normalize_column(name: str) -> Column:
        return recode(
            F.trim(name) if rules.trim_labels else F.col(name), rules.vocabularies[name]
        )

    return cases.withColumns(
        {name: normalize_column(name) for name in columns or rules.vocabularies}
    )


def age_in_years(cases: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``edad_anios``, the unrounded age in years."""
    units_per_year = F.coalesce(
        map_lookup(rules.units_per_year, F.col("unidad_medida")), F.lit(1)
    )
    return cases.withColumn("edad_anios", F.col("edad") / units_per_year)


def drop_age_inputs(cases: DataFrame) -> DataFrame:
    """Drop the raw age and age unit columns, which ``edad_anios`` replaces."""
    return cases.drop(*AGE_INPUTS)


def drop_incomplete(
    cases: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows with a null in any required column. Blank strings are not treated as null."""
    for name in rules.required:
        if name in DATE_COLUMNS:
            cases = cases.withColumn(name, evaluate_once(F.col(name)))
    return cases.filter(all_not_null(*rules.required))


def standardize(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Standardise column names, types and labels of case records or events, keeping all rows."""
    normalized = normalize_labels(parse_dates(rename_columns(raw), rules), rules)
    return drop_age_inputs(age_in_years(normalized, rules))


def clean_cases(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Standardise raw cases and drop rows missing required values. Does not deduplicate."""
    return drop_incomplete(standardize(raw, rules), rules)


def _drop_reasons() -> dict[str, Column]:
    raw_report_date = F.col("fecha_reporte_web")
    return {
        "no_report_date": raw_report_date.isNull(),
        "bad_report_date": raw_report_date.isNotNull()
        & parse_date(raw_report_date).isNull(),
        "no_department": F.col("departamento_nom").isNull(),
        "no_municipality": F.col("ciudad_municipio_nom").isNull(),
        "no_age": F.col("edad").isNull(),
    }


def rejected_cases(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by the default rules, unchanged, with a ``reasons`` array."""
    reasons = _drop_reasons()
    return raw.filter(any_of(reasons.values())).withColumn(
        "reasons", matching_condition_names(reasons)
    )


def cleaning_audit(rejected: DataFrame, input_count: int) -> DataFrame:
    """Return a one-row summary of input, dropped and kept rows, with counts per rejection reason.

    A rejected row counts once in ``rows_dropped`` and once under each of its reasons.
    """
    total = F.lit(input_count).cast("bigint")
    return rejected.agg(
        total.alias("rows_in"),
        F.count("*").alias("rows_dropped"),
        (total - F.count("*")).alias("rows_kept"),
        *(
            F.count_if(F.array_contains("reasons", name)).alias(name)
            for name in _drop_reasons()
        ),
    )
