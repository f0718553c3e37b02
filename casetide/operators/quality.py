"""Data quality checks for the case list: column profiles, labels, dates and consistency rules."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.cases import died, has_plausible_age, recode, is_recovered
from casetide.functions.columns import any_of, sum_where
from casetide.functions.dates import parse_date
from casetide.functions.text import is_blank
from casetide.rules import DEFAULT_RULES, CleaningRules
from casetide.schemas import EVENT_DATE_FIELDS, RAW_NAMES
from casetide.workspace import materialize


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and exact distinct counts, max length and mode.

    All columns are cast to string and profiled in a single scan.
    """
    string_values = F.array(*(F.col(name).cast("string") for name in df.columns))
    frequencies = (
        df.select(F.posexplode(string_values).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .count()
    )
    value = F.col("value")
    mode_sort_key = F.when(value.isNotNull(), F.struct(-F.col("count"), value))
    profiles = frequencies.groupBy("column_no").agg(
        sum_where(value.isNull(), "count").alias("null_rows"),
        sum_where(is_blank(value), "count").alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        F.min_by(value, mode_sort_key).alias("top_value"),
        F.max(F.when(value.isNotNull(), F.col("count"))).alias("top_rows"),
    )
    col_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "column_no", "column_name"
    )
    return (
        col_names.join(profiles, "column_no", "left")
        .fillna(0, ["null_rows", "blank_rows", "distinct_values", "top_rows"])
        .drop("column_no")
    )


def _union_origins(
    origins: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("origin"), *columns) for name, df in origins.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def unmapped_labels(
    origins: Mapping[str, DataFrame], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw labels that ``rules`` map to a fallback, with their frequency per origin.

    ``origins`` maps source names to DataFrames of raw cases or events. ``fixed_by_trim`` flags
    labels that are unmapped only because of leading or trailing spaces.
    """
    vocabularies = {
        RAW_NAMES.get(name, name): vocab for name, vocab in rules.vocabularies.items()
    }
    labels = _union_origins(origins, list(vocabularies))
    label_counts = materialize(labels.groupBy("origin", *vocabularies).count())
    totals = label_counts.groupBy("origin").agg(F.sum("count").alias("rows"))

    def is_unmapped(label: Column) -> Column:
        return any_of(
            (F.col("column_name") == name) & (recode(label, vocab) == vocab.fallback)
            for name, vocab in vocabularies.items()
        )

    raw_value = F.col("raw_value")
    trimmed = F.trim("raw_value")
    return (
        label_counts.unpivot(
            ["origin", "count"], list(vocabularies), "column_name", "raw_value"
        )
        .filter(
            raw_value.isNotNull()
            & is_unmapped(trimmed if rules.trim_labels else raw_value)
        )
        .groupBy("origin", "column_name", "raw_value")
        .agg(F.sum("count").alias("occurrences"))
        .join(totals, "origin")
        .withColumns(
            {
                "share": F.col("occurrences") / F.col("rows"),
                "fixed_by_trim": ~is_unmapped(trimmed),
            }
        )
        .drop("rows")
    )


def unreadable_dates(
    origins: Mapping[str, DataFrame], fallback_formats: Sequence[str]
) -> DataFrame:
    """Count the date strings that cleaning cannot parse, by origin, column and ``shape``.

    ``shape`` masks each digit as ``9`` and each word as ``a``, giving one row per format.
    ``recoverable`` counts the values that ``fallback_formats`` would parse.
    """
    text = F.col("text")
    shape = F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), r"\p{L}{2,}", "a")
    return (
        _union_origins(origins, EVENT_DATE_FIELDS)
        .unpivot("origin", list(EVENT_DATE_FIELDS), "column_name", "text")
        .filter(text.isNotNull() & parse_date(text).isNull())
        .groupBy("origin", "column_name", "text")
        .count()
        .groupBy("origin", "column_name", shape.alias("shape"))
        .agg(
            F.min(text).alias("example"),
            F.sum("count").alias("occurrences"),
            sum_where(parse_date(text, fallback_formats).isNotNull(), "count").alias(
                "recoverable"
            ),
        )
    )


def consistency_violations(cases: DataFrame) -> DataFrame:
    """Return one row per clean case and ``broken_rule``, for its department to correct."""
    onset_date = F.col("fecha_inicio_sintomas")
    report_date = F.col("fecha_reporte")
    death_date = F.col("fecha_muerte")
    recovery_date = F.col("fecha_recuperado")
    rules = {
        "onset_after_report": onset_date > report_date,
        "diagnosis_after_report": F.col("fecha_diagnostico") > report_date,
        "death_before_onset": death_date < onset_date,
        "recovery_before_onset": recovery_date < onset_date,
        "death_without_date": died() & death_date.isNull(),
        "recovery_without_date": is_recovered() & recovery_date.isNull(),
        "death_labels_disagree": died() != (F.col("estado") == "Fallecido"),
        "age_out_of_range": ~has_plausible_age(),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return cases.select(
        "id_de_caso",
        "departamento",
        "fecha_reporte",
        F.explode(violations).alias("broken_rule"),
    ).filter(F.col("broken_rule").isNotNull())
