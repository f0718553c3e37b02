"""Individual cleaning steps, for inspecting the effect of each rule on the case list."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.batch import PREVIEW_ROWS
from casetide.operators import cleaning, reports
from casetide.plans.inputs import read_clean_cases
from casetide.rules import DEFAULT_RULES
from casetide.schemas import CLEAN_COLUMNS
from casetide.sources.tables import read_input


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the case list before cleaning."""
    return read_input(spark, data_dir, "raw_cases").agg(F.count("*").alias("rows_in"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw columns to their clean names, leaving values unchanged."""
    return cleaning.rename_columns(read_input(spark, data_dir, "raw_cases"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns and parse the six date columns from strings."""
    return cleaning.parse_dates(rename_columns(spark, data_dir))


def normalize_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns and normalize sex labels."""
    return cleaning.normalize_labels(rename_columns(spark, data_dir), columns=["sexo"])


def normalize_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns and normalize clinical severity labels."""
    return cleaning.normalize_labels(
        rename_columns(spark, data_dir), columns=["estado"]
    )


def normalize_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns and normalize outcome labels."""
    return cleaning.normalize_labels(
        rename_columns(spark, data_dir), columns=["recuperado"]
    )


def normalize_contagion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns and normalize infection source labels."""
    return cleaning.normalize_labels(
        rename_columns(spark, data_dir), columns=["tipo_contagio"]
    )


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns and normalize care location labels."""
    return cleaning.normalize_labels(
        rename_columns(spark, data_dir), columns=["ubicacion"]
    )


def age_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns and replace the age and age unit columns with age in years."""
    return cleaning.drop_age_inputs(
        cleaning.age_in_years(rename_columns(spark, data_dir))
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with missing required values, without normalizing labels."""
    required = tuple(
        c for c in DEFAULT_RULES.required if c not in DEFAULT_RULES.vocabularies
    )
    typed_df = cleaning.parse_dates(age_in_years(spark, data_dir))
    return cleaning.drop_incomplete(typed_df, replace(DEFAULT_RULES, required=required))


def with_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report year and month to the cleaned cases."""
    return reports.with_report_month(read_clean_cases(spark, data_dir))


def preview_cases(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of the most recently reported cleaned cases."""
    return (
        read_clean_cases(spark, data_dir)
        .orderBy(*map(F.desc_nulls_last, CLEAN_COLUMNS))
        .limit(rows)
    )
