"""Jobs that report data quality issues to data producers and pipeline maintainers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import deliveries, places, quality
from casetide.plans.inputs import read_archived_events, read_clean_cases, register
from casetide.rules import DEFAULT_RULES, LENIENT_RULES
from casetide.schemas import CASE_ID, EVENT_DATE_FIELDS, RAW_NAMES
from casetide.sources.tables import read_input


def validate_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV extract for an invalid header, wrong field counts and unparseable integers."""
    return deliveries.validate_case_files(
        read_input(spark, data_dir, "case_file_lines")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw case list."""
    return quality.column_profile(read_input(spark, data_dir, "raw_cases"))


def _read_list_and_topic(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "list": read_input(spark, data_dir, "raw_cases"),
        "topic": read_archived_events(spark, data_dir, fields),
    }


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels in the case list and topic that fall back to "unknown" during cleaning."""
    label_columns = [RAW_NAMES.get(name, name) for name in DEFAULT_RULES.vocabularies]
    return quality.unmapped_labels(_read_list_and_topic(spark, data_dir, label_columns))


def unreadable_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable date formats and how many values the lenient rules would recover."""
    sources = _read_list_and_topic(spark, data_dir, EVENT_DATE_FIELDS)
    return quality.unreadable_dates(sources, LENIENT_RULES.date_layouts)


def case_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned cases with inconsistent dates, age or outcome."""
    return quality.consistency_violations(read_clean_cases(spark, data_dir))


def place_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw place codes and names against the municipality reference table."""
    raw_df = read_input(spark, data_dir, "raw_cases")
    return places.audit_place_codes(raw_df, register(spark, data_dir))


def topic_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, missing, invalid and late messages per partition and hour."""
    return deliveries.topic_health(read_input(spark, data_dir, "case_messages"))


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload keys and types, and which are ignored or lost during parsing."""
    return deliveries.payload_keys(read_input(spark, data_dir, "case_messages"))


def reconcile_stream_with_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cases on the topic with the published case list, by department."""
    events_df = read_archived_events(
        spark, data_dir, [CASE_ID, "departamento_nom", "recuperado"]
    )
    return deliveries.reconcile_events_with_list(
        events_df, read_clean_cases(spark, data_dir)
    )
