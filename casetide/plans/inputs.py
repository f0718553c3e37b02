"""Input readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetide.operators.cleaning import clean_cases
from casetide.operators.events import parse_events
from casetide.schemas import EVENT_FIELDS
from casetide.sources.case_files import parse_case_lines, restore_case_files
from casetide.sources.tables import read_input
from casetide.workspace import new_folder


def read_clean_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published case list and apply the default cleaning rules."""
    return clean_cases(read_input(spark, data_dir, "raw_cases"))


def read_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subsequent extracts, with each row's export time, file ID and line number."""
    return parse_case_lines(read_input(spark, data_dir, "case_file_lines"))


def read_clean_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default cleaning rules to the output of `read_raw_extracts`."""
    return clean_cases(read_raw_extracts(spark, data_dir))


def restore_extracts(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived extracts as CSV files in a new directory and return its path."""
    extracts_dir = new_folder(spark, "extracts")
    restore_case_files(read_input(spark, data_dir, "case_file_lines"), extracts_dir)
    return extracts_dir


def read_archived_events(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Read the archived topic messages and parse the given fields."""
    return parse_events(read_input(spark, data_dir, "case_messages"), fields)


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official municipality reference table, including departments and coordinates."""
    return read_input(spark, data_dir, "municipalities")


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read population counts by municipality, sex and age band."""
    return read_input(spark, data_dir, "census_counts")


def read_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs of adjacent municipalities."""
    return read_input(spark, data_dir, "municipality_borders")
