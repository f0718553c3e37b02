"""Approximate aggregation jobs that trade some accuracy for compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import sketches
from casetide.plans.inputs import read_archived_events, read_clean_cases
from casetide.schemas import CASE_ID
from casetide.sources.tables import read_input, write_table
from casetide.workspace import output_folder


def approx_distinct_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write case ID sketches per department and month, and estimate distinct counts from them."""
    path = f"{output_folder(spark, output_dir)}/case_id_sketches.parquet"
    sketches_df = write_table(
        sketches.case_id_sketches(read_clean_cases(spark, data_dir)), path
    )
    return sketches.distinct_case_totals(sketches_df)


def approx_recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of recovery time."""
    return sketches.recovery_quantiles(read_clean_cases(spark, data_dir))


def approx_known_case_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of case list IDs and use it to classify event IDs as new or known."""
    path = f"{output_folder(spark, output_dir)}/known_id_filter.parquet"
    bloom_df = write_table(
        sketches.known_id_filter(read_input(spark, data_dir, "raw_cases")), path
    )
    return sketches.screen_events(
        read_archived_events(spark, data_dir, [CASE_ID]), bloom_df
    )
