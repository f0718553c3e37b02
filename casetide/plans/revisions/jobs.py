"""Jobs that maintain the latest record and change history for each case."""

from pyspark.sql import DataFrame, SparkSession

from casetide import upkeep
from casetide.operators import revisions
from casetide.plans.inputs import read_clean_extracts, read_clean_cases
from casetide.sources.tables import read_input, write_table
from casetide.workspace import output_folder


def deduplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned cases by case ID, keeping the latest report."""
    return revisions.deduplicate_cases(read_clean_cases(spark, data_dir))


def upsert_case_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extracts into the current cases table and return the updated table."""
    merged_df = upkeep.merge_extracts(
        read_clean_cases(spark, data_dir),
        read_clean_extracts(spark, data_dir),
        f"{output_folder(spark, output_dir)}/current_cases",
    )
    return merged_df.drop("last_exported_at", "last_line_no")


def case_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each case's severity, care location and outcome."""
    history_df = revisions.status_history(
        read_clean_cases(spark, data_dir), read_clean_extracts(spark, data_dir)
    )
    return write_table(
        history_df, f"{output_folder(spark, output_dir)}/status_history.parquet"
    )


def extract_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields each extract populated, cleared or changed in existing cases."""
    return revisions.field_changes(
        read_clean_cases(spark, data_dir), read_clean_extracts(spark, data_dir)
    )


def incremental_monthly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of monthly case and death counts per export and return all snapshots."""
    return upkeep.add_missing_snapshots(
        read_clean_cases(spark, data_dir),
        read_clean_extracts(spark, data_dir),
        read_input(spark, data_dir, "case_file_lines"),
        f"{output_folder(spark, output_dir)}/monthly_editions",
    )
