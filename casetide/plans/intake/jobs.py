"""Ingestion jobs: load CSV files, clean the case list and audit rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from casetide import batch
from casetide.operators import cleaning
from casetide.plans.inputs import restore_extracts
from casetide.rules import DEFAULT_RULES, LENIENT_RULES, CleaningRules
from casetide.sources.tables import read_input, write_table
from casetide.workspace import output_folder


def batch_case_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch pipeline on the archived CSV extracts and return its reports and summary."""
    extracts_dir = restore_extracts(spark, data_dir)
    return batch.run_batch(
        spark, extracts_dir, output_folder(spark, output_dir)
    ).figures()


def load_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV extracts into typed raw columns, one row per record."""
    output_path = f"{output_folder(spark, output_dir)}/loaded_extracts"
    return batch.load_cases(spark, restore_extracts(spark, data_dir), output_path)


def clean_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the case list, write it to Parquet and return the written rows."""
    clean_df = cleaning.clean_cases(read_input(spark, data_dir, "raw_cases"), rules)
    return write_table(
        clean_df, f"{output_folder(spark, output_dir)}/{batch.CLEAN_TABLE}"
    )


def clean_cases_custom_rules(
    spark: SparkSession, data_dir: str, rules: CleaningRules = LENIENT_RULES
) -> DataFrame:
    """Clean the case list with custom rules, defaulting to the lenient rules."""
    return cleaning.clean_cases(read_input(spark, data_dir, "raw_cases"), rules)


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows rejected during cleaning and count them by reason."""
    raw_df = read_input(spark, data_dir, "raw_cases")
    quarantine_path = f"{output_folder(spark, output_dir)}/quarantine"
    rejected_df = write_table(cleaning.rejected_cases(raw_df), quarantine_path)
    return cleaning.cleaning_audit(rejected_df, raw_df.count())
