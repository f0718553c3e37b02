"""Jobs that produce case-level datasets for manual review, research and public release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.columns import sum_where
from casetide.operators import sampling
from casetide.plans.inputs import read_clean_cases
from casetide.sources.csv_outputs import write_csv
from casetide.workspace import materialize, output_folder


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 cases per department and outcome for manual review, with sampling weights."""
    return sampling.stratified_sample(read_clean_cases(spark, data_dir))


def matched_death_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each death to a comparable recovered case for a case-control study."""
    return sampling.matched_controls(read_clean_cases(spark, data_dir))


def anonymous_case_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a k-anonymous (k=5) CSV release and print the number of suppressed cases."""
    groups_df = materialize(
        sampling.k_anonymous_groups(read_clean_cases(spark, data_dir))
    )
    path = f"{output_folder(spark, output_dir)}/anonymous_cases.csv"
    release_df = write_csv(sampling.released_cases(groups_df), path)
    suppressed_count = groups_df.agg(sum_where(F.col("withheld"), "cases")).first()[0]
    print(f"Cases withheld: {suppressed_count}")
    return release_df
