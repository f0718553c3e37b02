"""Batch job that builds the clean table and its reports from CSV files."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casetide.operators.cleaning import clean_cases
from casetide.operators.reports import REPORT_KEYS, CaseReports, case_reports
from casetide.rules import DEFAULT_RULES, CleaningRules
from casetide.sources.case_files import read_cases_csv
from casetide.sources.console import DISPLAY_ROWS, show
from casetide.sources.csv_outputs import store_report_csv
from casetide.sources.tables import input_path, write_table

CLEAN_TABLE = "clean_cases.parquet"
PREVIEW_ROWS = 5
DISPLAY_MONTHS = 50


@dataclass(frozen=True)
class BatchResult:
    """Input row count and outputs of a batch run."""

    rows_in: int
    clean: DataFrame
    reports: CaseReports

    @property
    def rows_dropped(self) -> int:
        """Number of rows dropped for missing a required field."""
        return self.rows_in - self.reports.total_cases

    def figures(self) -> DataFrame:
        """Return the run metrics and saved reports as ``report``, ``label`` and ``figure``."""
        summary = {
            "rows_in": self.rows_in,
            "rows_dropped": self.rows_dropped,
            "total_cases": self.reports.total_cases,
            "mean_age": self.reports.mean_age,
        }
        columns = {name: F.lit(value).cast("double") for name, value in summary.items()}
        summary_df = self.clean.sparkSession.range(1, numPartitions=1).withColumns(
            columns
        )
        return summary_df.unpivot(
            [F.lit("summary").alias("report")], list(summary), "label", "figure"
        ).union(union_reports(self.reports).select("report", "label", "count"))


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Count the rows of ``df`` during its next action, avoiding an extra scan."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def load_cases(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Load CSV case files into ``raw_cases`` under ``output_dir`` and print the row count."""
    raw_df, observation = _observe_row_count(read_cases_csv(spark, csv_path))
    saved_df = write_table(raw_df, input_path(output_dir, "raw_cases"))
    print(f"Rows loaded: {observation.get['rows']}")
    return saved_df


def _write_reports_concurrently(
    spark: SparkSession, reports: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the reports concurrently, since each write is a single small task."""
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {}
        for name, report_df in reports.items():
            # Wrap each write separately so that threads do not share Spark local properties.
            write_report = inheritable_thread_target(spark)(store_report_csv)
            futures[name] = pool.submit(
                write_report, report_df, f"{output_dir}/{name}.csv"
            )
    return {name: future.result() for name, future in futures.items()}


def save_reports(clean_df: DataFrame, output_dir: str) -> CaseReports:
    """Overwrite the five CSV reports, print summary metrics, and return the saved reports."""
    reports = case_reports(clean_df)
    saved_tables = _write_reports_concurrently(
        clean_df.sparkSession, reports.tables, output_dir
    )
    print(f"Total cases: {reports.total_cases}")
    print(
        "Mean age: "
        + ("unknown" if reports.mean_age is None else f"{reports.mean_age:.2f}")
    )
    return replace(reports, tables=saved_tables)


def union_reports(reports: CaseReports) -> DataFrame:
    """Union saved reports into one table of ``report``, ``label``, ``count`` and ``row_no``."""

    def normalize_report(name: str) -> DataFrame:
        keys = REPORT_KEYS[name]
        label = (
            F.format_string("%04d-%02d", *keys)
            if name == "cases_by_month"
            else F.col(*keys)
        )
        return reports.tables[name].select(
            F.lit(name).alias("report"), label.alias("label"), "count", "row_no"
        )

    return reduce(DataFrame.union, map(normalize_report, reports.tables))


def run_batch(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> BatchResult:
    """Clean the CSV case list at ``csv_path`` and write the table and reports to ``output_dir``.

    The CSV is read once. The reports come from a single scan of six columns of the saved table.
    Read and write errors propagate to the caller.
    """
    raw_df, observation = _observe_row_count(read_cases_csv(spark, csv_path))
    clean_df = write_table(clean_cases(raw_df, rules), f"{output_dir}/{CLEAN_TABLE}")
    result = BatchResult(
        observation.get["rows"], clean_df, save_reports(clean_df, output_dir)
    )
    rows_out = result.reports.total_cases
    print(
        f"Rows read: {result.rows_in}, dropped: {result.rows_dropped}, kept: {rows_out}"
    )
    show("Clean cases", clean_df, PREVIEW_ROWS)
    for name, report_df in result.reports.tables.items():
        limit = DISPLAY_MONTHS if name == "cases_by_month" else DISPLAY_ROWS
        show(name, report_df.drop("row_no"), limit)
    return result
