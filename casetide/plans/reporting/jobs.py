"""Jobs that aggregate cleaned cases into standard reports and dashboard breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from casetide import batch
from casetide.operators import breakdowns, reports
from casetide.plans.inputs import read_clean_cases
from casetide.sources.csv_outputs import store_report_csv
from casetide.sources.tables import write_table
from casetide.workspace import output_folder


def case_report_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five standard reports to CSV and return their union with row positions."""
    report_dfs = batch.save_reports(
        read_clean_cases(spark, data_dir), output_folder(spark, output_dir)
    )
    return batch.union_reports(report_dfs)


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 departments by case count."""
    return reports.top_departments(read_clean_cases(spark, data_dir))


def total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned cases."""
    return reports.total_cases(read_clean_cases(spark, data_dir))


def mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age of the cleaned cases, in years."""
    return reports.mean_age(read_clean_cases(spark, data_dir))


def cases_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases for every department name, sorted by descending count."""
    return reports.cases_by(read_clean_cases(spark, data_dir), "departamento")


def cases_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by sex, sorted by descending count."""
    return reports.cases_by(read_clean_cases(spark, data_dir), "sexo")


def cases_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by outcome, sorted by descending count."""
    return reports.cases_by(read_clean_cases(spark, data_dir), "recuperado")


def cases_by_contagion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by infection source, sorted by descending count."""
    return reports.cases_by(read_clean_cases(spark, data_dir), "tipo_contagio")


def cases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by report month, in chronological order."""
    return reports.cases_by_month(read_clean_cases(spark, data_dir))


def cases_by_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write case counts by clinical severity to CSV in descending order and return the rows."""
    report_df = reports.cases_by(read_clean_cases(spark, data_dir), "estado")
    return store_report_csv(
        report_df, f"{output_folder(spark, output_dir)}/cases_by_severity.csv"
    )


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cases, deaths and mean age at municipality, department and national level."""
    return breakdowns.geographic_rollup(read_clean_cases(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of counts over the five report dimensions to support any filter combination."""
    cube_df = breakdowns.dashboard_cube(read_clean_cases(spark, data_dir))
    return write_table(
        cube_df, f"{output_folder(spark, output_dir)}/dashboard_cube.parquet"
    )


def severity_by_care_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate severity and care location by month."""
    return breakdowns.severity_by_care_place(read_clean_cases(spark, data_dir))


def top_municipalities_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three municipalities by case count for each department and month."""
    return breakdowns.top_municipalities(read_clean_cases(spark, data_dir))


def fatality_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age-sex pyramid with closed-case fatality rates and 95% confidence intervals."""
    return breakdowns.fatality_by_age_and_sex(read_clean_cases(spark, data_dir))


def ethnic_group_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected deaths by ethnic group."""
    return breakdowns.ethnic_group_mortality(read_clean_cases(spark, data_dir))


def imported_cases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate imported cases by country of origin, with dates and affected department counts."""
    return breakdowns.imported_cases_by_country(read_clean_cases(spark, data_dir))
