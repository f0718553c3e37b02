"""Epidemiology jobs for incidence, growth, reporting delays and case durations."""

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import curves, delays, rates, signals
from casetide.plans.inputs import read_census, read_clean_cases, register


def age_standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age- and sex-standardised incidence and mortality per department."""
    return rates.age_standardised_rates(
        read_clean_cases(spark, data_dir),
        register(spark, data_dir),
        read_census(spark, data_dir),
    )


def weekly_municipal_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and 14-day incidence per municipality, including weeks with no cases."""
    return rates.weekly_municipal_incidence(
        read_clean_cases(spark, data_dir),
        register(spark, data_dir),
        read_census(spark, data_dir),
    )


def daily_epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cases, running total, weekly mean, growth and doubling time per department."""
    return curves.daily_epidemic_curve(read_clean_cases(spark, data_dir))


def daily_case_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily onsets, notifications, diagnoses, reports, recoveries and deaths by department."""
    return curves.daily_case_flows(read_clean_cases(spark, data_dir))


def active_cases_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active cases per department and day, with hospital and intensive care counts."""
    return curves.active_cases_by_day(read_clean_cases(spark, data_dir))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily reproduction number and its uncertainty per department."""
    return curves.reproduction_number(read_clean_cases(spark, data_dir))


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a municipality's case count is well above its recent baseline."""
    return curves.outbreak_alerts(read_clean_cases(spark, data_dir))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect epidemic waves per department, with their start, peak, end and totals."""
    return curves.epidemic_waves(read_clean_cases(spark, data_dir))


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay percentiles for each reporting stage, per department and month."""
    return delays.reporting_delay_percentiles(read_clean_cases(spark, data_dir))


def onset_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast recent symptom onset counts, adjusting for reporting delay."""
    return delays.onset_nowcast(read_clean_cases(spark, data_dir))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative probabilities of death and recovery by age and days since onset."""
    return delays.survival_curves(read_clean_cases(spark, data_dir))


def department_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate department case curves at lags of up to three weeks."""
    return signals.department_lead_lag(
        read_clean_cases(spark, data_dir), register(spark, data_dir)
    )


def infection_back_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-project daily infections per department from onsets and the incubation distribution."""
    return signals.infection_back_projection(read_clean_cases(spark, data_dir))
