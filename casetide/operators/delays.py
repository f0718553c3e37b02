"""Reporting delay percentiles, onset nowcasting and time-to-outcome survival curves.

Delays are whole days, so a histogram with one row per group and delay captures their full
distribution. Exact percentiles and survival curves are computed from it without sorting cases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import age_band, case_count
from casetide.functions.columns import first_matching_condition_name, sum_where
from casetide.functions.dates import month_start
from casetide.operators.calendars import DateRange
from casetide.workspace import materialize

# Maps each reporting stage to its start and end date columns.
STAGES = {
    "onset_to_notice": ("fecha_inicio_sintomas", "fecha_notificacion"),
    "notice_to_diagnosis": ("fecha_notificacion", "fecha_diagnostico"),
    "diagnosis_to_report": ("fecha_diagnostico", "fecha_reporte"),
    "onset_to_report": ("fecha_inicio_sintomas", "fecha_reporte"),
}


def reporting_delay_percentiles(
    cases: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the mean delay and exact percentiles per reporting stage, department and month.

    Delays that are negative or have a missing date are excluded from their stage.
    """
    delays = F.array(*(F.datediff(end, start) for start, end in STAGES.values()))
    histogram = (
        cases.withColumn("report_month", month_start())
        .select(
            "departamento",
            "report_month",
            F.posexplode(delays).alias("stage_no", "days"),
        )
        .filter(F.col("days") >= 0)
        .groupBy("departamento", "report_month", "stage_no", "days")
        .agg(case_count())
        .withColumn("stage", F.get(F.lit(list(STAGES)), "stage_no"))
    )
    keys = ["departamento", "report_month", "stage"]
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("cases").over(window.orderBy("days")),
            "total": F.sum("cases").over(window),
        }
    )

    def percentile_expr(percentile: int) -> Column:
        reaches_percentile = F.col("so_far") * 100 >= F.col("total") * percentile
        return F.min(F.when(reaches_percentile, F.col("days"))).alias(
            f"p{percentile}_days"
        )

    return cumulative.groupBy(*keys).agg(
        F.sum("cases").alias("cases"),
        (F.sum(F.col("days") * F.col("cases")) / F.sum("cases")).alias("mean_days"),
        *map(percentile_expr, percentiles),
    )


def onset_nowcast(cases: DataFrame, max_delay_days: int = 28) -> DataFrame:
    """Nowcast recent onset counts per department by adjusting for reporting delay.

    Onsets at least ``max_delay_days`` days old are treated as fully reported. Their delay
    distribution estimates the share of each more recent day's onsets reported so far.
    """
    delay = F.datediff("fecha_reporte", "fecha_inicio_sintomas")
    valid_delay = F.when(delay.between(0, max_delay_days), delay).alias("delay")
    counts = materialize(
        cases.groupBy("departamento", "fecha_reporte", valid_delay).agg(case_count())
    )
    as_of_date = DateRange.spanning(counts, "fecha_reporte").last
    days_since_onset = F.datediff(as_of_date, "fecha_reporte") + F.col("delay")
    is_mature = days_since_onset >= max_delay_days
    # Share one histogram: bucket mature cases by delay and recent cases by days since onset.
    histogram = (
        counts.filter(F.col("delay").isNotNull())
        .withColumn(
            "days", F.when(is_mature, F.col("delay")).otherwise(days_since_onset)
        )
        .groupBy("departamento", "days")
        .agg(
            sum_where(is_mature, "cases").alias("mature"),
            sum_where(~is_mature, "cases").alias("observed"),
        )
    )
    dept_window = Window.partitionBy("departamento")
    completeness = F.try_divide(
        F.sum("mature").over(dept_window.orderBy("days")),
        F.sum("mature").over(dept_window),
    )
    return (
        histogram.select(
            "departamento",
            F.date_sub(as_of_date, "days").alias("onset_day"),
            "observed",
            completeness.alias("completeness"),
        )
        .filter(F.col("observed") > 0)
        .withColumn("nowcast", F.try_divide("observed", "completeness"))
    )


def _durations(cases: DataFrame) -> DataFrame:
    """Count cases, deaths and recoveries by age band and days from onset to outcome or censoring."""
    outcome = first_matching_condition_name(
        {
            "death": F.col("fecha_muerte").isNotNull(),
            "recovery": F.col("fecha_recuperado").isNotNull(),
        }
    )
    onset = F.col("fecha_inicio_sintomas")
    # Keep the onset date for open cases, because their duration depends on the last report date.
    counts = materialize(
        cases.groupBy(
            age_band().alias("age_band"),
            outcome.alias("ending"),
            F.datediff(F.coalesce("fecha_muerte", "fecha_recuperado"), onset).alias(
                "ended_after"
            ),
            F.when(outcome.isNull(), onset).alias("open_since"),
        ).agg(case_count(), F.max("fecha_reporte").alias("last_report"))
    )
    as_of_date = DateRange.spanning(counts, "last_report").last
    duration = F.coalesce("ended_after", F.datediff(as_of_date, "open_since"))
    return (
        counts.filter(duration >= 0)
        .groupBy("age_band", duration.alias("duration_days"))
        .agg(
            F.sum("cases").alias("cases"),
            sum_where(F.col("ending") == "death", "cases").alias("deaths"),
            sum_where(F.col("ending") == "recovery", "cases").alias("recoveries"),
        )
    )


def survival_curves(cases: DataFrame) -> DataFrame:
    """Estimate the probability of death, recovery or neither by each day after onset, per age band.

    Uses the Aalen-Johansen estimator for competing risks. Cases without an outcome are censored
    on the last report date.
    """
    band_window = Window.partitionBy("age_band")
    running_window = band_window.orderBy("duration_days")
    at_risk = (
        F.sum("cases")
        .over(band_window.orderBy(F.desc("duration_days")))
        .alias("at_risk")
    )
    n_events = F.col("deaths") + F.col("recoveries")

    def cumulative_incidence(outcome: str) -> Column:
        return F.sum(F.col("open_before") * F.col(outcome) / F.col("at_risk")).over(
            running_window
        )

    return (
        _durations(cases)
        .select("age_band", "duration_days", at_risk, "deaths", "recoveries")
        .filter(n_events > 0)
        .withColumn(
            "still_open",
            F.product(1 - n_events / F.col("at_risk")).over(running_window),
        )
        .withColumn(
            "open_before", F.lag("still_open", default=1.0).over(running_window)
        )
        .withColumns(
            {
                "died_by": cumulative_incidence("deaths"),
                "recovered_by": cumulative_incidence("recoveries"),
            }
        )
        .drop("open_before")
    )
