"""Epidemic curves and the indicators derived from them.

Cases are aggregated to one count per area and day before any window function runs, so window
partition size is bounded by the number of days, regardless of an area's case count.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casetide.functions.cases import case_count, death_count
from casetide.functions.columns import sum_where
from casetide.functions.dates import week_start
from casetide.operators.calendars import DateRange
from casetide.workspace import materialize

# Maps each case lifecycle event to its date column.
FLOW_DATES = {
    "onsets": "fecha_inicio_sintomas",
    "notifications": "fecha_notificacion",
    "diagnoses": "fecha_diagnostico",
    "reports": "fecha_reporte",
    "recoveries": "fecha_recuperado",
    "deaths": "fecha_muerte",
}

# Unnormalised gamma weights for a gap of 1 to 14 days between a primary and a secondary case.
SERIAL_INTERVAL = tuple(days * math.exp(-days / 2.5) for days in range(1, 15))

# Gamma prior for the reproduction number.
PRIOR_SHAPE = 1.0
PRIOR_RATE = 0.2

# Each day's baseline is the 7-day window ending three days earlier.
BASELINE_FROM_DAYS = 9
BASELINE_TO_DAYS = 3
MIN_BASELINE_SD = 0.5


def _department_window(date_col: str) -> WindowSpec:
    return Window.partitionBy("departamento").orderBy(date_col)


def _daily_series(clean: DataFrame) -> DataFrame:
    """Return ``cases`` and rolling ``cases_7d`` per department for every day of the report period."""
    counts = materialize(
        clean.groupBy("departamento", F.col("fecha_reporte").alias("report_day")).agg(
            case_count()
        )
    )
    departments = counts.select("departamento").distinct()
    series = DateRange.spanning(counts, "report_day").fill(
        counts, departments, "report_day"
    )
    window_7d = _department_window("report_day").rowsBetween(-6, 0)
    return series.withColumn("cases_7d", F.sum("cases").over(window_7d))


def daily_epidemic_curve(clean: DataFrame) -> DataFrame:
    """Compute daily cases, running total, 7-day mean, growth and doubling time per department."""
    window = _department_window("report_day")
    growth = F.col("weekly_growth")
    return (
        _daily_series(clean)
        .select(
            "departamento",
            "report_day",
            "cases",
            F.sum("cases").over(window).alias("cumulative_cases"),
            (F.col("cases_7d") / 7).alias("mean_7d"),
            F.try_divide("cases_7d", F.lag("cases_7d", 7).over(window)).alias(
                "weekly_growth"
            ),
        )
        .withColumn(
            "doubling_days", F.when(growth > 1, 7 * math.log(2) / F.log(growth))
        )
    )


def daily_case_flows(clean: DataFrame) -> DataFrame:
    """Count each lifecycle event in `FLOW_DATES` per department and day."""
    event_dates = F.posexplode(F.array(*FLOW_DATES.values())).alias("flow", "flow_day")
    return (
        clean.select("departamento", event_dates)
        .filter(F.col("flow_day").isNotNull())
        .groupBy("departamento", "flow_day")
        .agg(
            *(
                F.count_if(F.col("flow") == idx).alias(name)
                for idx, name in enumerate(FLOW_DATES)
            )
        )
    )


def active_cases_by_day(clean: DataFrame) -> DataFrame:
    """Count active cases per department and day, with hospital and intensive care subtotals.

    A case is active from its report date until the day before recovery or death. To avoid exploding
    each case into one row per day, this takes a running sum of +1 (opened) and -1 (closed) deltas.
    """
    open_date = F.col("fecha_reporte")
    outcome_date = F.least("fecha_recuperado", "fecha_muerte")
    close_date = F.when(outcome_date.isNotNull(), F.greatest(open_date, outcome_date))
    delta = F.stack(F.lit(2), open_date, F.lit(1), close_date, F.lit(-1)).alias(
        "census_day", "step"
    )
    measures = {
        "active_cases": F.lit(True),
        "in_hospital": F.col("ubicacion") == "Hospital",
        "in_intensive_care": F.col("ubicacion") == "UCI",
    }
    changes = materialize(
        clean.select("departamento", "ubicacion", delta)
        .groupBy("departamento", "census_day")
        .agg(
            F.count_if(F.col("step") == 1).alias("reports"),
            *(
                sum_where(condition, "step").alias(name)
                for name, condition in measures.items()
            ),
        )
    )
    date_range = DateRange.spanning(changes.filter(F.col("reports") > 0), "census_day")
    return date_range.fill(
        changes, changes.select("departamento").distinct(), "census_day"
    ).select(
        "departamento",
        "census_day",
        *(
            F.sum(name).over(_department_window("census_day")).alias(name)
            for name in measures
        ),
    )


def reproduction_number(
    clean: DataFrame, serial_interval: tuple[float, ...] = SERIAL_INTERVAL
) -> DataFrame:
    """Estimate each department's reproduction number over a trailing week (Cori et al., 2013).

    Daily infection pressure is the sum of earlier cases weighted by the serial interval. The 7-day
    cases and pressure define a gamma posterior, whose mean and standard deviation are returned.
    """
    window = _department_window("report_day")
    pressure = sum(
        F.lag("cases_7d", lag, 0).over(window) * (weight / sum(serial_interval))
        for lag, weight in enumerate(serial_interval, start=1)
    )
    shape = PRIOR_SHAPE + F.col("cases_7d")
    rate = PRIOR_RATE + F.col("pressure_7d")
    return (
        _daily_series(clean)
        .select("departamento", "report_day", "cases_7d", pressure.alias("pressure_7d"))
        .filter(F.col("cases_7d") > 0)
        .withColumns({"r_mean": shape / rate, "r_sd": F.sqrt(shape) / rate})
    )


def outbreak_alerts(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return the days on which a municipality's z-score against its baseline exceeds ``threshold``.

    Zero-case days add nothing to the baseline sums and cannot alert, so no gap filling is needed.
    """
    counts = materialize(
        clean.groupBy("departamento", "municipio", "fecha_reporte").agg(case_count())
    )
    baseline_window = (
        Window.partitionBy("departamento", "municipio")
        .orderBy(F.unix_date("fecha_reporte"))
        .rangeBetween(-BASELINE_FROM_DAYS, -BASELINE_TO_DAYS)
    )

    def baseline_sum(power: int) -> Column:
        return F.coalesce(
            F.sum(F.pow("cases", power)).over(baseline_window), F.lit(0.0)
        )

    num_days = BASELINE_FROM_DAYS - BASELINE_TO_DAYS + 1
    total = baseline_sum(1)
    sum_squares = baseline_sum(2)
    variance = (num_days * sum_squares - total * total) / (num_days * (num_days - 1))
    stddev = F.sqrt(F.greatest(variance, F.lit(MIN_BASELINE_SD**2)))
    first_day = DateRange.spanning(counts, "fecha_reporte").first
    return (
        counts.withColumns({"baseline_mean": total / num_days, "baseline_sd": stddev})
        .withColumn(
            "score", (F.col("cases") - F.col("baseline_mean")) / F.col("baseline_sd")
        )
        .filter(F.round("score", 9) > threshold)
        .filter(F.datediff("fecha_reporte", first_day) >= BASELINE_FROM_DAYS)
    )


def epidemic_waves(clean: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Detect waves: at least ``min_weeks`` consecutive weeks above the department's weekly mean."""
    counts = materialize(
        clean.groupBy("departamento", week_start().alias("week")).agg(
            case_count(), death_count()
        )
    )
    num_weeks = F.ceil(DateRange.spanning(counts, "week").length / 7)
    is_above_mean = F.col("cases") * num_weeks > F.sum("cases").over(
        Window.partitionBy("departamento")
    )
    # Gaps and islands: the date minus 7 * row number is constant across consecutive weeks.
    island_id = F.unix_date("week") - 7 * F.row_number().over(
        _department_window("week")
    )
    waves = (
        counts.withColumn("is_high", is_above_mean)
        .filter("is_high")
        .withColumn("run", island_id)
        .groupBy("departamento", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.min_by("week", F.struct(-F.col("cases"), "week")).alias("peak_week"),
            F.max("cases").alias("peak_cases"),
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
        )
        .filter(F.datediff("last_week", "first_week") >= 7 * (min_weeks - 1))
    )
    wave_no = F.row_number().over(_department_window("first_week")).alias("wave_no")
    return waves.select(
        "departamento", wave_no, *waves.drop("departamento", "run").columns
    )
