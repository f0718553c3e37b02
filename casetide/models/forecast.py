"""Forecast each department's cases one week ahead.

The model regresses next week's growth on recent departmental and national growth, pooled across
all departments. Least squares only needs sums of products, so a cumulative sum over the weeks gives
each forecast a model fitted only on earlier weeks (an expanding window).
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.columns import map_lookup, sum_where
from casetide.functions.dates import week_start
from casetide.operators.calendars import DateRange
from casetide.operators.rates import municipal_counts
from casetide.workspace import materialize

# Added to both counts in a growth ratio so that noise in small counts does not look like a trend.
SMOOTHING_CASES = 10.0
RIDGE = 1.0
FIRST_LATE_WEEKDAY = 4

# Each predictor is a week-over-week growth rate, given as (count column, lag of the later week).
# Late cases (Friday onwards) capture the trend at the end of a week.
PREDICTORS = {
    "own_growth": ("cases", 1),
    "own_late_growth": ("late_cases", 1),
    "own_earlier_growth": ("cases", 2),
    "national_growth": ("national_cases", 1),
    "national_late_growth": ("national_late_cases", 1),
    "national_earlier_growth": ("national_cases", 2),
}


def _log_growth(count_col: str, weeks_ago: int) -> Column:
    window = Window.partitionBy("cod_departamento").orderBy("week_start")
    later, earlier = (
        F.lag(count_col, lag, 0).over(window) for lag in (weeks_ago, weeks_ago + 1)
    )
    return F.log((later + SMOOTHING_CASES) / (earlier + SMOOTHING_CASES))


def _build_examples(daily: DataFrame, weeks: DateRange) -> DataFrame:
    """Return one row per department and week with the ``growth`` target and lagged `PREDICTORS`."""
    is_late = F.weekday("fecha_reporte") >= FIRST_LATE_WEEKDAY
    weekly = daily.groupBy("cod_departamento", week_start().alias("week_start")).agg(
        F.sum("cases").alias("cases"), sum_where(is_late, "cases").alias("late_cases")
    )
    week_window = Window.partitionBy("week_start")
    department_window = Window.partitionBy("cod_departamento").orderBy("week_start")
    return (
        weeks.fill(
            weekly,
            weekly.select("cod_departamento").distinct(),
            "week_start",
            step_days=7,
        )
        .withColumns(
            {
                f"national_{n}": F.sum(n).over(week_window)
                for n in ("cases", "late_cases")
            }
        )
        .select(
            "cod_departamento",
            "week_start",
            "cases",
            F.lag("cases", default=0).over(department_window).alias("previous_cases"),
            _log_growth("cases", 0).alias("growth"),
            *(_log_growth(*source).alias(name) for name, source in PREDICTORS.items()),
        )
    )


def _rolling_coefficients(examples: DataFrame, first_week: Column) -> Column:
    """Return the coefficients for each row's week, fitted on all earlier weeks."""
    products = [
        f"sqrt(previous_cases) * {row} * {column}"
        for row in PREDICTORS
        for column in (*PREDICTORS, "growth")
    ]
    # Aggregate all weeks before the first forecast together, leaving one row per forecast week.
    weekly_sums = (
        examples.groupBy(
            F.greatest(F.date_add("week_start", 7), first_week).alias("known_from")
        )
        .agg(F.array(*(F.expr(f"sum({product})") for product in products)))
        .collect()
    )
    coefficients = {}
    equations = np.eye(len(PREDICTORS), len(PREDICTORS) + 1) * RIDGE
    for known_from, sums in sorted(weekly_sums):
        equations += np.reshape(sums, equations.shape)
        coefficients[known_from] = np.linalg.solve(equations[:, :-1], equations[:, -1])
    return map_lookup(coefficients, F.col("week_start")).cast("array<double>")


def weekly_case_forecast(
    clean: DataFrame, municipalities: DataFrame, backtest_weeks: int = 26
) -> DataFrame:
    """Forecast the current week and run a rolling backtest over the preceding ``backtest_weeks``.

    ``actual_cases`` is null for the current week, which is incomplete. ``previous_cases`` is the
    naive baseline: no change from the previous week.
    """
    counts = municipal_counts(clean, F.col("fecha_reporte"))
    report_range = DateRange.spanning(counts, "fecha_reporte")
    current_week = week_start(F.date_add(report_range.last, 1))
    first_week = F.date_sub(current_week, 7 * backtest_weeks)
    weeks = DateRange(F.least(week_start(report_range.first), first_week), current_week)
    examples = materialize(
        _build_examples(counts.join(municipalities, "cod_municipio"), weeks)
    )
    growth = sum(
        F.col("coefficients")[i] * F.col(name) for i, name in enumerate(PREDICTORS)
    )
    forecast = (F.col("previous_cases") + SMOOTHING_CASES) * F.exp(
        growth
    ) - SMOOTHING_CASES
    return (
        examples.filter(F.col("week_start") >= first_week)
        .withColumn("coefficients", _rolling_coefficients(examples, first_week))
        .select(
            "cod_departamento",
            "week_start",
            F.when(F.col("week_start") < current_week, F.col("cases")).alias(
                "actual_cases"
            ),
            "previous_cases",
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )
