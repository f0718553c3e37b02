"""Signal processing on daily curves: lagged correlation and deconvolution.

Spark aggregates cases into one curve per department, bounded in length by the date range, and
distributes the curves across tasks. Each curve is processed with NumPy in a pandas UDF.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import case_count
from casetide.operators.calendars import DateRange
from casetide.operators.rates import municipal_counts
from casetide.workspace import materialize

# Relative probability of symptom onset 1 to 14 days after infection (gamma distribution).
INCUBATION = tuple(days**2 * math.exp(-days / 1.7) for days in range(1, 15))


def _lagged_correlations(leading: Column, lagging: Column, max_lag: int) -> Column:
    """Compute Pearson correlations at lags ``-max_lag`` to ``max_lag``; NaN where undefined."""

    def correlate_at_lag(a: np.ndarray, b: np.ndarray, lag: int) -> float:
        days = len(a) - abs(lag)
        if days < 2:
            return math.nan
        a, b = (a[:days], b[lag:]) if lag >= 0 else (a[-lag:], b[:days])
        a, b = a - a.sum() / days, b - b.sum() / days
        denominator = math.sqrt(a.dot(a) * b.dot(b))
        return a.dot(b) / denominator if denominator else math.nan

    @F.pandas_udf("array<double>")
    def correlate_udf(curves_a: pd.Series, curves_b: pd.Series) -> pd.Series:
        lags = range(-max_lag, max_lag + 1)
        pairs = zip(curves_a, curves_b)
        return pd.Series(
            [[correlate_at_lag(a, b, lag) for lag in lags] for a, b in pairs],
            dtype=object,
        )

    return correlate_udf(leading, lagging)


def department_lead_lag(
    clean: DataFrame, municipalities: DataFrame, max_lag: int = 21
) -> DataFrame:
    """Cross-correlate the daily case curves of every pair of departments.

    A peak at a positive ``lag_days`` means that ``department_a`` leads. Departments come from the
    municipality register, so the number of pairs is bounded regardless of case volume.
    """
    counts = municipal_counts(clean, F.col("fecha_reporte"))
    date_range = DateRange.spanning(counts, "fecha_reporte")
    department_counts = (
        counts.join(municipalities, "cod_municipio")
        .groupBy("cod_departamento", "fecha_reporte")
        .agg(F.sum("cases").alias("cases"))
    )
    departments = department_counts.select("cod_departamento").distinct()
    curves = materialize(
        date_range.curves(department_counts, departments, "fecha_reporte").withColumn(
            "place", F.row_number().over(Window.orderBy("cod_departamento"))
        )
    )
    preceding_ranks = F.explode(F.sequence(F.lit(0), F.col("place") - 1))
    pairs = curves.toDF("department_a", "a", "place").join(
        curves.withColumn("place", preceding_ranks).toDF("department_b", "b", "place"),
        "place",
    )
    correlations = _lagged_correlations(F.col("a"), F.col("b"), max_lag)
    lag = F.col("pos") - max_lag
    return (
        pairs.repartition(
            clean.sparkSession.sparkContext.defaultParallelism, "department_b"
        )
        .select("department_a", "department_b", F.posexplode(correlations))
        .select(
            "department_a",
            "department_b",
            lag.alias("lag_days"),
            F.greatest(date_range.length - F.abs(lag), F.lit(0)).alias("day_pairs"),
            F.nanvl("col", F.lit(None)).alias("correlation"),
        )
    )


def _deconvolve(
    onsets: Column, incubation: tuple[float, ...], iterations: int
) -> Column:
    """Estimate daily infections by deconvolving each onset curve.

    The result starts ``len(incubation)`` days before the curve and ends on its second-to-last day.
    """
    weights = np.array(incubation) / sum(incubation)

    def deconvolve(observed: np.ndarray) -> np.ndarray:
        # Fraction of each day's infections with symptom onset inside the date range.
        observable_fraction = np.convolve(np.ones(len(observed)), weights[::-1])
        infections = np.ones(len(observable_fraction))
        for _ in range(iterations):
            expected = np.convolve(infections, weights, mode="valid")
            ratio = np.divide(
                observed, expected, out=np.zeros(len(observed)), where=expected > 0
            )
            infections *= np.convolve(ratio, weights[::-1]) / observable_fraction
        return infections

    @F.pandas_udf("array<double>")
    def deconvolve_udf(curves: pd.Series) -> pd.Series:
        return curves.map(deconvolve)

    return deconvolve_udf(onsets)


def infection_back_projection(
    clean: DataFrame, incubation: tuple[float, ...] = INCUBATION, iterations: int = 20
) -> DataFrame:
    """Back-project daily infections per department from symptom onsets (Becker et al., 1991).

    Onset dates outside the reporting period are treated as data entry errors and excluded.
    """
    counts = materialize(
        clean.groupBy(
            "departamento", F.col("fecha_inicio_sintomas").alias("onset")
        ).agg(
            case_count(),
            F.array(F.min("fecha_reporte"), F.max("fecha_reporte")).alias("reported"),
        )
    )
    date_range = DateRange.spanning(
        counts.select(F.explode("reported").alias("day")), "day"
    )
    onsets = counts.where(
        F.col("onset").between(date_range.first, date_range.last)
    ).drop("reported")
    infections = _deconvolve(F.col("curve"), incubation, iterations)
    return (
        date_range.curves(onsets, onsets.select("departamento").distinct(), "onset")
        .select("departamento", F.posexplode(infections).alias("pos", "infections"))
        .select(
            "departamento",
            F.date_add(date_range.first, F.col("pos") - len(incubation)).alias(
                "infection_day"
            ),
            "infections",
        )
    )
