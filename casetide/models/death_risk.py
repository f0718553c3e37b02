"""Estimate adjusted odds ratios of death among closed cases."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.cases import (
    case_count,
    death_count,
    has_plausible_age,
    is_closed,
    is_imported,
    is_minority,
)
from casetide.functions.columns import indicator
from casetide.workspace import materialize

MAX_ITERATIONS = 200
STEP_TOLERANCE = 1e-7


def _terms() -> dict[str, Column]:
    return {
        "intercept": F.lit(1.0),
        "age_decades": (F.col("edad_anios") - 45) / 10,
        "male": indicator(F.col("sexo") == "M"),
        "minority": indicator(is_minority()),
        "imported": indicator(is_imported()),
        "years": F.datediff("fecha_reporte", F.lit("2021-01-01").cast("date")) / 365,
    }


def _log_loss(
    grouped_cases: DataFrame, terms: list[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, its gradient and its Hessian in a single aggregation."""
    cases = F.col("cases")
    deaths = F.col("deaths")
    logit = F.col("logit")
    risk = 1 / (1 + F.exp(-logit))
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    term_pairs = list(combinations_with_replacement(terms, 2))
    weighted_terms = (
        F.col(term) * weight for term, weight in zip(terms, coefficients.tolist())
    )
    loss, gradient, upper_triangle = (
        grouped_cases.withColumn("logit", sum(weighted_terms))
        .withColumns(
            {"residual": cases * risk - deaths, "weight": cases * risk * (1 - risk)}
        )
        .select(
            F.sum(cases * softplus - deaths * logit),
            F.array(*(F.expr(f"sum(residual * {term})") for term in terms)),
            F.array(
                *(
                    F.expr(f"sum(weight * {left} * {right})")
                    for left, right in term_pairs
                )
            ),
        )
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[np.triu_indices(len(terms))] = upper_triangle
    return loss, np.array(gradient), hessian + np.triu(hessian, 1).T


def _fit(
    grouped_cases: DataFrame, terms: list[str], intercept: float, ridge: float
) -> np.ndarray:
    """Fit coefficients by Newton's method, halving any step that increases the penalised loss."""
    penalty = np.diag([0.0] + [ridge] * (len(terms) - 1))
    best_coefs = np.array([intercept] + [0.0] * (len(terms) - 1))
    best_loss, step = np.inf, np.zeros(len(terms))
    for _ in range(MAX_ITERATIONS):
        trial_coefs = best_coefs - step
        loss, gradient, hessian = _log_loss(grouped_cases, terms, trial_coefs)
        loss += trial_coefs @ penalty @ trial_coefs / 2
        if loss <= best_loss * (1 + 1e-12):
            best_coefs, best_loss = trial_coefs, loss
            step = np.linalg.solve(hessian + penalty, gradient + penalty @ trial_coefs)
        else:
            step = step / 2
        if np.abs(step).max() < STEP_TOLERANCE:
            return best_coefs - step
    raise ArithmeticError(
        f"The death risk model did not converge in {MAX_ITERATIONS} steps."
    )


def death_odds_ratios(clean: DataFrame, ridge: float = 1.0) -> DataFrame:
    """Fit a logistic regression of death on age, sex, ethnicity, imported status and time.

    ``ridge`` is the L2 penalty on all coefficients except the intercept. Cases are pre-aggregated
    by covariate values, so the table scanned in each iteration stays bounded as cases grow.
    Newton's method converges to full precision in about six iterations. The result is empty unless
    both outcomes occur.
    """
    spark, terms = clean.sparkSession, _terms()
    grouped_cases = materialize(
        clean.filter(is_closed() & has_plausible_age())
        .withColumns(terms)
        .groupBy(*terms)
        .agg(case_count(), death_count())
    )
    cases, deaths = grouped_cases.agg(F.sum("cases"), F.sum("deaths")).first()
    odds_ratios = {}
    if deaths and deaths < cases:
        coefficients = _fit(
            grouped_cases, list(terms), np.log(deaths / (cases - deaths)), ridge
        )
        odds_ratios = dict(zip(terms, np.exp(coefficients)))
    columns = {
        "term": pa.array(odds_ratios.keys(), pa.string()),
        "odds_ratio": pa.array(odds_ratios.values(), pa.float64()),
    }
    totals = {
        "training_rows": F.lit(cases).cast("bigint"),
        "deaths": F.lit(deaths).cast("bigint"),
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(totals)
