"""Tests for back-projection and lagged correlation on curves with known results."""

import math
import random
from collections import Counter

import pytest

from casetide.operators.signals import department_lead_lag, infection_back_projection
from tests.builders import (
    make_clean_case,
    make_clean_df,
    day,
    make_input_df,
    municipality,
)
from tests.support import assert_rows


def back_project(onsets, days):
    """Compute reference daily infection estimates with 20 expectation-maximization iterations."""
    density = {delay: delay**2 * math.exp(-delay / 1.7) for delay in range(1, 15)}
    weights = {delay: value / sum(density.values()) for delay, value in density.items()}
    infections = dict.fromkeys(range(-14, days - 1), 1.0)
    for _ in range(20):
        expected = {
            t: sum(w * infections[t - s] for s, w in weights.items())
            for t in range(days)
        }
        ratios = {t: onsets[t] / expected[t] if onsets[t] else 0.0 for t in expected}
        for start in infections:
            observed_weights = {
                start + s: w for s, w in weights.items() if start + s in expected
            }
            infections[start] *= sum(
                w * ratios[t] for t, w in observed_weights.items()
            ) / sum(observed_weights.values())
    return infections


@pytest.mark.parametrize("days", [1, 5, 60])
def test_back_projection_matches_brute_force(spark, days):
    rng = random.Random(days)
    onsets = {"NORTE": [rng.randrange(days) for _ in range(200)], "": [days - 1]}
    cases = [
        make_clean_case(
            departamento=name, fecha_reporte=day(0), fecha_inicio_sintomas=day(offset)
        )
        for name, offsets in onsets.items()
        for offset in [*offsets, -1, days, -40_000]
    ]
    cases.append(make_clean_case(departamento="NO ONSETS", fecha_reporte=day(days - 1)))
    assert_rows(
        infection_back_projection(make_clean_df(spark, cases)),
        [
            (name, day(offset), infections)
            for name, offsets in onsets.items()
            for offset, infections in back_project(Counter(offsets), days).items()
        ],
    )


def test_correlation_peaks_at_true_lag_between_departments(spark):
    rng = random.Random(5)
    cases = [
        make_clean_case(ciudad_municipio=code, fecha_reporte=day(offset + delay))
        for offset in [rng.randrange(60) for _ in range(300)]
        for code, delay in [("05001", 0), ("07001", 4)]
    ]
    register_df = make_input_df(
        spark, "municipalities", map(municipality, ["05001", "07001", "09001"])
    )
    lags = department_lead_lag(make_clean_df(spark, cases), register_df).collect()
    peak = max(lags, key=lambda row: row.correlation)
    assert len(lags) == 43
    assert (*peak[:3], peak.correlation) == ("05", "07", 4, pytest.approx(1))
