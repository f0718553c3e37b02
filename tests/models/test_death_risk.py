"""Tests that the fitted odds ratios minimise the L2-regularised log loss on case-level data."""

import random
from datetime import date

import numpy as np
import pytest

from casetide.models.death_risk import death_odds_ratios
from tests.builders import make_clean_case, make_clean_df, day

UNUSABLE_CASES = [
    make_clean_case(recuperado="Activo"),
    make_clean_case(recuperado="N/A"),
    make_clean_case(recuperado="Fallecido", edad_anios=-1.0),
    make_clean_case(recuperado="Recuperado", edad_anios=120.5),
]


def get_regression_features(case):
    return {
        "intercept": 1,
        "age_decades": (case["edad_anios"] - 45) / 10,
        "male": case["sexo"] == "M",
        "minority": case["cod_etnia"] in range(1, 6),
        "imported": case["tipo_contagio"] == "Importado",
        "years": (case["fecha_reporte"] - date(2021, 1, 1)).days / 365,
    }


def closed_cases(count, is_fatal):
    rng = random.Random(9)
    return [
        make_clean_case(
            edad_anios=age,
            recuperado="Fallecido" if is_fatal(age, rng.random()) else "Recuperado",
            sexo=rng.choice(["F", "M", "Desconocido"]),
            cod_etnia=rng.choice([None, 0, 1, 5, 6]),
            tipo_contagio=rng.choice(["Importado", "Relacionado"]),
            fecha_reporte=day(rng.randrange(-300, 300, 100)),
        )
        for age in [
            0.0,
            120.0,
            *(float(rng.randrange(0, 100, 10)) for _ in range(count - 2)),
        ]
    ]


@pytest.mark.parametrize(
    "cases",
    [
        pytest.param(
            closed_cases(3000, lambda age, rand: rand < (age / 120) ** 3), id="usual"
        ),
        pytest.param(closed_cases(300, lambda age, rand: age > 50), id="separable"),
        pytest.param(closed_cases(2, lambda age, rand: age > 50), id="two cases"),
    ],
)
def test_gradient_is_zero_at_fitted_coefficients(spark, cases):
    fitted = death_odds_ratios(
        make_clean_df(spark, [*cases, *UNUSABLE_CASES])
    ).collect()
    died = np.array([case["recuperado"] == "Fallecido" for case in cases])
    assert {row[2:] for row in fitted} == {(len(cases), died.sum())}
    assert [row.term for row in fitted] == list(get_regression_features(cases[0]))

    features = np.array(
        [list(get_regression_features(case).values()) for case in cases]
    )
    coefficients = np.log([row.odds_ratio for row in fitted])
    probabilities = 1 / (1 + np.exp(-features @ coefficients))
    gradient = features.T @ (probabilities - died) + [0, *coefficients[1:]]
    assert np.abs(gradient).max() < 1e-8


@pytest.mark.parametrize("outcome", ["Fallecido", "Recuperado"])
def test_single_outcome_class_returns_no_odds_ratios(spark, outcome):
    cases = make_clean_df(spark, [make_clean_case(recuperado=outcome), *UNUSABLE_CASES])
    assert death_odds_ratios(cases).collect() == []
