"""Tests for epidemic curve clustering against profiles and centroids computed from case counts."""

import random
from datetime import date

import numpy as np
import pytest

from casetide.models.curve_types import municipality_curve_clusters
from tests.builders import make_clean_case, make_clean_df, make_input_df, municipality
from tests.support import assert_rows


def collect_curve_clusters(spark, monthly_cases):
    cases = [
        make_clean_case(ciudad_municipio=code, fecha_reporte=date(2021, month, 5))
        for code, counts in {**monthly_cases, "unregistered": [30], None: [30]}.items()
        for month, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    municipalities_df = make_input_df(
        spark, "municipalities", map(municipality, monthly_cases)
    )
    return sorted(
        municipality_curve_clusters(
            make_clean_df(spark, cases), municipalities_df
        ).collect()
    )


def test_assigns_each_municipality_to_nearest_centroid(spark):
    rng = random.Random(11)
    counts = {f"{n:05}": [20, *rng.choices([0, 0, 3, 10, 40], k=5)] for n in range(60)}
    rows = collect_curve_clusters(spark, counts)
    assert [row[:2] for row in rows] == [
        (code, sum(monthly)) for code, monthly in counts.items()
    ]
    labels = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]

    profiles = np.array(
        [np.divide(monthly, sum(monthly)) for monthly in counts.values()]
    )
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).all()
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))


def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark):
    counts = {"1": [20, 0], "2": [10, 10], "3": [40, 0], "too few": [9, 10]}
    assert_rows(
        collect_curve_clusters(spark, counts),
        [("1", 20, 1, 0.0), ("2", 20, 2, 0.0), ("3", 40, 1, 0.0)],
    )


def test_identical_profiles_form_single_cluster(spark):
    assert collect_curve_clusters(spark, {"1": [20], "2": [25]}) == [
        ("1", 20, 1, 0.0),
        ("2", 25, 1, 0.0),
    ]
