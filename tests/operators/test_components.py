"""Tests for connected components, including with only a few edges per task."""

import random
from itertools import pairwise, product

import pytest

from casetide.operators.components import connected_components
from casetide.session import temporary_settings
from tests import brute_force
from tests.builders import make_df
from tests.odd_rows import NAMES
from tests.support import assert_rows


def assert_components(spark, edges, batch_size):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        result_df = connected_components(
            make_df(spark, "a string, b string", edges), batch_size
        )
    expected = brute_force.components(edges).items()
    assert_rows(
        result_df,
        [(node, min(members)) for node, members in expected if len(members) > 1],
    )


@pytest.mark.parametrize("edges_at_once", [3, 10_000])
def test_components_match_brute_force(spark, edges_at_once):
    rng = random.Random(2)
    chain = pairwise(f"chain {i}" for i in rng.sample(range(60), 60))
    star = (("star", f"ray {i}") for i in range(100))
    random_edges = ((str(rng.randrange(80)), str(rng.randrange(80))) for _ in range(50))
    corner_cases = [
        *pairwise(NAMES[:-2]),
        tuple(NAMES[-2:]),
        ("loop", "loop"),
        *[("x", "y")] * 3,
    ]
    assert_components(
        spark, [*chain, *star, *random_edges, *corner_cases], edges_at_once
    )


@pytest.mark.parametrize("edges_at_once", [5, 200])
def test_deduplicates_edges_found_by_multiple_tasks(spark, edges_at_once):
    assert_components(
        spark, list(product(map(str, range(20)), repeat=2)), edges_at_once
    )
