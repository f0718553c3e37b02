"""Test outbreak clusters and transmission routes against brute-force implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise, product

import pytest

from casetide.operators import spread
from tests import brute_force
from tests.builders import make_clean_case, make_clean_df, day, make_input_df
from tests.support import assert_rows


def make_case(code, day_offset, imported=False):
    source = "Importado" if imported else "Relacionado"
    return make_clean_case(
        ciudad_municipio=code, fecha_reporte=day(day_offset), tipo_contagio=source
    )


def make_random_cases_and_borders(seed, cases):
    """Generate random cases and directed border edges.

    Covers missing codes, a self-loop, isolated nodes and municipalities without cases.
    """
    rng = random.Random(seed)
    codes = [f"{i:02}" for i in range(30)]
    borders = {tuple(rng.sample([*codes, "empty"], 2)) for _ in range(40)} | {
        ("00", "00")
    }
    case_codes = [*codes, *["00"] * 15, "island", "", None]
    return [
        make_case(rng.choice(case_codes), rng.randrange(70), rng.random() < 0.015)
        for _ in range(cases)
    ], sorted(borders)


def run(operator, spark, cases, borders):
    return operator(
        make_clean_df(spark, cases),
        make_input_df(spark, "municipality_borders", borders),
    )


def outbreaks_by_brute_force(cases, borders):
    week = timedelta(days=7)
    counts = Counter(
        (
            row["fecha_reporte"] - timedelta(row["fecha_reporte"].weekday()),
            row["ciudad_municipio"],
        )
        for row in cases
        if row["ciudad_municipio"] is not None
    )
    hot_spots = [
        (w, c)
        for (w, c), count in counts.items()
        if count >= max(3, 2 * counts[w - week, c])
    ]
    outbreaks = brute_force.components(
        ((week_a, a), (week_b, b))
        for (week_a, a), (week_b, b) in product(hot_spots, hot_spots)
        if abs(week_a - week_b) <= week
        and (a == b or (a, b) in borders or (b, a) in borders)
    )
    return [
        (
            *node[::-1],
            counts[node],
            *min(members),
            len(members),
            sum(map(counts.get, members)),
        )
        for node, members in outbreaks.items()
    ]


def routes_by_brute_force(cases, borders):
    """Compute routes by scanning cases chronologically, with each day's imported cases first."""
    routes = {}
    for report_date, is_local, code in sorted(
        (
            row["fecha_reporte"],
            row["tipo_contagio"] != "Importado",
            row["ciudad_municipio"],
        )
        for row in cases
        if row["ciudad_municipio"] is not None
    ):
        sources = [
            (arrival_date, other, origin, hops)
            for other, (arrival_date, _, origin, hops) in routes.items()
            if arrival_date < report_date
            and ((code, other) in borders or (other, code) in borders)
        ]
        if not is_local:
            routes.setdefault(code, (report_date, None, code, 0))
        elif sources:
            _, source, origin, hops = min(sources)
            routes.setdefault(code, (report_date, source, origin, hops + 1))
    return [(code, *route) for code, route in routes.items()]


@pytest.mark.parametrize("seed", [1, 2])
def test_outbreaks_match_brute_force(spark, seed):
    cases, borders = make_random_cases_and_borders(seed, cases=900)
    expected = outbreaks_by_brute_force(cases, borders)
    assert {1, 2, 3} <= {row[-2] for row in expected}
    assert_rows(run(spread.outbreak_clusters, spark, cases, borders), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_routes_match_brute_force(spark, seed):
    cases, borders = make_random_cases_and_borders(seed, cases=500)
    expected = routes_by_brute_force(cases, borders)
    assert {0, 1, 2} <= {row[-1] for row in expected}
    assert_rows(run(spread.spread_from_imports, spark, cases, borders), expected)


def test_long_route_supersedes_later_import_and_its_downstream_routes(spark):
    path = [f"{i:02}" for i in range(2 * spread.HOPS_PER_PASS + 2)]
    cases = [make_case(code, i, imported=i == 0) for i, code in enumerate(path)]
    cases += [
        make_case(path[-1], 90, imported=True),
        make_case("beyond", 95),
        make_case("same day", 0),
    ]
    borders = [*pairwise([*path, "beyond"]), ("same day", path[0])]
    expected = routes_by_brute_force(cases, borders)
    assert expected[-1] == ("beyond", day(95), path[-1], path[0], len(path))
    assert_rows(run(spread.spread_from_imports, spark, cases, borders), expected)
