"""Test duplicate case ID clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

from casetide.operators.duplicates import PERSON_SIGNATURE, duplicate_case_clusters
from tests import brute_force
from tests.builders import make_clean_case, make_clean_df, day
from tests.support import assert_rows


def entry(case_id, age, **overrides):
    dates = {
        column: day(0) for column in PERSON_SIGNATURE if column.startswith("fecha")
    }
    return make_clean_case(
        id_de_caso=case_id, edad_anios=float(age), **(dates | overrides)
    )


def is_same_person(left, right):
    both_have_ids = left["id_de_caso"] is not None and right["id_de_caso"] is not None
    return both_have_ids and all(
        left[column] is not None and left[column] == right[column]
        for column in PERSON_SIGNATURE
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(3)
    random_rows = [
        entry(
            rng.choice([None, "", *map(str, range(150))]),
            rng.randrange(40),
            sexo=rng.choice("FM"),
            ciudad_municipio=rng.choice(["05001", "5001", None]),
            fecha_diagnostico=rng.choice([day(0), day(0), day(1), None]),
        )
        for _ in range(300)
    ]
    chain = [entry(f"chain {n}", 100 + n + step) for n in range(30) for step in (0, 1)]
    large_cluster = [entry(f"crowd {n}", 200) for n in range(200)]
    single_id_duplicates = [entry("alone", 300)] * 3 + [entry(None, 300)]
    rows = [*random_rows, *chain, *large_cluster, *single_id_duplicates]

    clusters = brute_force.components(
        (left["id_de_caso"], right["id_de_caso"])
        for left, right in combinations(rows, 2)
        if is_same_person(left, right)
    )
    expected = [
        (case_id, min(ids), len(ids))
        for case_id, ids in clusters.items()
        if len(ids) > 1
    ]
    assert ("chain 29", "chain 0", 30) in expected
    assert_rows(
        duplicate_case_clusters(make_clean_df(spark, rows).repartition(3)), expected
    )
