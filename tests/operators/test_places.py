"""Test fuzzy place name matching against a brute-force search of the municipality register."""

import random
import unicodedata
from collections import Counter
from functools import cache

from casetide.operators.places import resolve_places, with_official_places
from tests.builders import (
    make_clean_case,
    make_clean_df,
    make_df,
    make_input_df,
    municipality,
)
from tests.support import assert_rows

REGISTER = [
    municipality("05001", "SAN JOSÉ", "NORTE"),
    municipality("05002", "SAN JOSUÉ", "NORTE"),
    municipality("05003", 'EL "ALTO", D.E.', "NORTE"),
    municipality("06001", "SAN JOSÉ", "MONTE"),
    municipality("07001", "PEÑA", "SUR"),
    municipality("07002", "PENA", "SUR"),
    municipality("08001", "Ó", "Ñ"),
]


def normalize_name(name):
    decomposed = unicodedata.normalize("NFD", name)
    return (
        "".join(c for c in decomposed if not unicodedata.combining(c))
        .upper()
        .strip(" ")
    )


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def find_best_match(department, name):
    distances = {
        code: edits(normalize_name(department), normalize_name(ref_department))
        + edits(normalize_name(name), normalize_name(ref_name))
        for code, ref_name, _, ref_department, *_ in REGISTER
    }
    min_distance = min(distances.values())
    closest = [code for code, distance in distances.items() if distance == min_distance]
    if min_distance > 2:
        return None, None, 0
    return closest[0] if len(closest) == 1 else None, min_distance, len(closest)


def add_typos(name, rng):
    """Return the name with up to two random typos and randomly varied formatting."""
    for _ in range(rng.choice([0, 0, 1, 2])):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "X", "\U0001f9a0"])
            + name[pos + rng.randrange(2) :]
        )
    return rng.choice(
        [name, name.lower(), f" {name} ", unicodedata.normalize("NFD", name)]
    )


def test_resolved_places_match_brute_force(spark):
    rng = random.Random(4)
    raw_places = [
        (add_typos(row[3], rng), add_typos(row[1], rng)) for row in REGISTER * 60
    ]
    raw_places += [("", ""), ("MORTE", "SAN JOSE"), (None, "PENA"), ("SUR", None)]
    events_df = make_df(
        spark, "departamento_nom string, ciudad_municipio_nom string", raw_places
    )
    expected = [
        (*place, message_count, *find_best_match(*place))
        for place, message_count in Counter(raw_places).items()
        if None not in place
    ]
    assert {row[-1] for row in expected} == {0, 1, 2}
    assert_rows(
        resolve_places(events_df, make_input_df(spark, "municipalities", REGISTER)),
        expected,
    )


def resolve_location(case):
    matched_code, *_ = find_best_match(case["departamento"], case["municipio"])
    lookup = {row[0]: row for row in REGISTER}
    code = (case["ciudad_municipio"] or "").zfill(5)
    if not matched_code and code not in lookup:
        return case | {"located_by": None}
    if matched_code and code in lookup:
        match_type = "code_and_names" if code == matched_code else "names_against_code"
    else:
        match_type = "names" if matched_code else "code"
    columns = ("ciudad_municipio", "municipio", "cod_departamento", "departamento")
    return (
        case
        | dict(zip(columns, lookup[matched_code or code]))
        | {"located_by": match_type}
    )


def test_keeps_all_cases_and_resolves_by_name_with_code_fallback(spark):
    rng = random.Random(17)
    cases = [
        make_clean_case(
            departamento=add_typos(department, rng),
            municipio=add_typos(name, rng),
            ciudad_municipio=rng.choice([code, code[1:], "06001", "99999", "", None]),
            cod_departamento=None,
        )
        for code, name, _, department, *_ in REGISTER * 40
    ]
    cases += cases[:1] * 200
    expected = [tuple(resolve_location(case).values()) for case in cases]
    assert len({row[-1] for row in expected}) == 5
    register_df = make_input_df(spark, "municipalities", REGISTER)
    assert_rows(
        with_official_places(make_clean_df(spark, cases), register_df), expected
    )
