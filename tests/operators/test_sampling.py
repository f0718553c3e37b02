"""Tests for sampling, case-control matching and k-anonymity, including partition independence."""

import random
from collections import Counter

import pytest

from casetide.operators import sampling
from tests.builders import make_clean_case, make_clean_df, day
from tests.support import assert_rows


@pytest.fixture(scope="module")
def current():
    """Return the latest row per case ID. Deaths outnumber recoveries in SUR, and ISLA is tiny."""
    rng = random.Random(6)
    outcomes_by_department = {
        "NORTE": ["Recuperado"] * 600 + ["Fallecido"] * 150 + ["Activo"] * 20,
        "SUR": ["Recuperado"] * 21 + ["Fallecido"] * 60,
        "ISLA": ["Fallecido", "N/A"],
        "": ["Recuperado"],
    }
    cases = [
        make_clean_case(
            id_de_caso=f"{department}{i}",
            departamento=department,
            recuperado=outcome,
            sexo=rng.choice("FFFM"),
            edad_anios=rng.choice([-1.0, 5.0, 85.0, 999.0]),
            fecha_reporte=day(rng.choice([3, 4, 40])),
        )
        for department, outcomes in outcomes_by_department.items()
        for i, outcome in enumerate(outcomes)
    ]
    return {row["id_de_caso"]: row for row in cases}


@pytest.fixture(scope="module")
def clean(spark, current):
    """Return a DataFrame of the current rows plus outdated versions, duplicates and null IDs."""
    rows = list(current.values())
    outdated = [
        row | {"fecha_reporte": day(0), "recuperado": "Activo"} for row in rows[::3]
    ]
    null_id_rows = [make_clean_case(id_de_caso=None, recuperado="Fallecido")] * 30
    return make_clean_df(spark, [*rows, *outdated, *[rows[0]] * 400, *null_id_rows])


def test_samples_up_to_twenty_cases_per_stratum(clean, current):
    sample = sampling.stratified_sample(clean).collect()
    sizes = Counter(
        (row["departamento"], row["recuperado"]) for row in current.values()
    )
    assert_rows(
        [(*row[:3], row.stratum_cases, row.weight) for row in sample],
        [
            (*stratum, i + 1, size, size / min(size, 20))
            for stratum, size in sizes.items()
            for i in range(min(size, 20))
        ],
    )
    assert len({row.id_de_caso for row in sample}) == len(sample)
    for row in sample:
        case = current[row.id_de_caso]
        assert (case["departamento"], case["recuperado"]) == row[:2]


def test_sample_depends_on_seed_but_not_partitioning(clean):
    sample = set(sampling.stratified_sample(clean).collect())
    assert set(sampling.stratified_sample(clean.repartition(7)).collect()) == sample
    assert set(sampling.stratified_sample(clean, seed=1).collect()) != sample


def test_sample_is_uniform_within_strata(spark):
    cases = [
        make_clean_case(id_de_caso=str(i), departamento=str(i // 100))
        for i in range(10_000)
    ]
    sample = sampling.stratified_sample(make_clean_df(spark, cases)).collect()
    decile_counts = Counter(int(row.id_de_caso) % 100 // 10 for row in sample)
    assert all(150 < decile_counts[decile] < 250 for decile in range(10))


@pytest.mark.parametrize("cases_per_piece", [7, sampling.CASES_PER_CHUNK])
def test_control_matching_maximizes_pairs_without_replacement(
    clean, current, cases_per_piece
):
    def get_stratum(case_id):
        case = current[case_id]
        is_80_plus = case["edad_anios"] >= 80
        return (
            case["departamento"],
            case["sexo"],
            is_80_plus,
            case["fecha_reporte"].month,
        )

    def get_ids_by_outcome(outcome):
        return [
            case_id
            for case_id, case in current.items()
            if case["recuperado"] == outcome
        ]

    death_ids = get_ids_by_outcome("Fallecido")
    recovered_ids = get_ids_by_outcome("Recuperado")
    deaths = Counter(map(get_stratum, death_ids))
    controls = Counter(map(get_stratum, recovered_ids))
    rows = sampling.matched_controls(clean, cases_per_piece=cases_per_piece).collect()
    assert_rows(
        [(row.id_de_caso, row.stratum_deaths, row.stratum_controls) for row in rows],
        [
            (case_id, deaths[get_stratum(case_id)], controls[get_stratum(case_id)])
            for case_id in death_ids
        ],
    )
    pairs = {
        row.id_de_caso: row.control_id for row in rows if row.control_id is not None
    }
    assert Counter(map(get_stratum, pairs)) == deaths & controls
    assert len(set(pairs.values()) & set(recovered_ids)) == len(pairs)
    assert all(
        get_stratum(death) == get_stratum(control) for death, control in pairs.items()
    )
    rerun_df = sampling.matched_controls(
        clean.repartition(5), cases_per_piece=cases_per_piece
    )
    assert_rows(rerun_df, rows)


def test_release_generalizes_locations_only_as_needed(spark):
    people = [("NORTE", "ALTO", "F")] * 5
    people += [("NORTE", "BAJO", "F")] * 4 + [("NORTE", "RÍO", "F")]
    people += [("SUR", "ALTO", "F")] * 3 + [("ISLA", "FARO", "F")] * 2
    people += [("NORTE", "ALTO", "M")] * 4
    cases = [
        make_clean_case(
            id_de_caso=str(i), departamento=department, municipio=place, sexo=sex
        )
        for i, (department, place, sex) in enumerate(people)
    ]
    groups_df = sampling.k_anonymous_groups(make_clean_df(spark, cases))
    release_df = sampling.released_cases(groups_df).select(
        "departamento", "municipio", "sexo"
    )
    assert_rows(
        release_df,
        [("NORTE", "ALTO", "F"), ("NORTE", None, "F"), (None, None, "F")] * 5,
    )
    assert_rows(groups_df.filter("withheld").select("sexo", "cases"), [("M", 4)])


def test_group_exceeding_chunk_size_is_fully_released(spark):
    size = 2 * sampling.CASES_PER_CHUNK + 1
    cases_df = make_clean_df(
        spark, [make_clean_case(id_de_caso=str(i)) for i in range(5)]
    )
    group_df = sampling.k_anonymous_groups(cases_df).replace(5, size, "cases")
    assert sampling.released_cases(group_df).count() == size
