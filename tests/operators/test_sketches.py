"""Test that sketch estimates stay within their error bounds."""

import random
from collections import Counter, defaultdict
from itertools import product

from casetide.operators import sketches
from casetide.sources.tables import write_table
from tests.builders import make_clean_case, make_clean_df, day, make_df


def ids(spark, case_ids):
    return make_df(spark, "id_de_caso string", [(case_id,) for case_id in case_ids])


def test_stored_sketches_estimate_distinct_ids_at_every_grouping_level(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        (rng.choice(["NORTE", "NORTE", "SUR"]), day(rng.choice([0, 31])), str(i))
        for i in rng.choices(range(12_000), k=30_000)
    ]
    rows += [("", day(0), "")] * 9 + [("NO IDS", day(0), None), ("SUR", day(0), None)]
    groups = defaultdict(list)
    for department, month, case_id in rows:
        if case_id is not None:
            for key in product([department, None], [month, None]):
                groups[key].append(case_id)

    clean_df = make_df(
        spark, "departamento string, fecha_reporte date, id_de_caso string", rows
    )
    sketches_df = write_table(
        sketches.case_id_sketches(clean_df.repartition(3)), str(tmp_path)
    )
    totals = {
        row[:2]: row for row in sketches.distinct_case_totals(sketches_df).collect()
    }
    assert totals.keys() == groups.keys()
    for key, members in groups.items():
        assert totals[key].entries == len(members)
        assert abs(totals[key].distinct_ids - len(set(members))) <= 0.03 * len(
            set(members)
        )


def test_recovery_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    rng = random.Random(8)
    durations_by_type = {
        "PCR": [int(rng.lognormvariate(3, 1)) for _ in range(20_000)],
        " PCR": [3, 40_000],
        None: [0],
    }

    def make_recovery(days, recovery_type, **overrides):
        dates = {"fecha_inicio_sintomas": day(0), "fecha_recuperado": day(days)}
        return (
            make_clean_case(
                recuperado="Recuperado", tipo_recuperacion=recovery_type, **dates
            )
            | overrides
        )

    cases = [
        make_recovery(
            days, recovery_type and rng.choice([recovery_type, recovery_type.lower()])
        )
        for recovery_type, durations in durations_by_type.items()
        for days in durations
    ]
    cases += [
        make_recovery(-1, "PCR"),
        make_recovery(5, "PCR", recuperado="Activo"),
        make_recovery(5, "PCR", fecha_inicio_sintomas=None),
    ]
    rows = sketches.recovery_quantiles(
        make_clean_df(spark, cases).repartition(3)
    ).collect()
    assert {row.tipo_recuperacion: row.cases for row in rows} == {
        "PCR": 20_000,
        " PCR": 2,
        None: 1,
    }
    for row, percent in product(rows, (25, 50, 75, 95)):
        durations, estimate = (
            durations_by_type[row.tipo_recuperacion],
            row[f"p{percent}_days"],
        )
        assert estimate in durations
        assert 100 * sum(days < estimate for days in durations) <= (percent + 1) * len(
            durations
        )
        assert 100 * sum(days <= estimate for days in durations) >= (percent - 1) * len(
            durations
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    known_ids = ["", *(f"{i:024}" for i in range(20_000))]
    new_ids = [" ", *(f"new {i}" for i in range(10_000))]
    sent_ids = [*known_ids[::2], *new_ids, *[known_ids[2]] * 5_000, None]
    known_df = ids(spark, [*known_ids, *[known_ids[1]] * 10_000, None])
    bloom_df = write_table(sketches.known_id_filter(known_df), str(tmp_path))
    rows = sketches.screen_events(ids(spark, sent_ids), bloom_df).collect()

    assert {row.id_de_caso: row.messages for row in rows} == Counter(sent_ids[:-1])
    flagged_ids = {row.id_de_caso for row in rows if row.probably_known}
    assert flagged_ids >= set(known_ids[::2])
    assert len(flagged_ids & set(new_ids)) < 0.01 * len(new_ids)
    assert bloom_df.count() * 8 * len(sketches.BLOOM_WORD_COLUMNS) < 2 * len(known_ids)


def test_empty_bloom_filter_matches_no_ids(spark):
    bloom_df = sketches.known_id_filter(ids(spark, [None]))
    assert sketches.screen_events(ids(spark, ["1"]), bloom_df).collect() == [
        ("1", 1, False)
    ]
