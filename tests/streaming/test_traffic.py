"""Compare approximate streaming aggregations with exact counts."""

import random
from collections import Counter, defaultdict

from casetide.streaming.traffic import FrequentPlaces, RollingDistinctCases
from tests.builders import messages, minute, payload
from tests.streaming.harness import drop_last_commits, run_batch


def make_location_payload(department, municipality, **overrides):
    return payload(
        departamento_nom=department, ciudad_municipio_nom=municipality, **overrides
    )


def test_detects_frequent_locations_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    frequent = {("NORTE", "ALTO"): 9_000, ("", ' "a", b'): 400, ("SUR", "ALTO"): 300}
    infrequent = {("SUR", "BAJO"): 239} | {
        ("SUR", f"junk {n}"): 1 for n in range(20_061)
    }
    locations = list(Counter(frequent | infrequent).elements())
    assert len(locations) == 30_000
    locations += [("NORTE", None), (None, "ALTO")] * 500
    random.Random(15).shuffle(locations)
    input_messages = messages(
        (minute(0), make_location_payload(*location)) for location in locations
    )

    job = FrequentPlaces(spark, str(tmp_path))
    run_batch(job, input_messages[:20_000])
    [progress] = run_batch(job, input_messages[20_000:])
    estimates = {row[:2]: row.messages for row in job.result().collect()}
    assert progress.stateOperators[0].numRowsTotal == 1
    assert estimates.keys() == frequent.keys()
    assert all(
        abs(estimates[location] - frequent[location]) <= 30 for location in frequent
    )


def test_rolling_estimates_are_within_tolerance_after_crash_recovery(spark, tmp_path):
    rng = random.Random(16)
    hours = sorted([0, 24, 80, *(rng.uniform(0, 30) for _ in range(6000))])
    ids = [None, "", *map(str, range(4000))]
    names = [None, "", "A", "AA", *map(str, range(20))]
    reports = [
        (hour, rng.choice(ids), tuple(rng.choices(names, k=2))) for hour in hours
    ]
    input_messages = messages(
        (minute(60 * hour), make_location_payload(*location, id_de_caso=case_id))
        for hour, case_id, location in reports
    )
    job = RollingDistinctCases(spark, str(tmp_path))
    run_batch(job, input_messages[:2500])
    run_batch(job, input_messages[2500:])
    drop_last_commits(job)
    run_batch(job, [])

    reports_by_window = defaultdict(list)
    for hour, case_id, location in reports:
        for start in range(int(hour) - 23, int(hour) + 1):
            reports_by_window[minute(60 * start)].append((case_id, location))
    estimates = {row.window_start: row for row in job.result().collect()}
    assert estimates.keys() == reports_by_window.keys()
    for start, window_reports in reports_by_window.items():
        exact_id_count = len({case_id for case_id, _ in window_reports} - {None})
        exact_location_count = len(
            {location for _, location in window_reports if None not in location}
        )
        assert estimates[start].messages == len(window_reports)
        assert (
            abs(estimates[start].distinct_ids - exact_id_count) <= 0.03 * exact_id_count
        )
        assert (
            abs(estimates[start].distinct_places - exact_location_count)
            <= 0.03 * exact_location_count
        )
