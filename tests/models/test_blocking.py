"""Tests for blocking against a brute-force pairwise comparison of synthetic records."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from casetide.models import blocking
from casetide.models.patterns import FIELDS, Pattern, as_set, decode_field_mask
from casetide.workspace import scratch_tables
from tests.builders import make_df

SCHEMA = ", ".join(
    ["record bigint, is_event boolean, present int, copies bigint"]
    + [f"{name} bigint" for name in FIELDS]
)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    cardinalities = (1, 6, 2, 9, 1, 1, 9, 2, 1)
    hashes = {
        name: [rng.getrandbits(63) for _ in range(n)]
        for name, n in zip(FIELDS, cardinalities)
    }
    missing_field_sets = [[], [], [], ["edad_anios"], ["municipio"], FIELDS[1:7]]
    return [
        {
            "record": 2**60 + index,
            "is_event": index % 2 == 0,
            "present": as_set(FIELDS) - as_set(rng.choice(missing_field_sets)),
            "copies": rng.choice([1] * 7 + [3]),
            **{name: rng.choice(hashes[name]) for name in FIELDS},
        }
        for index in range(160)
    ]


@pytest.fixture(scope="module")
def partners(records):
    """Map each record ID to its (candidate ID, pattern) pairs, one per copy of the candidate."""
    candidates = defaultdict(list)
    for left, right in product(records, records):
        if left["is_event"] != right["is_event"]:
            compared = left["present"] & right["present"]
            agreeing = as_set(
                name
                for name in decode_field_mask(compared)
                if left[name] == right[name]
            )
            pattern = Pattern(agreeing, compared - agreeing)
            candidates[left["record"]] += [(right["record"], pattern)] * right["copies"]
    return candidates


@pytest.fixture
def blocks(spark, records, monkeypatch):
    """Yield a Blocking with row limits low enough for several buckets and sweeps, some pooled."""
    monkeypatch.setattr(blocking, "ROWS_PER_BUCKET", 40)
    monkeypatch.setattr(blocking, "SMALL_SWEEP_ROWS", 600)
    presence_counts = {
        side: Counter(
            record["present"] for record in records if record["is_event"] == side
        )
        for side in (True, False)
    }
    with scratch_tables(spark, "blocks") as store:
        yield blocking.Blocking(
            store(make_df(spark, SCHEMA, records)), presence_counts, store
        )


def test_unambiguous_pair_counts_match_brute_force(records, partners, blocks):
    def has_unique_candidate(record_id, pattern):
        agreeing = pattern.agreeing
        compared = pattern.compared
        candidates = (
            p for _, p in partners[record_id] if p.agreeing & agreeing == agreeing
        )
        return sum(candidate.compared == compared for candidate in candidates) == 1

    expected = Counter(
        pattern
        for event_id in (record["record"] for record in records if record["is_event"])
        for entry_id, pattern in partners[event_id]
        if has_unique_candidate(event_id, pattern)
        and has_unique_candidate(entry_id, pattern)
    )
    patterns = {
        pattern for candidates in partners.values() for _, pattern in candidates
    }
    assert len(expected) > 3 and +blocks.unrivalled_pairs(patterns) == expected


def test_best_candidates_match_brute_force(partners, blocks):
    patterns = {
        pattern for candidates in partners.values() for _, pattern in candidates
    }
    weights = {
        p: float(p.agreeing.bit_count() - 3 * p.differing.bit_count()) for p in patterns
    }

    def filter_to_max_weight(by_pattern):
        max_weight = max(map(weights.get, by_pattern))
        return {
            pattern: value
            for pattern, value in by_pattern.items()
            if weights[pattern] == max_weight
        }

    actual = defaultdict(dict)
    for row in blocks.best_partners(weights).collect():
        pattern = Pattern(row.agreeing, row.differing)
        assert pattern not in actual[row.record]
        actual[row.record][pattern] = (row.partners, row.partners == 1 and row.partner)
    for record_id, candidates in partners.items():
        counts = Counter(pattern for _, pattern in candidates)
        expected = {
            p: (counts[p], counts[p] == 1 and candidate_id)
            for candidate_id, p in candidates
        }
        assert filter_to_max_weight(actual[record_id]) == filter_to_max_weight(expected)
