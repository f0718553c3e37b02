"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    min_edit_distance,
)
from tests.builders import make_df
from tests.llm.brute_force import substring_distance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_rows


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def add_typos(text, n_edits, rng):
    """Deliberately corrupt a text by inserting, deleting and replacing letters."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["q", "", "q" + text[pos]]) + text[pos + 1 :]
    return " ".join(text.split())


@given(st.text("abç", min_size=1, max_size=90), st.text("abç", max_size=120))
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert min_edit_distance(pattern, text) == substring_distance(pattern, text)


@pytest.mark.parametrize(
    ("percent", "shard_chars"), [(10, 10**6), (25, 150), (0, 10**6)]
)
def test_finds_exactly_the_matches_within_max_edit_distance(
    spark, percent, shard_chars
):
    rng = random.Random(percent)
    items = [prose(f"item {n}", n_words) for n, n_words in enumerate([4, 6, 11, 16])]
    rows = []
    for i in range(150):
        item = rng.choice(items)
        leak = add_typos(item, rng.randrange(len(item) * percent // 100 + 4), rng)
        padding = [prose(rng.random(), rng.randrange(3)) for _ in range(2)]
        rows.append((i, f"{padding[0]} {leak} {padding[1]}".strip()))
    result = find_contamination(
        documents(spark, rows),
        benchmark(spark, enumerate(items)),
        percent,
        shard_chars=shard_chars,
    )
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in rows
        for item_id, item in enumerate(items)
        if (distance := substring_distance(item, text)) <= len(item) * percent // 100
    }
    assert 20 < len(expected) < len(rows)
    assert {
        (row.doc_id, *match) for row in result.collect() for match in row.matches
    } == expected


def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    item = "What is the capital of the invented land of Zürbania?"
    items = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "a")]
    )
    leaks = [
        (1, "WHAT!! is\nthe capital, of the  invented land of ZÜRBANIA"),
        (None, item),
    ]
    leaks += [(2, f"{prose(2, 400_000)} {item}")]
    clean = [(3, item[:26]), (4, item[26:]), *EDGE_CASE_ROWS]
    docs = documents(spark, leaks + clean).coalesce(1).sortWithinPartitions("doc_id")
    assert_rows(
        check_passthrough_and_collect(drop_contaminated(docs, items), docs),
        [row[:2] for row in clean],
    )
    flagged = (
        find_contamination(docs, items)
        .filter("contaminated")
        .select("doc_id", "n_items")
    )
    assert_rows(flagged, [(1, 2), (None, 2), (2, 2)])


def test_empty_tables(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert_rows(
        find_contamination(documents(spark, []), benchmark(spark, [(1, prose(1, 9))])),
        [],
    )
