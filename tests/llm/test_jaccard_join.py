"""Tests for the similarity join against an all-pairs reference, across set size boundaries."""

import random
from itertools import combinations

import pytest

from casetide.llm import jaccard_join
from casetide.llm.jaccard_join import (
    min_cost_boundary,
    drop_similar,
    similar_groups,
    similar_pairs,
)
from tests.llm.brute_force import jaccard_components, get_shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_rows


def corpus():
    rng, texts = random.Random(4), []
    for size in [1, 2, 4, 5, 8, 12, 16, 23, 30, 45, 70, 150, 300]:
        base = prose(size, size)
        texts += [
            base,
            base.upper().replace(" ", "\n"),
            *(f"{base} {prose(n, n)}" for n in (1, 3)),
        ]
        texts += [
            replace_random_words(base, n, rng.randint(1, 1 + size // 50))
            for n in range(8)
        ]
    chain = prose("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(rng.choices("xy", k=rng.randrange(5, 40))) for _ in range(60)]
    texts += ["Élan vital", "élan vital"]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("words", "percent", "boundary", "n_counters"),
    [(4, 85, None, 1 << 16), (4, 85, 1, 256), (5, 80, 41, 1 << 16), (2, 60, 1000, 256)],
)
def test_groups_match_brute_force_components(
    spark, words, percent, boundary, n_counters
):
    rows = corpus()
    result = similar_groups(
        documents(spark, rows), words, percent, boundary, n_counters
    )
    assert_rows(result, jaccard_components(rows, words, percent))


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = [row[:2] for row in corpus() if row[0] is not None]
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    shingle_sets = [
        (doc_id, get_shingles(text, 5)) for text, doc_id in min_id_by_text.items()
    ]
    expected = [
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    assert_rows(similar_pairs(documents(spark, rows)), expected)


def test_threshold_is_inclusive_and_near_duplicates_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    original_similar = jaccard_join._similar
    pair_counts = []

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_similar", spy_similar)
    words = prose("tie", 23).split()
    rows = [(n, replace_random_words(prose("hot", 200), n, 1)) for n in range(600)]
    rows += [
        (700, " ".join(words)),
        (701, " ".join(words[:20])),
        (702, " ".join(words[4:])),
    ]
    result = similar_groups(documents(spark, rows), 4, 85).select(
        "doc_id", "component_id"
    )
    assert_rows(
        result, [*((n, 0) for n in range(600)), (700, 700), (701, 700), (702, 702)]
    )
    assert sum(pair_counts) < 5 * len(rows)


def test_shared_template_does_not_cause_candidate_explosion(spark, monkeypatch):
    original_voted_pairs = jaccard_join._voted_pairs
    candidate_counts = []

    def spy_voted_pairs(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_voted_pairs(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_voted_pairs", spy_voted_pairs)
    rows = [(n, f"{prose('template', 180)} {prose(n, 22)}") for n in range(1000)]
    rows += [(1000, replace_random_words(rows[7][1], 7, 1))]
    result = similar_groups(documents(spark, rows), 4, 85, boundary=1)
    expected = [*((n, n) for n in range(1000)), (1000, 7)]
    assert_rows(result.select("doc_id", "component_id"), expected)
    assert sum(candidate_counts) < 30 * len(rows)


def test_boundary_minimizes_total_cost():
    assert min_cost_boundary([(40, 90, 30), (5, 1, 4), (10, 6, 5), (20, 10, 50)]) == 20
    assert min_cost_boundary([(0, 0, 0), (9, 7, 3)]) == min_cost_boundary([]) == 1


def test_keeps_one_row_per_group(spark):
    long_text = prose(1, 400_000)
    dup_text = prose(2, 50)
    rows = [
        (3, long_text),
        (2, replace_random_words(long_text, 1, 500)),
        (5, dup_text),
        (4, dup_text),
        (None, dup_text),
    ]
    docs = documents(spark, [*rows, (9002, ""), *EDGE_CASE_ROWS])
    expected = [rows[1], rows[3], (9002, ""), *{row[:2] for row in EDGE_CASE_ROWS}]
    assert_rows(check_passthrough_and_collect(drop_similar(docs), docs), expected)


def test_empty_table(spark):
    assert_rows(similar_groups(documents(spark, [])), [])
