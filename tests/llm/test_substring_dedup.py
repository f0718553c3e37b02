"""Tests for each substring deduplication code path against a brute-force sliding window."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetide.llm.substring_dedup import drop_repeats, report_repeats
from casetide.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import deduplicate_word_windows, split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_rows

TEXTS = st.text("abc", max_size=14)


@given(st.lists(TEXTS, max_size=5), TEXTS, st.integers(0, 5))
def test_matching_statistics_equal_brute_force_search(passages, text, cutoff):
    automaton = SuffixAutomaton.empty()
    for position, passage in enumerate(passages):
        automaton.add(passage, position)
    reference = " ".join(passages[:cutoff])
    expected = [
        max(end - start for start in range(end + 1) if text[start:end] in reference)
        for end in range(1, len(text) + 1)
    ]
    assert list(automaton.matching_statistics(text, cutoff)) == expected


def corpus():
    rng = random.Random(3)
    article = prose("article", 120)

    def sample_excerpt():
        start = rng.randrange(90)
        return " ".join(
            article.split()[start : start + rng.choice([5, 19, 20, 21, 45])]
        )

    texts = [
        f"{prose(n, n % 30)}\t{sample_excerpt()}\n{prose(-n, 9)} {sample_excerpt()}"
        for n in range(80)
    ]
    texts += [replace_random_words(article, n, n % 6) for n in range(30)] + [
        article.upper()
    ]
    texts += [" ".join(rng.choices("xy", k=300)) for _ in range(10)]
    texts += ["la " * 100, "tick tock " * 40, prose("twice", 20), prose("twice", 20)]
    rng.shuffle(texts)
    rows = [(index - 50, text) for index, text in enumerate(texts)]
    return [*rows, *rows[:20], (None, article), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("window", "bounds"),
    [
        (20, {}),
        (20, {"broadcast_passages": 0}),
        (12, {"broadcast_passages": 5, "shard_passages": 4}),
        (3, {"broadcast_passages": 20}),
    ],
)
def test_removes_words_in_duplicate_windows(spark, window, bounds):
    rows = corpus()
    retained_words = deduplicate_word_windows(rows, window)
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(words),
            " ".join(words),
        )
        for doc_id, text, *_ in rows
        for words in [retained_words[doc_id, text]]
    ]
    report = report_repeats(documents(spark, rows), window, **bounds).collect()
    assert_rows(
        [(*row[:3], " ".join(split_words(row.text))) for row in report], expected
    )
    assert all(
        sum(end - start for start, end in row.spans) == row.n_removed for row in report
    )


def test_preserves_whitespace_regardless_of_text_length(spark):
    long_text = prose(1, 400_000)
    passage = prose(2, 60)
    rows = [
        (1, f"{long_text} {passage}"),
        (2, f" Title\n\n{passage}\nThe\tend.\n"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    expected = [
        rows[0],
        (2, " Title\n\nThe\tend.\n"),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    assert_rows(check_passthrough_and_collect(drop_repeats(docs), docs), expected)


def test_empty_input_returns_empty_report(spark):
    assert_rows(report_repeats(documents(spark, [])), [])
