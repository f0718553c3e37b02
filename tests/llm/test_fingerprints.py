"""Tests that digests depend only on their own text and that similarity tracks content overlap."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casetide.llm import fingerprints
from casetide.llm.fingerprints import (
    entropy_ranks,
    fingerprint,
    fingerprint_similarity,
    window_entropies,
)
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


@pytest.fixture(scope="module")
def ranks(spark):
    return entropy_ranks(
        documents(spark, [(n, prose(n, 500)) for n in range(40)] + EDGE_CASE_ROWS)
    )


def test_rolling_entropy_matches_per_window_entropy():
    data = (prose(1, 60) + "a" * 80).encode() + bytes(range(100))
    expected = [
        -sum(
            n / 64 * math.log2(n / 64)
            for n in Counter(data[start : start + 64]).values()
        )
        for start in range(len(data) - 63)
    ]
    actual = window_entropies(np.frombuffer(data, np.uint8))
    assert actual == pytest.approx(np.array(expected) / 6 * 1023, abs=1.01)
    assert actual.min() == 0 and actual.max() == 1023


def test_selects_local_rank_minima_with_enough_votes(ranks):
    text = prose(2, 21_000)
    scores = ranks[window_entropies(np.frombuffer(text.encode(), np.uint8))]
    starts = np.maximum(np.arange(-63, len(scores)), 0)
    votes = Counter(
        start + scores[start:end].argmin() for end, start in enumerate(starts, 1)
    )
    texts = fingerprints._ConcatenatedTexts(pa.array([text]))
    actual = texts.feature_places(ranks) - texts.bounds[0]
    assert len(scores) > fingerprints.SLICE_WINDOWS
    assert actual.tolist() == sorted(
        offset for offset, count in votes.items() if count >= 16
    )


def test_digest_is_independent_of_other_rows_in_batch(spark, ranks):
    rows = [(n, prose(n % 5, 30 * (n % 5))) for n in range(20)] + [
        (20, prose(7, 400_000))
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    for text, digest in docs.select(
        "text", fingerprint(F.col("text"), ranks)
    ).collect():
        assert [digest.encode()] == fingerprints._ConcatenatedTexts(
            pa.array([text or ""])
        ).digests(ranks)
        assert any(base64.b64decode(digest)) == bool(text)
        assert len(digest) <= 344 + 0.06 * len(text or "")


def test_similarity_tracks_content_overlap(spark, ranks):
    first, second, third, fourth, other = (prose(n, 1500) for n in "abcde")
    full_text = first + second + third + fourth
    cases = [
        (full_text, full_text, 1, 1),
        (full_text, first + second + third + other, 0.6, 0.85),
        (full_text, other + first + second + third, 0.4, 0.85),
        (full_text, first + prose("f", 4500), 0.15, 0.35),
        (full_text, prose("g", 6000), 0, 0.02),
        (full_text, "short", 0, 0.02),
        ("short", "shore", 0, 0),
        (None, "", 1, 1),
        ("", "short", 0, 0),
    ]
    pairs = make_df(spark, "one string, other string", [case[:2] for case in cases])
    base, other = (fingerprint(F.col(name), ranks) for name in pairs.columns)
    actual = pairs.select(
        fingerprint_similarity(base, other), fingerprint_similarity(other, base)
    ).collect()
    for (score, reverse_score), (*_, low, high) in zip(actual, cases):
        assert low <= score <= high and score == pytest.approx(reverse_score)


def test_empty_table_returns_default_ranks(spark):
    empty_df = documents(spark, [])
    assert entropy_ranks(empty_df).tolist() == list(range(1024))
    assert fingerprints.fingerprint_documents(empty_df).collect() == []
