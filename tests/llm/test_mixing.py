"""Tests that source mixing meets its targets and that the output matches the plan."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casetide.llm.mixing import mix_sources, plan_mix, rotating_weights
from casetide.llm.prefix_sums import with_prefix_sum
from casetide.session import temporary_settings
from tests.builders import make_df
from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_rows

RNG = random.Random(1)
SOURCES = ["hot"] * 6 + ["a", "b", "Z", None]
ROWS = [
    (n, prose(n, RNG.choice([5, 5, 20, 60])), RNG.choice(SOURCES)) for n in range(900)
]
ROWS += [(901, prose(1, 30), "tiny"), (902, "long " * 20_000, "hot"), *EDGE_CASE_ROWS]


def weights(spark, source_weights):
    return make_df(spark, "source string, weight double", source_weights.items())


def test_weights_rotate_by_code_point_with_null_last(spark):
    weights_df = rotating_weights(documents(spark, ROWS), (1, 2, 3))
    assert dict(weights_df.collect()) == {
        "Z": 1,
        "a": 2,
        "b": 3,
        "hot": 1,
        "tiny": 2,
        None: 3,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"small": 10, "middle": 140, "large": 800, "unweighted": 50}
    docs = documents(spark, [(n, "w " * n, source) for source, n in sizes.items()])
    plan = plan_mix(
        docs, weights(spark, {"small": 1.0, "middle": 1.0, "large": 1.0, "gone": 9.0})
    )
    targets = {"small": 30, "middle": 420, "large": 550, "unweighted": 0}
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(targets)


def test_each_source_is_within_one_document_of_its_target(spark):
    docs = documents(spark, ROWS)
    weights_df = rotating_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights_df).collect()
    assert_rows(
        [row[:3] for row in plan],
        [(i, s, len(split_words(text))) for i, text, s in ROWS],
    )
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row.size for row in source_rows
        )
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
    assert max(row.copies for row in plan) == 3
    assert not any(row.copies for row in plan if not row.size)

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        mixed = check_passthrough_and_collect(
            mix_sources(docs.repartition(5), weights_df), docs
        )
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(doc_id for doc_id, _ in mixed) == planned_copies


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert (
        check_passthrough_and_collect(
            mix_sources(docs, rotating_weights(docs, (1,))), docs
        )
        == []
    )


def test_prefix_sums_accumulate_across_range_partitions(spark):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "9",
    }
    with temporary_settings(spark, no_aqe_conf):
        result_df = with_prefix_sum(spark.range(200), "before", F.col("id"), ["id"])
        assert_rows(result_df, [(n, n * (n - 1) // 2) for n in range(200)])
