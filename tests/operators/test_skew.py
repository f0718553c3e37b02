"""Test that skew-resistant windows and joins match the standard ones and distribute hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casetide.operators.skew import (
    join_lookup,
    salted_join,
    with_position,
    with_previous,
)
from casetide.session import temporary_settings
from tests.builders import make_df
from tests.support import assert_rows, physical_plan, values


def over_unsplit_window(window_expr):
    return window_expr.over(Window.partitionBy("key").orderBy("step"))


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [*"abcdefghij", ""]
    data = [(rng.choice(keys), step, rng.choice([None, 1, 2])) for step in range(600)]
    return make_df(
        spark, "key string, step int, value int", [*data, ("once", 0, 7)]
    ).repartition(12)


@pytest.fixture(scope="module")
def lookup(spark):
    labels = [("hot", "H"), ("a", "A"), ("", "blank"), ("unused", "U"), (None, "N")]
    return make_df(spark, "key string, label string", labels)


@pytest.mark.parametrize("block_size", [1, 2, 25, 1000])
def test_with_previous_matches_lag(rows, block_size):
    block = F.floor(F.col("step") / block_size)
    result_df = with_previous(
        rows, "before", F.col("value"), keys=["key"], order=["step"], block=block
    )
    assert_rows(
        result_df,
        rows.withColumn("before", over_unsplit_window(F.lag("value"))).collect(),
    )


@pytest.mark.parametrize("block_size", [1, 25, 1000])
def test_with_position_matches_row_number(rows, block_size):
    block = F.floor(F.col("step") / block_size)
    result_df = with_position(rows, "place", keys=["key"], order=["step"], block=block)
    assert_rows(
        result_df,
        rows.withColumn("place", over_unsplit_window(F.row_number())).collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    left_df = rows.union(rows.withColumn("key", F.lit(None)))
    result_df = salted_join(left_df, lookup, ["key"], how, rows_per_salt=30)
    assert_rows(result_df, left_df.join(lookup, "key", how).collect())


def test_salted_join_distributes_identical_rows_across_partitions(spark, lookup):
    skewed_df = spark.range(2400, numPartitions=24).select(F.lit("hot").alias("key"))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with temporary_settings(spark, no_aqe_conf):
        joined_df = salted_join(skewed_df, lookup, ["key"], rows_per_salt=100)
        partition_ids = values(joined_df, F.spark_partition_id())
    assert len(partition_ids) == 2400
    assert max(map(partition_ids.count, set(partition_ids))) <= 600


def test_lookup_is_broadcast_only_within_size_limit(rows, lookup):
    expected = rows.join(lookup, "key", "left").collect()
    broadcast_join_df = join_lookup(rows, lookup, ["key"])
    shuffle_join_df = join_lookup(rows, lookup, ["key"], broadcast_limit=10)
    assert "SortMergeJoin" not in physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in physical_plan(shuffle_join_df)
    assert_rows(broadcast_join_df, expected)
    assert_rows(shuffle_join_df, expected)
