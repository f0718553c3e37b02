"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.workspace import materialize


def with_prefix_sum(
    df: DataFrame, output_col: str, value: Column, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of ``value``, ordered by ``sort_keys``.

    Rows are range-partitioned into roughly equal sizes, even if the key distribution is skewed.
    Each partition is summed independently, and only its total is gathered and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*sort_keys).withColumn("_range", F.spark_partition_id())
    )
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_range",
            (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias(
                "_start"
            ),
        )
    )
    window = Window.partitionBy("_range").orderBy(*sort_keys)
    running_total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return partitioned.join(F.broadcast(partition_offsets), "_range").select(
        *df.columns, (F.col("_start") + running_total - value).alias(output_col)
    )
