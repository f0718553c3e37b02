"""Window functions and joins that stay parallel on skewed keys.

A standard window sends all rows for a key to one task. Here the caller also supplies a *block*: an
expression that splits each key's ordered rows into contiguous ranges of bounded size. Rows are
sorted within each block, and only one or two rows per block are shuffled together for each key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from casetide.workspace import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024**2
HASH_ENTRY_BYTES = 32
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 100_000


def with_previous(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add column ``name`` with ``lag(value)`` per key. ``order`` must be a total ordering."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    flagged = rows.withColumn("_block", block).withColumns(
        {
            name: F.lag(value).over(block_window),
            "_opens": F.lag(F.lit(False), default=True).over(block_window),
            "_closes": F.lead(F.lit(False), default=True).over(block_window),
        }
    )
    # The first and last rows of a key's blocks share a partition; interior rows are split by block.
    interior_block = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_block"))
    boundary_window = Window.partitionBy(*keys, interior_block).orderBy(*order)
    previous = F.when(F.col("_opens"), F.lag(value).over(boundary_window)).otherwise(
        F.col(name)
    )
    return flagged.withColumn(name, previous).drop("_block", "_opens", "_closes")


def with_position(
    rows: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add column ``name`` with the row number per key, ordered by ``block``, then ``order``.

    Row numbers start at 1. The block and keys must be non-null. ``rows`` is read twice, so it
    should be materialized or cheap to recompute.
    """
    blocked = rows.withColumn("_block", block)
    cumulative_window = Window.partitionBy(*keys).orderBy("_block")
    block_offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"))
        .withColumn("_before", F.sum("_size").over(cumulative_window) - F.col("_size"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    return blocked.join(block_offsets, [*keys, "_block"]).select(
        *rows.columns, (F.col("_before") + block_row_number).alias(name)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``rows`` in proportion to its row count.

    Only lookup rows for hot keys are replicated. A key hash and salt count are broadcast for up
    to `MAX_SALTED_KEYS` hot keys. Any other key is joined unsalted, as its share of the rows is
    too small to cause significant skew.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    hot_keys = materialize(
        rows.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # Salt by input partition id, because a hash would give duplicate rows the same salt.
    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-row size of ``value``: an 8-byte slot plus any variable-length data."""
    payload_bytes = F.lit(0)
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda total, item: total + _estimate_value_bytes(item, dtype.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)) + 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``rows`` to a smaller derived ``lookup`` without sending a hot key to a single task.

    The lookup's size is estimated during materialization. It is broadcast if it fits within
    ``broadcast_limit`` bytes; otherwise the join falls back to `salted_join`.
    """
    observation = Observation()
    row_bytes = sum(
        _estimate_value_bytes(lookup[field.name], field.dataType)
        for field in lookup.schema
    )
    total_bytes = F.sum(row_bytes + HASH_ENTRY_BYTES).alias("bytes")
    lookup = materialize(lookup.observe(observation, total_bytes))
    if (observation.get["bytes"] or 0) > broadcast_limit:
        return salted_join(rows, lookup, keys, how)
    return rows.join(F.broadcast(lookup), list(keys), how)
