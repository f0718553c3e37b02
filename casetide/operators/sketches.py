"""Mergeable sketches for approximate distinct counts, quantiles and set membership."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.cases import age_band, case_count, is_recovered
from casetide.functions.columns import all_of, all_not_null, evaluate_once
from casetide.functions.dates import month_start

# 2**14 HyperLogLog registers: at most 16 kB per sketch, and a standard error below 1%.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 10_000

# A split-block Bloom filter (Putze et al., 2007): an id sets one bit in each word of one block.
# Twelve bits per id give a false positive rate of about 0.4%.
BLOOM_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
BLOOM_BITS_PER_ID = 12


def distinct_sketch(*columns: str) -> Column:
    """Aggregate combinations of ``columns`` into a HyperLogLog sketch, skipping any with a null.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(all_not_null(*columns), F.xxhash64(*columns)), SKETCH_PRECISION
    )


def distinct_estimate(sketch_column: str) -> Column:
    """Return an aggregate that merges a column of sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def case_id_sketches(clean: DataFrame) -> DataFrame:
    """Sketch non-null case ids per department and month, with the row count as ``entries``."""
    return (
        clean.filter(all_not_null("id_de_caso"))
        .groupBy("departamento", month_start().alias("report_month"))
        .agg(
            F.count("*").alias("entries"),
            distinct_sketch("id_de_caso").alias("id_sketch"),
        )
    )


def distinct_case_totals(sketches: DataFrame) -> DataFrame:
    """Merge `case_id_sketches` by department, by month and overall. A null key means "all"."""
    return sketches.cube("departamento", "report_month").agg(
        F.sum("entries").alias("entries"),
        distinct_estimate("id_sketch").alias("distinct_ids"),
    )


def recovery_quantiles(
    clean: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of onset-to-recovery days by age band, severity and recovery type."""
    days = F.datediff("fecha_recuperado", "fecha_inicio_sintomas")
    quantiles = [pct / 100 for pct in percentiles]
    return (
        clean.filter(is_recovered())
        .withColumn("days", evaluate_once(days))
        .filter(F.col("days") >= 0)
        .groupBy(
            age_band().alias("age_band"),
            "estado",
            F.upper("tipo_recuperacion").alias("tipo_recuperacion"),
        )
        .agg(
            case_count(),
            F.percentile_approx("days", quantiles, QUANTILE_ACCURACY).alias("days"),
        )
        .withColumns(
            {f"p{pct}_days": F.col("days")[i] for i, pct in enumerate(percentiles)}
        )
        .drop("days")
    )


def _bloom_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id_de_caso"), F.lit(num_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return an id's single-bit mask for each word, selected by six bits of a second hash."""
    second_hash = F.xxhash64(F.lit("bits"), "id_de_caso")
    one = F.lit(1).cast("bigint")
    return {
        word: F.call_function(
            "shiftleft",
            one,
            F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(BLOOM_WORD_COLUMNS)
    }


def known_id_filter(
    cases: DataFrame, bits_per_id: int = BLOOM_BITS_PER_ID
) -> DataFrame:
    """Build a Bloom filter of the case ids as a table with one row per non-empty block.

    Its size grows with the number of ids, so it is built and probed with shuffles and never
    collected on a single node.
    """
    ids = cases.filter(all_not_null("id_de_caso"))
    cardinality = ids.agg(F.approx_count_distinct("id_de_caso")).first()[0]
    num_blocks = max(
        1, math.ceil(cardinality * bits_per_id / (64 * len(BLOOM_WORD_COLUMNS)))
    )
    return (
        ids.groupBy(_bloom_block_index(num_blocks).alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()))
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def screen_events(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count messages per id in ``events`` and check each id against a stored `known_id_filter`.

    There are no false negatives, but a small fraction of new ids are false positives.
    """
    first_row = bloom_filter.select("blocks").first()
    all_bits_set = all_of(
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bloom_bit_masks().items()
    )
    return (
        events.filter(all_not_null("id_de_caso"))
        .groupBy("id_de_caso")
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "block", _bloom_block_index(first_row["blocks"] if first_row else 1)
        )
        .join(bloom_filter, "block", "left")
        .select(
            "id_de_caso",
            "messages",
            all_bits_set.eqNullSafe(True).alias("probably_known"),
        )
    )
