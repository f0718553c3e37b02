"""Mix corpus sources to target weights using systematic sampling.

Each document's expected copy count is ``target / source size``. Within a source, one random offset
is added to the cumulative sum of these counts, and a document is emitted once for each integer its
interval crosses. Its copy count is therefore the expected count rounded up or down. Documents are
ordered by size, so a source's sampled word count differs from its target by at most the length of
its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.documents import attach, document_key, whole_text, word_count
from casetide.llm.prefix_sums import with_prefix_sum
from casetide.operators.skew import join_lookup
from casetide.workspace import materialize

# Sum expected copy counts as decimals so the result does not depend on partitioning.
COPIES_TYPE = "decimal(20, 12)"
OFFSET_STEPS = 10**12


def _source_group() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("group")


def rotating_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by name with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_prefix_sum(
        sources, "rank", F.lit(1), [F.col("source").asc_nulls_last()]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        words, capped_words, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        rate = (
            (words * fraction - (capped_words or 0)) / active_weight
            if active_weight
            else 0.0
        )
        if rate <= words_per_weight:
            target = F.least(cap, weight * words_per_weight)
            return sources.select("group", "source_size", target.alias("target"))
        words_per_weight = rate


def _sample_copies(
    docs: DataFrame, weights: DataFrame, fraction: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return one row per source and document, with ``copies`` for each of its ``n_rows`` rows."""
    sizes = docs.select(
        _source_group(), document_key(), word_count(whole_text()).alias("size")
    )
    unique_docs = materialize(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    n_words = F.col("size") * F.col("n_rows")
    weight_df = weights.groupBy(_source_group()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = unique_docs.groupBy("group").agg(F.sum(n_words).alias("source_size"))
    sources = materialize(
        sources.join(weight_df, "group", "left").fillna({"weight": 0.0})
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    expected = rate.cast(COPIES_TYPE)
    joined = join_lookup(
        unique_docs,
        _compute_source_targets(sources, fraction, max_epochs),
        ["group"],
        "inner",
    )
    # Earlier sources only shift the offset of the cumulative sum, so it stays uniform.
    sort_keys = ["group", n_words, F.xxhash64(F.lit(seed), "key"), "key"]
    cumulative = with_prefix_sum(joined, "before", expected, sort_keys)
    offset_steps = F.pmod(F.xxhash64(F.lit(seed), "group"), F.lit(OFFSET_STEPS))
    start = F.col("before") + (offset_steps / OFFSET_STEPS).cast(COPIES_TYPE)
    return cumulative.withColumn(
        "copies", (F.floor(start + expected) - F.floor(start)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled into the mix.

    ``weights`` has columns ``source`` and ``weight``. The word budget is ``fraction`` times the
    corpus word count, with each source's target capped at ``max_epochs`` times its own word count.
    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    and ``copies``.

    Null is treated as a regular source. Documents with no words and sources with no weight are
    never sampled. Duplicate rows are sampled together and get the same copy count. Ties in size
    are broken by a hash seeded with ``seed``, so results are deterministic. Documents are never
    truncated, other columns are ignored, and empty input produces an empty plan.
    """
    plan = _sample_copies(docs, weights, fraction, max_epochs, seed)
    exploded = plan.select("*", F.explode(F.sequence(F.lit(1), "n_rows")))
    return exploded.select(
        "key.doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from `plan_mix`, preserving all columns."""
    plan = _sample_copies(docs, weights, fraction, max_epochs, seed)
    sampled = plan.filter(F.col("copies") > 0).select("group", "key", "copies")
    joined = attach(docs, sampled, [_source_group(), document_key()], "inner")
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
