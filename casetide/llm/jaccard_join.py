"""Group documents by the exact Jaccard similarity of their shingle sets.

Implements the size-aware join of Deng, Tao and Li (2018). With shingles ordered from rare to
common, two similar sets share two shingles in their short *prefixes*. A small set enumerates the
two-shingle subsets of its prefix, which are selective even when each shingle is common. A large set
has too many subsets, so it scans the inverted lists of its prefix instead. The size boundary is
chosen to minimise the estimated cost. Each subset or inverted list defines a *bucket* of sets.

Grouping avoids enumerating all pairs in a bucket. Its sets are first compared with a pivot, which
connects near-duplicates in linear time. After that, only sets still in different groups are
compared, so no edge that could change a group is missed. Sets generated from the same template also
share buckets, but too late in their prefixes to be similar, so positional filtering prunes them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetide.llm.documents import attach, whole_text
from casetide.llm.shingles import shingle_counters, shingle_sets
from casetide.llm.words import text_chunks
from casetide.operators.components import connected_components
from casetide.operators.skew import join_lookup
from casetide.workspace import Store, materialize, scratch_tables

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
NUM_COUNTERS = 1 << 22
# Number of prefix shingles that two similar sets must share, and therefore the subset size.
OVERLAP = 2


def _text_digest() -> Column:
    return F.unhex(F.sha2(whole_text(), 256)).alias("digest")


def _compute_prefixes(
    texts: DataFrame, shingle_words: int, percent: int, n_counters: int
) -> DataFrame:
    """Replace each text with its shingle set's ``size``, ``prefix`` and bucket entry counts.

    The counts are estimated separately for inverted lists and subsets. Shingles co-occur in
    passages, so a subset is assumed to be as frequent as the rarer of its two shingles.
    """
    counters = texts.sparkSession.sparkContext.broadcast(
        shingle_counters(texts, shingle_words, n_counters)
    )
    mean_count = float(counters.value.mean())

    def build_prefix(shingles: np.ndarray) -> tuple:
        counts = counters.value.take(shingles & (n_counters - 1))
        ranked = np.sort(
            counts.astype(np.uint64) << 32 | np.arange(len(counts), dtype=np.uint64)
        )
        rarest = ranked[: len(counts) * (100 - percent) // 100 + OVERLAP].astype(
            np.uint32
        )
        entry_counts = np.maximum(counts[rarest] - mean_count, 1).cumsum()
        return (
            len(shingles),
            shingles[rarest],
            entry_counts[-1:].sum(),
            entry_counts[:-1].sum(),
        )

    def build_prefix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            cols = map(
                list,
                zip(*map(build_prefix, shingle_sets(chunk["text"], shingle_words))),
            )
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *cols], schema.names
            )

    prefix_ddl = "size long, prefix array<long>, in_lists double, in_subsets double"
    schema = StructType.fromDDL(f"{texts.drop('text').schema.toDDL()}, {prefix_ddl}")
    return texts.mapInArrow(build_prefix_batches, schema)


def min_cost_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the largest set size to treat as small, chosen to minimise the total cost.

    ``costs`` has one tuple per size band: its maximum size, the cost of enumerating its subsets,
    and the cost of scanning its inverted lists. Single-shingle sets are always small.
    """
    bands = sorted(costs)
    extra_costs = accumulate(
        subset_cost - scan_cost for _, subset_cost, scan_cost in bands
    )
    return max(1, min([(0, 1), *zip(extra_costs, (size for size, _, _ in bands))])[1])


def _choose_boundary(prefixes: DataFrame) -> int:
    """Choose the size boundary from costs estimated per size band, with four bands per doubling."""
    bands = prefixes.groupBy(F.floor(4 * F.log2(F.col("size") + 1)).alias("band"))
    costs = bands.agg(F.max("size"), F.sum("in_subsets"), F.sum("in_lists")).drop(
        "band"
    )
    return min_cost_boundary(costs.collect())


def _bucket_entries(prefixes: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Explode each set into bucket entries, with the number of shingles ``skipped`` before each.

    A shared subset gives a pair all the ``votes`` it needs; a shared inverted list gives it one.
    Small sets are also added to the inverted lists if they could be similar to a large set.
    """
    size = F.col("size")
    shingles = prefixes.select(
        "id", size, "prefix", F.posexplode("prefix").alias("at", "shingle")
    )
    skipped = F.greatest(F.col("at") - (OVERLAP - 1), F.lit(0)).alias("skipped")
    preceding = F.when(size == 1, F.col("prefix")).otherwise(
        F.slice("prefix", 1, F.col("at"))
    )
    subset_entries = (
        shingles.filter(size <= boundary)
        .withColumn("first", F.explode(preceding))
        .select(F.xxhash64("first", "shingle"), "id", size, skipped, F.lit(OVERLAP))
    )
    indexed_shingles = shingles.filter(
        (size * 100 >= (boundary + 1) * percent) & (size > 1)
    )
    list_entries = indexed_shingles.select("shingle", "id", size, skipped, F.lit(1))
    return subset_entries.union(list_entries).toDF(
        "bucket", "id", "size", "skipped", "votes"
    )


def _shared_entries(entries: DataFrame) -> DataFrame:
    """Keep only the entries whose bucket contains more than one set."""
    shared_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    return entries.join(materialize(shared_buckets).hint("shuffle_hash"), "bucket")


def _voted_pairs(met: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return candidate pairs (``one``, ``other``) from entries joined to a bucket ``partner``."""
    size, partner = F.col("size"), F.col("partner")
    max_overlap = F.least(size - F.col("skipped"), partner["size"] - partner["skipped"])
    can_be_similar = max_overlap * (100 + percent) >= (size + partner["size"]) * percent
    is_valid_bucket = (F.col("votes") == OVERLAP) | (
        F.greatest(size, partner["size"]) > boundary
    )
    ids = F.col("id"), partner["id"]
    return (
        met.filter(can_be_similar & is_valid_bucket & (ids[0] != ids[1]))
        .groupBy(F.least(*ids).alias("one"), F.greatest(*ids).alias("other"))
        .agg(F.sum("votes").alias("votes"))
        .filter(F.col("votes") >= OVERLAP)
        .drop("votes")
    )


def _pair_with_pivots(entries: DataFrame) -> DataFrame:
    """Join each entry to its bucket's pivot.

    The pivot is the set with the fewest skipped shingles, as it can match the most other sets.
    """
    pivot = F.min(F.struct("skipped", "id", "size")).alias("partner")
    return join_lookup(
        entries, entries.groupBy("bucket").agg(pivot), ["bucket"], "inner"
    )


def _pair_across_groups(entries: DataFrame, percent: int) -> DataFrame:
    """Pair entries in a bucket once if they are in different groups and at least one is *early*.

    An early entry has enough remaining shingles to be similar to a set of its own size, which must
    hold for the smaller set of a similar pair. Only entries outside the bucket's largest group act
    as partners, which avoids a self-join of that group. The early flag is part of the join key, so
    two late entries are never paired.
    """
    size, early = F.col("size"), F.col("early")
    flagged_entries = entries.withColumn(
        "early", (size - F.col("skipped")) * (100 + percent) >= 2 * size * percent
    )
    largest_groups = (
        flagged_entries.groupBy("bucket", "group")
        .agg(F.count("*").alias("members"), F.max(early).alias("early"))
        .groupBy("bucket")
        .agg(
            F.max_by("group", "members").alias("largest"),
            ((F.count("*") > 1) & F.max(early)).alias("can_link"),
        )
        .filter("can_link")
        .drop("can_link")
    )
    eligible = materialize(
        join_lookup(flagged_entries, largest_groups, ["bucket"], "inner")
    )
    group = F.col("group")
    partner_group = F.col("partner.group")
    in_largest = group == F.col("largest")
    partner = F.struct("skipped", "id", "size", "group").alias("partner")
    partners = eligible.filter(~in_largest).select(
        "bucket", early.alias("early_partner"), partner
    )
    probe_keys = F.when(in_largest & early, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    probes = eligible.withColumn("early_partner", F.explode(probe_keys))
    joined = join_lookup(probes, partners, ["bucket", "early_partner"], "inner")
    return joined.filter(
        F.when(early & ~in_largest, group < partner_group).otherwise(
            group != partner_group
        )
    )


def _similar(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                shingle_sets(batch[f"{side}_text"], shingle_words) for side in id_cols
            )
            mask = []
            for left, right in zip(*sides):
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                mask.append(
                    100 * overlap >= percent * (len(left) + len(right) - overlap)
                )
            yield batch.select(id_cols).filter(pa.array(mask, pa.bool_()))

    id_cols = pairs.columns
    candidate_ids = pairs.select(F.explode(F.array(*id_cols)).alias("id")).distinct()
    candidate_texts = join_lookup(
        texts.select("id", "text"), candidate_ids, ["id"], "semi"
    )
    # The text of ``one`` repeats across many pairs, so join it last to avoid shuffling it again.
    for side in reversed(id_cols):
        pairs = pairs.join(
            candidate_texts.toDF(side, f"{side}_text").hint("merge"), side
        )
    return pairs.mapInArrow(verify, "one long, other long")


def _with_group(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``group`` column identifying each set's connected component in ``edges``."""
    components = connected_components(edges).toDF("id", "group")
    return join_lookup(rows, components, ["id"]).withColumn(
        "group", F.coalesce("group", "id")
    )


@dataclass
class _SetIndex:
    """Materialized index tables for a corpus: distinct texts, their prefixes and shared buckets."""

    docs: DataFrame
    shingle_words: int
    percent: int
    boundary: int | None
    n_counters: int
    store: Store

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be from 51 to 100")
        self.texts = self.store(
            self.docs.groupBy(_text_digest())
            .agg(
                F.min("doc_id").cast("long").alias("doc_id"),
                F.first(whole_text()).alias("text"),
            )
            .withColumn("id", F.monotonically_increasing_id())
        )
        self.prefixes = self.store(
            _compute_prefixes(
                self.texts, self.shingle_words, self.percent, self.n_counters
            )
        )
        self.boundary = self.boundary or _choose_boundary(self.prefixes)
        entries = _bucket_entries(self.prefixes, self.percent, self.boundary)
        self.entries = self.store(_shared_entries(entries))

    def candidates(self, met: DataFrame) -> DataFrame:
        """Return the pairs that pass the prefix overlap and positional filters."""
        return _voted_pairs(met, self.percent, self.boundary)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Store and return the ``pairs`` that meet the similarity threshold."""
        return self.store(_similar(pairs, self.texts, self.shingle_words, self.percent))

    def connecting_links(self) -> DataFrame:
        """Return enough similar pairs to preserve the similarity graph's connected components."""
        pivot_pairs = self.store(self.candidates(_pair_with_pivots(self.entries)))
        pivot_edges = self.verified(pivot_pairs)
        grouped = _with_group(self.entries, pivot_edges)
        cross_group_pairs = self.candidates(_pair_across_groups(grouped, self.percent))
        unverified_pairs = self.store(
            cross_group_pairs.join(pivot_pairs, ["one", "other"], "anti")
        )
        return pivot_edges.union(self.verified(unverified_pairs))

    def all_links(self) -> DataFrame:
        """Return every pair of similar sets."""
        joined = _pair_across_groups(
            self.entries.withColumn("group", F.col("id")), self.percent
        )
        return self.verified(self.store(self.candidates(joined)))


def _text_groups(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    boundary: int | None,
    n_counters: int,
) -> DataFrame:
    """Return each distinct text's ``digest``, ``size`` and group representative (``leader``)."""
    with scratch_tables(docs.sparkSession, "similar") as store:
        index = _SetIndex(docs, shingle_words, percent, boundary, n_counters, store)
        edges = index.connecting_links()
        sets = _with_group(
            index.prefixes.select("id", "doc_id", "digest", "size"), edges
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
        sets = materialize(sets.withColumn("own", sort_key))
        leaders = sets.groupBy("group").agg(
            F.min("own").alias("leader"), F.count("*").alias("n")
        )
        with_leaders = join_lookup(
            sets, leaders.filter(F.col("n") > 1).drop("n"), ["group"]
        )
        leader = F.coalesce("leader", "own").alias("leader")
        return materialize(with_leaders.select("digest", "size", leader))


def similar_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    boundary: int | None = None,
    n_counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Two documents are linked if their Jaccard similarity is at least ``percent`` (inclusive), and
    ``component_id`` is the minimum id in the connected component. ``boundary`` overrides the
    cost-based size boundary and ``n_counters`` sets the resolution of the shingle ordering; both
    affect performance but not the result.

    Null, empty or blank text has no shingles and matches nothing, not even its duplicates. Ids are
    only labels: duplicate rows get the same result, and a component's id is null only if all its
    rows have null ids. Long texts are compared in full, other columns are ignored, and an empty
    table produces an empty result.
    """
    groups = _text_groups(docs, shingle_words, percent, boundary, n_counters)
    doc_digests = docs.select(F.col("doc_id").cast("long"), _text_digest())
    leader_ids = groups.select(
        "digest", "size", F.col("leader.doc_id").alias("first_id")
    )
    component = F.when(F.col("size") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return join_lookup(doc_digests, leader_ids, ["digest"], "inner").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return all similar pairs of distinct texts as their minimum ids, ``doc_id`` <= ``other_id``.

    Exact duplicates are not expanded, but ``n`` near-duplicates produce up to ``n * (n - 1) / 2``
    pairs. If only the groups are needed, use `similar_groups`, which treats edge cases identically.
    """
    with scratch_tables(docs.sparkSession, "similar") as store:
        index = _SetIndex(docs, shingle_words, percent, None, NUM_COUNTERS, store)
        edges, doc_ids = index.all_links(), index.prefixes.select("id", "doc_id")
        for side in ("one", "other"):
            edges = edges.join(doc_ids.toDF(side, f"{side}_id"), side)
        ids = F.array_sort(F.array("one_id", "other_id"))
        return materialize(
            edges.select(ids[0].alias("doc_id"), ids[1].alias("other_id"))
        )


def drop_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each of the `similar_groups`.

    Rows without words are always kept. If different texts share the minimum id, the one with the
    smallest SHA-256 is kept. Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = _text_groups(docs, shingle_words, percent, None, NUM_COUNTERS)
    row_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_digest()
    ).alias("own")
    is_leader = F.col("own") == F.struct("leader.doc_id", "leader.digest")
    key_counts = docs.groupBy(row_key).count().withColumn("digest", F.col("own.digest"))
    with_leaders = join_lookup(
        key_counts, groups.filter(F.col("size") > 0), ["digest"], "inner"
    )
    duplicate_keys = with_leaders.filter(~is_leader | (F.col("count") > 1)).select(
        "own", is_leader.alias("leads")
    )
    rows = attach(docs, duplicate_keys, [row_key], "left")
    deduplicated = rows.filter("leads").groupBy("own").agg(F.first("row").alias("row"))
    return (
        rows.filter(F.col("leads").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
