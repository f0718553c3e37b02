"""Count candidate matches per record for hundreds of patterns with bounded shuffle storage.

Pairs with a given pattern agree on every subset of its agreeing fields. One shuffle keyed on such a
subset (a *pass*) therefore covers all patterns that share it, and their blocks are built within the
tasks. Passes run in batches (*sweeps*), and each sweep's shuffle data is released before the next.
"""

import math
import operator
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide import models
from casetide.models.patterns import (
    FIELDS,
    Pattern,
    as_set,
    has_field,
    decode_field_mask,
    field_subsets,
)
from casetide.operators.skew import join_lookup
from casetide.workspace import Store

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(models)

# Record counts keyed by is_event, then by the bitmask of non-null fields.
PresenceCounts = dict[bool, dict[int, int]]

ROWS_PER_BUCKET = 200_000
# A sweep shuffles up to this multiple of the record count, or SMALL_SWEEP_ROWS if that is larger,
# since that many rows fit easily on any disk.
SHUFFLES_PER_SWEEP = 2
SMALL_SWEEP_ROWS = 3_000_000
# The sample is only used to choose shuffle keys. It does not affect counts or links.
KEY_SAMPLE_ROWS = 10_000
MAX_KEY_SHARE = 0.1

_COUNT_SCHEMA = "agreeing int, differing int, pairs bigint"
_PARTNER_SCHEMA = "record bigint, is_event boolean, agreeing int, differing int, partners bigint, partner bigint"


class _Bucket:
    """An in-memory group of event and entry records made up of complete blocks."""

    def __init__(self, rows: pd.DataFrame):
        self.values = {name: rows[name].to_numpy(np.int64) for name in FIELDS}
        self.present = rows["present"].to_numpy(int)
        self.copies = rows["copies"].to_numpy(int)
        self.is_event = rows["is_event"].to_numpy(bool)
        # A kind encodes a side and a presence mask. Kinds from the same side are never compared.
        self.kind, kinds = pd.factorize(2 * self.present + self.is_event)
        present, side = np.divmod(kinds, 2)
        self.compared = np.where(side[:, None] != side, present[:, None] & present, -1)

    def blocks(self, rows: np.ndarray, field_mask: int) -> np.ndarray:
        """Return a block id for each of ``rows``, shared by rows that agree on ``field_mask``."""
        hashes = (self.values[name][rows] for name in decode_field_mask(field_mask))
        return pd.factorize(
            reduce(operator.xor, hashes, np.zeros(len(rows), np.int64))
        )[0]

    def partners(self, field_mask: int, compared_mask: int) -> np.ndarray:
        """Return the count and row index sum of each row's candidates that agree on ``field_mask``.

        Records are aggregated into one cell per block and kind, so only cells are joined.
        """
        totals = np.zeros((2, len(self.kind)), np.int64)
        is_comparable = self.compared == compared_mask
        rows = np.flatnonzero(is_comparable.any(axis=1)[self.kind])
        block = self.blocks(rows, field_mask)
        event_counts = np.bincount(block, self.is_event[rows])
        has_both_sides = ((event_counts > 0) & (event_counts < np.bincount(block)))[
            block
        ]
        if not has_both_sides.any():
            return totals
        rows = rows[has_both_sides]
        block = block[has_both_sides]
        cell, cell_keys = pd.factorize(block * len(is_comparable) + self.kind[rows])
        block, kind = np.divmod(cell_keys, len(is_comparable))
        cells = pd.DataFrame({"block": block, "cell": np.arange(len(cell_keys))})
        is_event_cell = np.bincount(cell, self.is_event[rows]) > 0
        pairs = (
            cells[is_event_cell]
            .merge(cells[~is_event_cell], on="block")
            .to_numpy()[:, 1:]
        )
        pairs = pairs[is_comparable[kind[pairs[:, 0]], kind[pairs[:, 1]]]]
        left = pairs.ravel()
        right = pairs[:, ::-1].ravel()
        for total, values in zip(totals, (self.copies[rows], rows)):
            total[rows] = np.bincount(
                left, np.bincount(cell, values)[right], len(cell_keys)
            )[cell]
        return totals


def _count_uncontested_pairs(
    rows: pd.DataFrame, patterns: list[Pattern]
) -> pd.DataFrame:
    bucket, counts = _Bucket(rows), []
    for pattern in patterns:
        match_counts, index_sums = bucket.partners(pattern.agreeing, pattern.compared)
        event_idx = np.flatnonzero(bucket.is_event & (match_counts == 1))
        entry_idx = index_sums[event_idx]
        is_pair = match_counts[entry_idx] == 1
        for name in decode_field_mask(pattern.differing):
            is_pair &= bucket.values[name][event_idx] != bucket.values[name][entry_idx]
        counts.append((*pattern, is_pair.sum()))
    return pd.DataFrame(counts, columns=[*Pattern._fields, "pairs"])


def _find_best_matches(
    rows: pd.DataFrame, patterns: list[Pattern], weights: Mapping[Pattern, float]
) -> pd.DataFrame:
    """Count each record's candidate matches for its highest-weight patterns.

    Inclusion-exclusion removes candidates that agree on more than the pattern's agreeing fields.
    Their row indices also cancel out, so if one candidate remains, the index sum is its row index.
    """
    bucket = _Bucket(rows)
    best_weights = np.full(len(rows), -np.inf)
    results = []
    keys = pd.DataFrame(
        {"record": rows.get("pool", rows["record"]), "is_event": bucket.is_event}
    )
    for pattern in sorted(patterns, key=weights.get, reverse=True):
        match_counts, index_sums = sum(
            (-1) ** mask.bit_count()
            * bucket.partners(pattern.agreeing | mask, pattern.compared)
            for mask in field_subsets(pattern.differing)
        )
        idx = np.flatnonzero((match_counts > 0) & (best_weights <= weights[pattern]))
        best_weights[idx] = weights[pattern]
        match_ids = rows["record"].to_numpy()[
            np.where(match_counts[idx] == 1, index_sums[idx], 0)
        ]
        matches = keys.iloc[idx].assign(**pattern._asdict())
        results.append(matches.assign(partners=match_counts[idx], partner=match_ids))
    return pd.concat(results)


class _BlockingPass(NamedTuple):
    """Patterns that share a blocking ``key``, with the sides and presence masks they apply to."""

    key: int
    patterns: list[Pattern]
    kinds: list[tuple[bool, int]]
    rows: int


class Blocking:
    """Multi-pass blocking over a stored table of ``records``.

    Each row has a ``record`` id, ``is_event``, a ``present`` bitmask of non-null fields, a hash of
    each field's name and value, and the number of duplicates it represents (``copies``).

    When a pattern's agreeing fields are too skewed to fit in a task, records that are identical on
    all compared fields are pre-aggregated into a pool before the shuffle. The pool's result then
    applies to each of its records.
    """

    def __init__(
        self, records: DataFrame, presence_counts: PresenceCounts, store: Store
    ):
        self.records = records
        self.presences = presence_counts
        self.store = store
        row_count = max(records.count(), 1)
        self.rows_per_sweep = max(SHUFFLES_PER_SWEEP * row_count, SMALL_SWEEP_ROWS)
        projected = records.select("is_event", "present", "copies", *FIELDS)
        sample = _Bucket(
            projected.sample(min(KEY_SAMPLE_ROWS / row_count, 1.0), seed=0).toPandas()
        )
        size_limit = max(
            min(ROWS_PER_BUCKET / row_count, MAX_KEY_SHARE) * len(sample.kind), 1
        )

        def max_block_size(key: int) -> int:
            rows = np.flatnonzero(sample.present & key == key)
            return np.bincount(sample.blocks(rows, key)).max(initial=0)

        self.even_keys = {
            key
            for key in field_subsets(as_set(FIELDS))
            if max_block_size(key) <= size_limit
        }

    def unrivalled_pairs(self, patterns: Collection[Pattern]) -> Counter[Pattern]:
        """Count pairs per pattern where neither record has another candidate on the same fields."""
        pair_counts = Counter()
        for sweep in self._sweeps(patterns):
            counts = self._per_bucket(sweep, _count_uncontested_pairs, _COUNT_SCHEMA)
            totals = counts.groupBy(*Pattern._fields).agg(F.sum("pairs").alias("pairs"))
            pair_counts.update(
                {Pattern(*pattern): n for *pattern, n in self.store(totals).collect()}
            )
        return pair_counts

    def best_partners(self, weights: Mapping[Pattern, float]) -> DataFrame:
        """Count each record's candidates (``partners``) for its highest-weight patterns per pass.

        ``partner`` is the candidate's record id when the count is one, and is undefined otherwise.
        """
        results = [self.records.sparkSession.read.schema(_PARTNER_SCHEMA).parquet()]
        for sweep in self._sweeps(weights):
            matches = self._per_bucket(
                sweep, partial(_find_best_matches, weights=weights), _PARTNER_SCHEMA
            )
            if self._is_pooled(sweep):
                by_pool = self.store(
                    matches.drop("is_event").withColumnRenamed("record", "pool")
                )
                members = join_lookup(self._members(sweep), by_pool, ["pool"], "inner")
                matches = members.select(*matches.columns)
            results.append(self.store(matches))
        return reduce(DataFrame.union, results)

    def _passes(self, patterns: Collection[Pattern]) -> Iterator[_BlockingPass]:
        """Plan passes greedily: balanced keys covering the most patterns first, skewed keys last."""
        remaining = sorted(patterns)
        while remaining:
            agreeing = np.array([pattern.agreeing for pattern in remaining])
            coverage = (
                (np.count_nonzero(agreeing & key == key), key) for key in self.even_keys
            )
            num_covered, key = max(coverage, default=(0, 0))
            key = key if num_covered else remaining[0].agreeing
            is_covered = agreeing & key == key if num_covered else agreeing == key
            selected = [
                pattern for pattern, covered in zip(remaining, is_covered) if covered
            ]
            remaining = [
                pattern
                for pattern, covered in zip(remaining, is_covered)
                if not covered
            ]
            compared_masks = {pattern.compared for pattern in selected}
            kinds = [
                (side, mask)
                for side in self.presences
                for mask in self.presences[side]
                if any(
                    mask & other in compared_masks for other in self.presences[not side]
                )
            ]
            if kinds:
                yield _BlockingPass(
                    key,
                    selected,
                    kinds,
                    sum(self.presences[s][mask] for s, mask in kinds),
                )

    def _sweeps(self, patterns: Collection[Pattern]) -> Iterator[list[_BlockingPass]]:
        sweep = []
        for next_pass in self._passes(patterns):
            is_full = sum(p.rows for p in sweep) + next_pass.rows > self.rows_per_sweep
            if sweep and (
                is_full or self._is_pooled(sweep) != self._is_pooled([next_pass])
            ):
                yield sweep
                sweep = []
            sweep.append(next_pass)
        if sweep:
            yield sweep

    def _is_pooled(self, sweep: list[_BlockingPass]) -> bool:
        return sweep[0].key not in self.even_keys

    def _members(self, sweep: list[_BlockingPass]) -> DataFrame:
        """Assign each record a ``bucket`` per pass, zeroing fields the pass does not compare."""
        plan = []
        for pass_id, (key, patterns, kinds, row_count) in enumerate(sweep):
            compared_mask = reduce(
                operator.or_, (pattern.compared for pattern in patterns)
            )
            num_buckets = math.ceil(row_count / ROWS_PER_BUCKET)
            plan += [
                (*kind, pass_id, key, compared_mask, num_buckets) for kind in kinds
            ]
        passes = self.records.sparkSession.createDataFrame(
            plan,
            "is_event boolean, present int, pass int, key int, compared int, buckets int",
        )

        def mask_fields(mask_col: str) -> list[Column]:
            return [
                F.when(has_field(mask_col, n), F.col(n)).otherwise(0).alias(n)
                for n in FIELDS
            ]

        bucket = F.pmod(F.xxhash64(*mask_fields("key")), F.col("buckets")).alias(
            "bucket"
        )
        members = self.records.join(
            F.broadcast(passes), ["is_event", "present"]
        ).select(
            "pass",
            bucket,
            "is_event",
            "present",
            *mask_fields("compared"),
            "copies",
            "record",
        )
        if self._is_pooled(sweep):
            return members.withColumn(
                "pool", F.xxhash64("pass", "is_event", "present", *FIELDS)
            )
        return members

    def _per_bucket(
        self,
        sweep: list[_BlockingPass],
        search_fn: Callable[[pd.DataFrame, list[Pattern]], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        members = self._members(sweep)
        if self._is_pooled(sweep):
            members = members.groupBy(*members.drop("copies", "record").columns).agg(
                F.sum("copies").alias("copies"), F.min("record").alias("record")
            )
        parallelism = members.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(sum(p.rows for p in sweep) / ROWS_PER_BUCKET), parallelism
        )

        def process_bucket(rows: pd.DataFrame) -> pd.DataFrame:
            return search_fn(rows, sweep[rows["pass"].iloc[0]].patterns)

        buckets = members.repartition(num_partitions, "pass", "bucket").groupBy(
            "pass", "bucket"
        )
        return buckets.applyInPandas(process_bucket, schema)
