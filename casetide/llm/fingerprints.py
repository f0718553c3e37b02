"""Similarity digests built from statistically improbable features (Roussev, 2010).

Each 64-byte window is ranked by how rare its entropy is in the corpus. A window that ranks first in
enough neighbourhoods is selected as a feature. Selection depends only on nearby bytes, so texts
that share a passage also share features. Features are inserted into a chain of small Bloom filters,
and two digests are compared by how far their bit overlap exceeds that expected by chance.

A digest is the Base64-encoded filter chain: about 4% of the text's size, and at least one filter.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.documents import whole_text
from casetide.llm.words import as_bytes, mix_bits, sliding_minimum, text_chunks

WINDOW_BYTES = 64
ENTROPY_LEVELS = 1024
NEIGHBOURHOOD = 64
MIN_POPULARITY = 16
FILTER_ADDRESS_BITS = 11
FILTER_BITS = 1 << FILTER_ADDRESS_BITS
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# An overlap is significant once it is this many standard deviations above the expected overlap.
SIGNIFICANCE = 4.0

# Windows are scored in slices that fit in the CPU cache, with a margin on both sides.
POSITION_BITS = 17
SLICE_WINDOWS = (1 << POSITION_BITS) - 2 * NEIGHBOURHOOD
FRACTION_BITS = 12
NO_WINDOW = ENTROPY_LEVELS
# This byte never occurs in UTF-8.
PAD_BYTE = b"\xff"


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of each byte window, scaled from 0 to ``ENTROPY_LEVELS - 1``.

    Entropy is derived from a rolling sum of ``n log n`` over the window's byte counts. Each step
    updates only two counts: those of the outgoing and incoming bytes.
    """
    counts = np.arange(WINDOW_BYTES + 1)
    max_entropy = (ENTROPY_LEVELS - 1) << FRACTION_BITS
    terms = counts * np.log2(np.maximum(counts, 1))
    increments = np.diff(np.rint(terms * max_entropy / terms[-1]).astype(np.int32))

    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += is_match
        matches_behind[distance:] += is_match
    deltas = increments.take(matches_behind)
    deltas[WINDOW_BYTES:] -= increments.take(matches_ahead[:-WINDOW_BYTES])
    return (
        max_entropy - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    ) >> FRACTION_BITS


class _ConcatenatedTexts:
    """Texts concatenated into one buffer. Non-empty texts are padded to at least one window."""

    def __init__(self, texts: pa.Array):
        padded = [
            text.ljust(WINDOW_BYTES, PAD_BYTE) if text else text
            for text in as_bytes(texts)
        ]
        margin = PAD_BYTE * (NEIGHBOURHOOD + WINDOW_BYTES)
        self.data = np.frombuffer(b"".join([margin, *padded, margin]), np.uint8)
        self.bounds = np.cumsum([len(margin), *map(len, padded)])
        self.starts_window = np.zeros(len(self.data), bool)
        self.starts_window[self.bounds[0] : self.bounds[-1]] = True
        self.starts_window[self.bounds[:, None] - np.arange(1, WINDOW_BYTES)] = False

    def slices(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and window entropies of each slice, including both margins."""
        for start in range(self.bounds[0], self.bounds[-1], SLICE_WINDOWS):
            low = start - NEIGHBOURHOOD
            high = min(start + SLICE_WINDOWS, self.bounds[-1]) + NEIGHBOURHOOD
            entropies = window_entropies(self.data[low : high + WINDOW_BYTES - 1])
            yield low, np.where(self.starts_window[low:high], entropies, NO_WINDOW)

    def feature_places(self, ranks: np.ndarray) -> np.ndarray:
        """Return offsets of windows that are rarest in at least `MIN_POPULARITY` neighbourhoods."""
        selected = [np.zeros(0, np.int64)]
        scores = np.append(ranks, ENTROPY_LEVELS).astype(np.int32) << POSITION_BITS
        for low, entropies in self.slices():
            keys = scores.take(entropies) | np.arange(len(entropies), dtype=np.int32)
            min_keys = sliding_minimum(keys, NEIGHBOURHOOD)
            run_starts = np.flatnonzero(np.diff(min_keys, prepend=-1))
            is_popular = np.diff(run_starts, append=len(min_keys)) >= MIN_POPULARITY
            offsets = min_keys[run_starts[is_popular]].astype(np.int64) & (
                (1 << POSITION_BITS) - 1
            )
            in_slice = (offsets >= NEIGHBOURHOOD) & (
                offsets < len(entropies) - NEIGHBOURHOOD
            )
            selected.append(low + offsets[in_slice & (entropies[offsets] != NO_WINDOW)])
        return np.concatenate(selected)

    def digests(self, ranks: np.ndarray) -> list[bytes]:
        """Return each text's encoded filter chain, keeping the first occurrence of each feature."""
        offsets = self.feature_places(ranks)
        windows = np.lib.stride_tricks.sliding_window_view(self.data, WINDOW_BYTES)[
            offsets
        ]
        hashes = np.zeros(len(offsets), np.uint64)
        for block in windows.view("<u8").T:
            hashes = mix_bits(mix_bits(hashes + block))
        text_ids = np.searchsorted(self.bounds, offsets, side="right") - 1
        _, first_idx = np.unique(
            hashes + mix_bits(text_ids.astype(np.uint64)), return_index=True
        )
        first_idx.sort()
        hashes = hashes[first_idx]
        text_ids = text_ids[first_idx]

        counts = np.bincount(text_ids, minlength=len(self.bounds) - 1)
        chain_bounds = np.cumsum([0, *(-(-counts // FEATURES_PER_FILTER))])
        feature_idx = np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
        filter_idx = chain_bounds[text_ids] + feature_idx // FEATURES_PER_FILTER
        bits = np.zeros((chain_bounds[-1], FILTER_BITS), bool)
        for part in range(1, BITS_PER_FEATURE + 1):
            bits[
                filter_idx, (hashes >> (64 - part * FILTER_ADDRESS_BITS)) % FILTER_BITS
            ] = True
        chains = np.split(np.packbits(bits, axis=1), chain_bounds[1:-1])
        return [base64.b64encode(chain.tobytes()) for chain in chains]


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by frequency across all windows in the corpus, with 0 for the rarest.

    Ties are broken by ascending level, so an empty table still produces a ranking. Digests are
    comparable if they were computed with the same ranks.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NO_WINDOW + 1, np.int64)
        for chunk in text_chunks(batches):
            for _, entropies in _ConcatenatedTexts(chunk["text"]).slices():
                counts += np.bincount(
                    entropies[NEIGHBOURHOOD:-NEIGHBOURHOOD], None, len(counts)
                )
        levels = np.flatnonzero(counts[:NO_WINDOW])
        yield pa.record_batch({"level": levels, "windows": counts[levels]})

    partition_counts_df = docs.select(whole_text().alias("text")).mapInArrow(
        count_levels, "level long, windows long"
    )
    window_counts = np.zeros(ENTROPY_LEVELS, np.int64)
    for level, total in partition_counts_df.groupBy("level").sum("windows").collect():
        window_counts[level] = total
    return window_counts.argsort(kind="stable").argsort()


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """Compute the similarity digest of a text column using a corpus's `entropy_ranks`.

    Identical texts have identical digests. Null or empty text produces an empty digest; any other
    text has at least one feature, with no limit on the number of filters. Ties between equally rare
    windows resolve to the leftmost. The expression is independent of other rows and columns.
    """

    @F.arrow_udf("string")
    def compute_digests(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        digests = [
            digest
            for chunk in chunks
            for digest in _ConcatenatedTexts(chunk["text"]).digests(ranks)
        ]
        return pa.array(digests, pa.string())

    return compute_digests(F.coalesce(text, F.lit("")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and `fingerprint` for each document, using this corpus's entropy ranks."""
    digest = fingerprint(F.col("text"), entropy_ranks(docs))
    return docs.select("doc_id", digest.alias("fingerprint"))


def _compare(one: bytes, other: bytes) -> float:
    if one == other or not one or not other:
        return float(one == other)
    shorter, longer = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted([one, other], key=len)
    )
    popcounts = np.bitwise_count(longer).sum(axis=1, dtype=float)
    matched = 0.0
    best = np.zeros(len(longer))
    total = popcounts.sum()
    for bloom_filter in shorter:
        popcount = float(np.bitwise_count(bloom_filter).sum())
        expected = popcounts * (popcount / FILTER_BITS)
        max_overlap = np.minimum(popcounts, popcount)
        excess = np.bitwise_count(longer & bloom_filter).sum(axis=1) - expected
        variance = (
            expected * (1 - popcount / FILTER_BITS) * (1 - popcounts / FILTER_BITS)
        )
        is_significant = excess > SIGNIFICANCE * np.sqrt(variance) + 1
        scores = is_significant * excess / (max_overlap - expected) * max_overlap
        matched = matched + scores.max()
        best = np.maximum(best, scores)
        total = total + popcount
    return min(1.0, abs(matched + best.sum()) / total)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Score two digests from 0 to 1, approximating the fraction of content their texts share.

    Each filter is paired with its best match in the other chain. Their overlap is adjusted for
    chance, normalised by its maximum and weighted by the number of set bits. Identical digests
    score 1, including empty or null ones. An empty digest scores 0 against any non-empty digest.
    """

    @F.arrow_udf("double")
    def compare_digests(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(_compare, as_bytes(left), as_bytes(right)), pa.float64())

    return compare_digests(F.coalesce(one, F.lit("")), F.coalesce(other, F.lit("")))
