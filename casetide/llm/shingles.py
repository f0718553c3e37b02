"""Shingle sets and approximate document frequencies for ordering shingles from rare to common."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetide.llm.words import as_bytes, ngram_hashes, split_words, text_chunks

COUNTER_SLICES = 256


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words produces a single shingle of all its words.
    """
    for chunk in text_chunks([pa.record_batch({"text": texts})]):
        words = split_words(pc.ascii_lower(chunk["text"]))
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, shingle_words).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_words:
                yield ngram_hashes(hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            else:
                sorted_ngrams = np.sort(ngrams[start : end - shingle_words + 1])
                yield sorted_ngrams[
                    np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])
                ]


def shingle_counters(
    texts: DataFrame, shingle_words: int, n_buckets: int
) -> np.ndarray:
    """Count shingles in ``n_buckets`` buckets (a power of two), indexed by their low hash bits.

    Each count is an upper bound on the document frequency of any shingle in its bucket. Partial
    counts are merged by slice on the executors, so the driver collects only one array.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_buckets, np.uint32)
        for chunk in text_chunks(batches):
            shingles = np.concatenate(list(shingle_sets(chunk["text"], shingle_words)))
            np.add.at(counters, shingles & (n_buckets - 1), np.uint32(1))
        if counters.any():
            downcast = counters.astype(np.min_scalar_type(counters.max()))
            slices = [part.tobytes() for part in np.split(downcast, COUNTER_SLICES)]
            yield pa.record_batch({"slice": range(COUNTER_SLICES), "counters": slices})

    def decode_slice(data: bytes) -> np.ndarray:
        return np.frombuffer(data, f"<u{len(data) * COUNTER_SLICES // n_buckets}")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for b in batches
            for row in zip(b["slice"].tolist(), as_bytes(b["counters"]))
        )
        for slice_id, parts in groupby(rows, itemgetter(0)):
            total = sum(decode_slice(data).astype(np.uint64) for _, data in parts)
            saturated = np.minimum(total, 2**32 - 1).astype(np.uint32)
            yield pa.record_batch(
                {"slice": [slice_id], "counters": [saturated.tobytes()]}
            )

    schema = "slice long, counters binary"
    partials = texts.select("text").mapInArrow(count_partition, schema)
    totals = (
        partials.repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(merge, schema)
    )
    counters = np.zeros((COUNTER_SLICES, n_buckets // COUNTER_SLICES), np.uint32)
    for slice_id, data in totals.collect():
        counters[slice_id] = decode_slice(data)
    return counters.ravel()
