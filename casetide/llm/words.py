"""Splitting and hashing the words of a batch of texts, inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 1024**2
# The odd number nearest to 2**64 divided by the golden ratio, which spreads bits evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into chunks of about `CHUNK_BYTES` of ``text``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


class Words(NamedTuple):
    """The words of several texts: those of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    bounds = np.concatenate([[0], np.cumsum(is_word)])[pieces.offsets.to_numpy()]
    encoded = flat.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], bounds)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    return (values ^ (values >> np.uint64(29))) * HASH_MULTIPLIER


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    count = max(len(word_hashes) - length + 1, 0)
    grams = np.zeros(count, np.uint64)
    for offset in range(length):
        grams = mix_bits(grams + word_hashes[offset : offset + count])
    return grams


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each run of ``width`` values, found by doubling the run."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
