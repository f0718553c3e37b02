"""Exact substring deduplication of a corpus using suffix automata.

The corpus is matched against itself. Passages are streamed through the automata of reference shards
to compute matching statistics, and maximal spans matching at least ``window`` words are removed.

Matching every passage against every shard would be quadratic, so the reference is sharded by
content. The *anchor* of a window is its minimizer (the word n-gram with the smallest hash), and a
*passage* is a sequence of consecutive windows sharing an anchor. Identical windows have identical
anchors, so a passage needs only one shard, or none if its anchor is unique. Hashes are used only
for routing; the automata compare the actual words.

Shards for a bounded number of the most frequent passages are broadcast, so boilerplate and large
duplicate groups are resolved map-side. The remaining passages are shuffled by anchor, and each of
their shards is built in the task that uses it.
"""

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.llm.documents import (
    document_key,
    select_keyed_texts,
    whole_text,
    unpack_with_text,
)
from casetide.llm.suffix_automaton import SuffixAutomaton
from casetide.llm.words import (
    as_bytes,
    ngram_hashes,
    sliding_minimum,
    split_words,
    text_chunks,
)
from casetide.workspace import materialize, scratch_tables

WINDOW = 20
ANCHOR_WORDS = 8
# A passage is shorter than two windows, so this bounds the broadcast size.
BROADCAST_PASSAGES = 6_000
BROADCAST_SHARDS = 16
# Anchors with more passages than this are split by window to bound the size of local shards.
SHARD_PASSAGES = 8_000
NUM_SALTS = 256
ROWS_PER_BATCH = 10_000

# Sort key for a passage's position in the corpus. Documents with a null id sort last.
POSITION_COLUMNS = ("no_id", "doc_id", "content", "start")
POSITION_SCHEMA = "no_id boolean, doc_id long, content long, start int"


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, with texts as UTF-8 bytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
            )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _document_position() -> list[Column]:
    doc_id = F.col("key.doc_id")
    no_id = doc_id.isNull().alias("no_id")
    content_hash = F.col("key.content").alias("content")
    return [no_id, F.coalesce(doc_id, F.lit(0)).alias("doc_id"), content_hash]


def _extract_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return each passage's position, ``windows`` count, ``anchor`` and short ``variant`` hash."""
    anchor_words = min(ANCHOR_WORDS, window)

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"])
            hashes, doc_indices = words.hashes(), words.owners()
            ngrams = ngram_hashes(hashes, anchor_words)
            indexed_hashes = ngrams >> 32 << 32 | np.arange(
                len(ngrams), dtype=np.uint64
            )
            minimizers = sliding_minimum(indexed_hashes, window - anchor_words + 1)
            window_starts = np.flatnonzero(
                doc_indices[: len(minimizers)] == doc_indices[window - 1 :]
            )
            anchor_indices = (minimizers[window_starts] & 0xFFFFFFFF).astype(np.int64)
            boundaries = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
            starts, counts = window_starts[boundaries], np.diff(
                boundaries, append=len(window_starts)
            )
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
            columns = {
                name: chunk[name].take(doc_indices[starts])
                for name in POSITION_COLUMNS[:3]
            }
            columns["start"] = (starts - words.bounds[doc_indices[starts]]).astype(
                np.int32
            )
            columns["windows"] = counts.astype(np.int32)
            columns["anchor"] = ngrams[anchor_indices[boundaries]].view(np.int64)
            columns["variant"] = (
                prefix_sums[starts + counts + window - 1] - prefix_sums[starts]
            ).astype(np.int8)
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        split_into_passages,
        f"{POSITION_SCHEMA}, windows int, anchor long, variant byte",
    )


def _find_candidates(passages: DataFrame, shard_passages: int) -> DataFrame:
    """Return passages with a repeated anchor, flagging skewed anchors as ``crowded``."""
    repeated_anchors = (
        passages.groupBy("anchor")
        .count()
        .where(F.col("count") > 1)
        .select("anchor", (F.col("count") > shard_passages).alias("crowded"))
    )
    return passages.join(materialize(repeated_anchors).hint("shuffle_hash"), "anchor")


def _join_passages_to_texts(
    texts: DataFrame, passages: DataFrame, are_few: bool = False
) -> DataFrame:
    """Inner join each text to its passages, collecting the passage fields into arrays."""
    fields = ["start", "windows", "anchor", "crowded"]
    doc_passages = passages.groupBy(*POSITION_COLUMNS[:3]).agg(
        F.collect_set(F.struct(*fields)).alias("passages")
    )
    doc_passages = F.broadcast(doc_passages) if are_few else doc_passages.hint("merge")
    return texts.join(doc_passages, list(POSITION_COLUMNS[:3])).select(
        *POSITION_COLUMNS[:3],
        F.col("text").cast("binary"),
        *(f"passages.{name}" for name in fields),
    )


def _read_passages(rows: Iterable[tuple], window: int) -> Iterator[tuple]:
    """Yield each passage's position, words, anchor and skew flag from `_join_passages_to_texts`."""
    for no_id, doc_id, content_hash, text, *fields in rows:
        words = text.split()
        for start, n_windows, anchor, is_skewed in zip(
            *(field.tolist() for field in fields)
        ):
            position = (no_id, doc_id, content_hash, start)
            yield position, words[
                start : start + n_windows + window - 1
            ], anchor, is_skewed


def _broadcast_shards(
    texts: DataFrame, candidates: DataFrame, window: int, max_passages: int
) -> Broadcast:
    """Broadcast (anchors, automaton) shards of the most frequent passages' first occurrences."""
    first_occurrence = F.min(F.struct(*POSITION_COLUMNS, "windows", "crowded")).alias(
        "first"
    )
    top_passages = (
        candidates.groupBy("anchor", "variant")
        .agg(F.count("*").alias("uses"), first_occurrence)
        .orderBy(F.desc("uses"), "anchor", "variant")
        .limit(max_passages)
        .select("first.*", "anchor")
    )

    def assign_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for position, words, anchor, _ in _read_passages(rows, window):
            yield anchor % BROADCAST_SHARDS, anchor, *position, b" ".join(words)

    def build_automata(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, passages in groupby(rows, itemgetter(0)):
            anchors = set()
            automaton = SuffixAutomaton.empty()
            for _, anchor, *position, text in passages:
                anchors.add(anchor)
                automaton.add(text.split(), tuple(position))
            yield (pickle.dumps((anchors, *automaton)),)

    schema = f"shard int, anchor long, {POSITION_SCHEMA}, text binary"
    reference_df = _map_rows(
        _join_passages_to_texts(texts, top_passages, are_few=True),
        assign_shards,
        schema,
    ).distinct()
    partitioned_df = reference_df.repartition("shard").sortWithinPartitions(
        "shard", *POSITION_COLUMNS
    )
    shard_rows = _map_rows(partitioned_df, build_automata, "shard binary").collect()
    return texts.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.shard) for row in shard_rows]
    )


def _is_full_match(match_lengths: list[int], window: int) -> bool:
    """Return whether the matching statistics mark every window of a passage as a duplicate."""
    return min(match_lengths[window - 1 :]) >= window


def _match_broadcast_shards(
    texts_with_passages: DataFrame, shards: Broadcast, window: int
) -> DataFrame:
    """Match passages against the broadcast shards, adding ``end``. Full matches get null ``text``.

    Other passages with a skewed anchor are split into single windows, each keyed by its own hash.
    """

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        automata_by_anchor = {}
        for anchors, *automaton_fields in shards.value:
            automata_by_anchor |= dict.fromkeys(
                anchors, SuffixAutomaton(*automaton_fields)
            )
        for position, words, anchor, is_skewed in _read_passages(rows, window):
            automaton, (*doc_key, start) = automata_by_anchor.get(anchor), position
            if automaton and _is_full_match(
                list(automaton.matching_statistics(words, position)), window
            ):
                yield *position, start + len(words), None, False, None
            elif not is_skewed:
                yield *position, start + len(words), anchor, False, b" ".join(words)
            else:
                for offset in range(len(words) - window + 1):
                    text = b" ".join(words[offset : offset + window])
                    window_hash = xxhash.xxh3_64_intdigest(text) >> 1
                    yield *doc_key, start + offset, start + offset + window, window_hash, True, text

    schema = f"{POSITION_SCHEMA}, end int, anchor long, crowded boolean, text binary"
    return _map_rows(texts_with_passages, match_partition, schema)


def _salt_skewed_anchors(passages: DataFrame) -> DataFrame:
    """Salt the windows of skewed anchors, replicating each first occurrence to its salt buckets."""
    salt = F.when(
        F.col("crowded"), F.pmod(F.xxhash64(*POSITION_COLUMNS), NUM_SALTS)
    ).otherwise(0)
    salted_df = passages.withColumn("salt", salt)
    first_occurrences = (
        salted_df.where("crowded")
        .groupBy("anchor", "text", "salt")
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("anchor", "text")))
        .select("anchor", "salt", "first.*", "text")
    )
    return salted_df.select(*first_occurrences.columns).union(first_occurrences)


def _matched_spans(match_lengths: Iterable[int], window: int) -> list[list[int]]:
    """Merge matches of at least ``window`` words into maximal spans."""
    spans = []
    for end, length in enumerate(match_lengths, 1):
        if length >= window:
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
    return spans


def _match_local_shards(passages: DataFrame, window: int) -> DataFrame:
    """Return the spans of each passage that match earlier passages with the same anchor.

    An exact duplicate of a passage already seen in the shard is a full match and skips the automaton.
    """

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, shard in groupby(rows, itemgetter(0, 1)):
            automaton = SuffixAutomaton.empty()
            seen_texts = set()
            pending_text = b""
            for index, ((_, _, *doc_key, start, text), _) in enumerate(groupby(shard)):
                if text in seen_texts:
                    yield *doc_key, start, start + text.count(b" ") + 1
                elif not seen_texts:
                    pending_text = text
                else:
                    # Index a passage only if it has a new window and a different passage follows.
                    automaton.add(pending_text.split(), index - 1)
                    match_lengths = list(
                        automaton.matching_statistics(text.split(), index)
                    )
                    pending_text = (
                        b"" if _is_full_match(match_lengths, window) else text
                    )
                    for span_start, span_end in _matched_spans(match_lengths, window):
                        yield *doc_key, start + span_start, start + span_end
                seen_texts.add(text)

    partitioned_df = _salt_skewed_anchors(passages).repartition("anchor", "salt")
    sorted_df = partitioned_df.sortWithinPartitions("anchor", "salt", *POSITION_COLUMNS)
    return _map_rows(sorted_df, match_partition, f"{POSITION_SCHEMA}, end int")


def repeated_spans(
    docs: DataFrame,
    window: int = WINDOW,
    broadcast_passages: int = BROADCAST_PASSAGES,
    shard_passages: int = SHARD_PASSAGES,
) -> DataFrame:
    """Return ``key`` and possibly overlapping word ``spans`` for documents with duplicate text.

    ``broadcast_passages`` and ``shard_passages`` limit memory usage and do not affect the result.
    """
    texts = select_keyed_texts(docs).select(*_document_position(), "text")
    with scratch_tables(docs.sparkSession, "repeats") as store:
        candidates = store(
            _find_candidates(store(_extract_passages(texts, window)), shard_passages)
        )
        shards = _broadcast_shards(texts, candidates, window, broadcast_passages)
        match_results = store(
            _match_broadcast_shards(
                _join_passages_to_texts(texts, candidates), shards, window
            )
        )
        shards.unpersist()
        broadcast_matches = match_results.where(F.col("text").isNull()).select(
            *POSITION_COLUMNS, "end"
        )
        local_matches = _match_local_shards(
            match_results.where(F.col("text").isNotNull()), window
        )
        key = F.struct(
            F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "content"
        )
        spans = F.collect_set(F.struct("start", "end")).alias("spans")
        return materialize(
            broadcast_matches.union(local_matches).groupBy(key.alias("key")).agg(spans)
        )


def _remove_word_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[int, int, bytes, list]:
    """Remove the given word spans and their trailing whitespace, leaving the rest unchanged."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    offsets = [
        *np.flatnonzero(np.diff(in_word, prepend=False) & in_word).tolist(),
        len(text),
    ]
    coverage_deltas = np.bincount(starts, None, len(offsets)) - np.bincount(
        ends, None, len(offsets)
    )
    is_removed = np.cumsum(coverage_deltas) > 0
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
    byte_bounds = [0, *(offsets[word_index] for word_index in span_bounds), len(text)]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        len(offsets) - 1,
        int(is_removed.sum()),
        deduped_text,
        list(zip(span_bounds[::2], span_bounds[1::2])),
    )


def _with_removals(docs: DataFrame, window: int, limits: dict[str, int]) -> DataFrame:
    """Return each input ``row`` with a ``cut`` struct holding its deduplication result."""
    schema = "n_words long, n_removed long, text string, spans array<struct<start: int, end: int>>"
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    @F.arrow_udf(schema)
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans = zip(
            *(column.to_numpy(zero_copy_only=False) for column in (starts, ends))
        )
        results = [
            (
                (len(text.split()), 0, text, [])
                if span_starts is None
                else _remove_word_spans(text, span_starts, span_ends)
            )
            for text, (span_starts, span_ends) in zip(as_bytes(texts), spans)
        ]
        return pa.array(results, result_type)

    keyed_df = docs.select(F.struct("*").alias("row"), document_key())
    joined_df = keyed_df.join(
        repeated_spans(docs, window, **limits).hint("merge"), "key", "left"
    )
    return joined_df.select(
        "row",
        remove_spans(whole_text("row.text"), "spans.start", "spans.end").alias("cut"),
    )


def report_repeats(docs: DataFrame, window: int = WINDOW, **limits: int) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, deduplicated ``text`` and removed ``spans``.

    There is one output row per input row. A word is removed if it falls in a window of ``window``
    words that also occurs earlier, either in a document with a smaller id or in the same document.
    Windows are matched against the original input and words are compared exactly. Spans are
    zero-based word offsets with exclusive ends. ``limits`` are passed to `repeated_spans`.

    Null ids sort last, and different texts sharing an id are ordered by hash. Duplicate rows count
    as one document and are not deduplicated against each other. Null text is treated as empty, and
    texts shorter than a window are unchanged. Long texts are not truncated, other columns are
    ignored, and empty input produces an empty result.
    """
    return _with_removals(docs, window, limits).select("row.doc_id", "cut.*")


def drop_repeats(docs: DataFrame, window: int = WINDOW, **limits: int) -> DataFrame:
    """Return all rows of ``docs`` with text deduplicated as in `report_repeats`, preserving nulls."""
    return unpack_with_text(_with_removals(docs, window, limits), F.col("cut.text"))
