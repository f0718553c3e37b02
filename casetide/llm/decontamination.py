"""Benchmark contamination detection using approximate string matching.

Each benchmark item may differ from a substring by at most k edits. If the item is split into k + 1
pieces, the pigeonhole principle guarantees that at least one is unchanged, so an exact search for
the pieces finds every match. Candidates are then verified with the bit-parallel edit distance
algorithm of Myers (1999).

Most hits are false positives, so an item's pieces are combined into groups that fit in a machine
word. By the same principle, at least one group has fewer edits than pieces. A vectorized prefilter
checks this for all hits, and only those that pass are compared with the full item. Documents are
never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.documents import attach, document_key, whole_text
from casetide.llm.prefix_sums import with_prefix_sum
from casetide.llm.words import text_chunks
from casetide.workspace import materialize

ERROR_PERCENT = 10
MIN_ITEM_CHARS = 20
SHARD_CHARS = 2_000_000
WORD_BITS = 63
PIECES_PER_GROUP = 3
HIT_BATCH_SIZE = 16_384
SPACE, LAST_FOLDED = ord(" "), 0xFFFF
MATCHES_TYPE = "array<struct<item_id: bigint, distance: int>>"


def _build_normalization_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to lowercase if alphanumeric, else a space."""
    chars = map(chr, range(LAST_FOLDED + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else SPACE for c in chars], np.uint32
    )


def _normalize_text(text: str, char_table: np.ndarray) -> str:
    """Lowercase the text and collapse each run of punctuation or whitespace to a single space."""
    codes = _code_points(text)
    normalized = np.where(
        codes > LAST_FOLDED, codes, char_table.take(codes, mode="clip")
    )
    keep_mask = normalized != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return normalized[keep_mask].tobytes().decode("utf-32-le").rstrip(" ")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def edit_distances(match_masks: Iterable, pattern_length) -> Iterator:
    """Yield the minimum edit distance from a pattern to a substring ending at each text position.

    Each text character is given as a bitmask of its positions in the pattern. Accepts Python
    integers for one pattern of any length, or unsigned arrays to vectorize over many short ones.

    In the usual bit-vector notation, ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative
    vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    all_ones = (1 << pattern_length) - 1
    last_bit = pattern_length - 1
    vp = all_ones
    vn = all_ones ^ all_ones
    distance = pattern_length
    for match_mask in match_masks:
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + ((hp >> last_bit) & 1) - ((hn >> last_bit) & 1)
        hp <<= 1
        vp = ((hn << 1) | ~(d0 | hp)) & all_ones
        vn = hp & d0 & all_ones
        yield distance


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    if pattern in text:
        return 0
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    return min(
        edit_distances(map(masks.__getitem__, text), len(pattern)), default=len(pattern)
    )


class PieceIndex(NamedTuple):
    """Inverted index over one shard of the benchmark.

    ``automaton`` maps a piece to its id ``p``, and ``uses[use_bounds[p]:use_bounds[p + 1]]`` is the
    posting list of its occurrences in items. Group masks are keyed by a character's low byte only,
    which can cause false positives but no false negatives.
    """

    folding: np.ndarray
    item_ids: list[list[int | None]]
    items: list[str]
    budgets: list[int]
    automaton: ahocorasick.Automaton
    use_bounds: np.ndarray
    uses: np.ndarray
    group_masks: np.ndarray


POSTING_FIELDS = (
    "item",
    "end_in_item",
    "group",
    "end_in_group",
    "group_length",
    "group_edits",
)


def _piece_groups(item_length: int, max_edits: int) -> Iterator[list[int]]:
    """Yield the piece boundaries of each group in an item, including the group's start and end."""
    bounds = [item_length * i // (max_edits + 1) for i in range(max_edits + 2)]
    max_piece_len = -(-item_length // (max_edits + 1))
    num_groups = -(
        -(max_edits + 1) // max(1, min(PIECES_PER_GROUP, WORD_BITS // max_piece_len))
    )
    for first, last in pairwise(
        (max_edits + 1) * i // num_groups for i in range(num_groups + 1)
    ):
        yield bounds[first : last + 1]


def _index_items(
    rows: Sequence[tuple], error_percent: int, min_item_chars: int
) -> PieceIndex:
    char_table = _build_normalization_table()
    ids_by_item = defaultdict(list)
    for item_id, text in rows:
        if len(item := _normalize_text(text, char_table)) >= max(min_item_chars, 1):
            ids_by_item[item].append(item_id)
    edit_limits = [len(item) * error_percent // 100 for item in ids_by_item]
    postings_by_piece = defaultdict(list)
    group_masks = []
    for i, (item, max_edits) in enumerate(zip(ids_by_item, edit_limits)):
        for bounds in _piece_groups(len(item), max_edits):
            # Only a single-piece group can exceed a machine word, and its hit is already exact.
            start = max(bounds[0], bounds[-1] - WORD_BITS)
            for piece_start, end in pairwise(bounds):
                entry = (
                    i,
                    end,
                    len(group_masks),
                    end - start,
                    bounds[-1] - start,
                    len(bounds) - 2,
                )
                postings_by_piece[item[piece_start:end]].append(entry)
            masks = np.zeros(256, np.uint64)
            codes = _code_points(item[start : bounds[-1]])
            np.bitwise_or.at(
                masks, codes & 255, 1 << np.arange(len(codes), dtype=np.uint64)
            )
            group_masks.append(masks)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, piece in enumerate(postings_by_piece):
        automaton.add_word(piece, i)
    automaton.make_automaton()
    return PieceIndex(
        char_table,
        list(ids_by_item.values()),
        list(ids_by_item),
        edit_limits,
        automaton,
        np.cumsum([0, *map(len, postings_by_piece.values())]),
        np.array(
            list(chain(*postings_by_piece.values())),
            [(f, np.int32) for f in POSTING_FIELDS],
        ),
        np.array(group_masks).ravel(),
    )


def _find_candidate_hits(
    index: PieceIndex, text: str
) -> Iterator[tuple[int, int, int]]:
    """Yield (item index, hit end, implied item start) for hits that pass the group prefilter."""
    hits = np.fromiter(
        chain.from_iterable(index.automaton.iter(text)), np.int64
    ).reshape(-1, 2)
    counts = np.diff(index.use_bounds)[hits[:, 1]]
    offsets = np.cumsum(counts)
    low_bytes = _code_points(text).astype(np.uint8)
    for batch_start in range(0, int(counts.sum()), HIT_BATCH_SIZE):
        indices = np.arange(batch_start, min(batch_start + HIT_BATCH_SIZE, offsets[-1]))
        hit_idx = np.searchsorted(offsets, indices, side="right")
        batch = index.uses[
            index.use_bounds[hits[hit_idx, 1] + 1] + indices - offsets[hit_idx]
        ]
        ends, edits = hits[hit_idx, 0] + 1, batch["group_edits"]
        starts, bases = (
            ends - batch["end_in_group"] - edits,
            batch["group"].astype(np.int64) * 256,
        )
        masks = (
            index.group_masks[bases + low_bytes.take(starts + step, mode="clip")]
            for step in range(int((batch["group_length"] + 2 * edits).max()))
        )
        best = batch["group_length"].astype(np.uint64)
        for distances in edit_distances(masks, best):
            best = np.minimum(best, distances)
        passed = np.column_stack([batch["item"], ends, ends - batch["end_in_item"]])[
            best <= edits
        ]
        yield from passed.tolist()


def _match_texts(index: PieceIndex, texts: list[str]) -> list[list[dict]]:
    """Return the benchmark matches for each text."""
    normalized = [_normalize_text(text, index.folding) for text in texts]
    offsets = np.cumsum([0, *(len(text) + 1 for text in normalized)])
    candidate_starts = defaultdict(set)
    for item_idx, end, start in _find_candidate_hits(index, "\n".join(normalized)):
        row = int(offsets.searchsorted(end)) - 1
        candidate_starts[row, item_idx].add(start - int(offsets[row]))
    matches = [[] for _ in texts]
    for (row, item_idx), starts in candidate_starts.items():
        pattern, max_edits = index.items[item_idx], index.budgets[item_idx]
        spans = []
        for start in sorted(starts):
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            if spans and low <= spans[-1][1]:
                low = spans.pop()[0]
            spans.append((low, high))
        distance = min(
            min_edit_distance(pattern, normalized[row][low:high]) for low, high in spans
        )
        if distance <= max_edits:
            matches[row] += [
                {"item_id": i, "distance": distance} for i in index.item_ids[item_idx]
            ]
    return matches


def _shard_matches(shard: DataFrame, error_percent: int, min_item_chars: int) -> Column:
    """Broadcast one benchmark shard's index and return its matches in the ``text`` column."""
    index = _index_items(shard.collect(), error_percent, min_item_chars)
    if not index.items:
        return F.array().cast(MATCHES_TYPE)
    bc_index = shard.sparkSession.sparkContext.broadcast(tuple(index))

    @F.arrow_udf(MATCHES_TYPE)
    def find_matches(texts: pa.Array) -> pa.Array:
        pieces = PieceIndex(*bc_index.value)
        chunks = text_chunks([pa.record_batch({"text": texts})])
        chunk_matches = (
            _match_texts(pieces, chunk["text"].to_pylist()) for chunk in chunks
        )
        match_type = pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
        return pa.array(chain.from_iterable(chunk_matches), pa.list_(match_type))

    return find_matches(whole_text())


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    min_item_chars: int,
    shard_chars: int,
) -> DataFrame:
    """Return each ``row`` with its ``matches``, scanning the corpus once per benchmark shard."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = benchmark.select(
        F.col("item_id").cast("long"), whole_text().alias("text")
    ).distinct()
    item_chars = F.length("text") + 1
    total_chars = items.agg(F.sum(item_chars)).first()[0] or 0
    if total_chars <= shard_chars:
        matches = _shard_matches(items, error_percent, min_item_chars)
        return docs.select(F.struct("*").alias("row"), matches.alias("matches"))

    offsets_df = materialize(
        with_prefix_sum(items, "before", item_chars, items.columns)
    )
    all_matches = None
    for low in range(0, total_chars, shard_chars):
        shard = offsets_df.filter(
            F.col("before").between(low, low + shard_chars - 1)
        ).drop("before")
        matches = _shard_matches(shard, error_percent, min_item_chars)
        shard_matches = materialize(
            docs.select(document_key(), F.explode(matches).alias("match"))
        )
        all_matches = (
            shard_matches if all_matches is None else all_matches.union(shard_matches)
        )
    matches_by_key = all_matches.groupBy("key").agg(
        F.collect_set("match").alias("matches")
    )
    joined_df = attach(docs, matches_by_key, [document_key()], "left")
    return joined_df.select("row", F.coalesce("matches", F.array()).alias("matches"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_chars: int = MIN_ITEM_CHARS,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matches`` for each input row.

    ``benchmark`` has the columns ``item_id`` and ``text``. Matching ignores case, punctuation and
    spacing. An item matches if its edit distance to some substring is at most ``error_percent``
    percent of the item's length. Each match holds the ``item_id`` and the minimum ``distance``.
    Each broadcast covers at most ``shard_chars`` characters of items, plus one additional item.

    Null items and items shorter than ``min_item_chars`` are not evidence of leakage and never
    match. Duplicate items count once; items with the same text but different ids all match. Null
    and empty documents are never flagged, and an empty benchmark flags nothing. Long texts are not
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    return _with_matches(
        docs, benchmark, error_percent, min_item_chars, shard_chars
    ).select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_chars: int = MIN_ITEM_CHARS,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` flags as contaminated."""
    matches_df = _with_matches(
        docs, benchmark, error_percent, min_item_chars, shard_chars
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")
