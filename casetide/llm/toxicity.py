"""Scoring toxicity with a chain of linear classifiers (Read et al., 2011).

Each category has a logistic model of the words that a text holds, and of the probabilities that the
earlier models give it. A later model is trained on probabilities from out of fold: each training
text is scored by models that never saw it, so they are no more certain than they will be in use.

Only the fitting works on a sample, whose size is bounded. Scoring is one pass with no shuffle.
"""

import pickle
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from casetide.llm.documents import document_key, select_keyed_texts, whole_text
from casetide.llm.words import hash_strings, mix_bits, split_words, text_chunks
from casetide.workspace import materialize

# Everyday words of abuse. They only name the kind of a text that is already labelled toxic.
ABUSE_KINDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum trash vermin vile worthless".split(),
}
OTHER_KIND = "other_abuse"

SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 24_000_000
NUM_FOLDS = 4
THRESHOLD = 0.5

FEATURE_BITS = 22
STEM_CHARS = (3, 5, 7)
PASSAGE_WORDS = 200
MAX_DILUTION = 8
MAX_FEATURES = 2_000
# A feature needs this G statistic for a category, which chance gives to about one in 100,000.
MIN_LOG_LIKELIHOOD_RATIO = 19.5
# It must also be used this many times as often there, and by this many of the category's texts.
MIN_LIFT = 4
MIN_TEXTS = 3
RIDGE = 0.02
NEWTON_STEPS = 25
GRADIENT_STEPS = 30

SELECTION_SCHEMA = pa.schema(
    {"content": pa.int64(), "marks": pa.list_(pa.bool_()), "weight": pa.float64()}
)


class CategoryModel(NamedTuple):
    """The model of one category: weights for some features, then for the earlier categories."""

    features: np.ndarray
    weights: np.ndarray
    chained_weights: np.ndarray
    bias: float


class _Features(NamedTuple):
    """A sparse table of ``n_rows`` texts by their features."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def among(self, wanted: np.ndarray) -> "_Features":
        """Only the sorted features ``wanted``, each known by its place among them."""
        held = np.isin(self.features, wanted, kind="table")
        places = wanted.searchsorted(self.features[held])
        return _Features(self.n_rows, self.rows[held], places, self.values[held])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each text's weighted sum."""
        return np.bincount(self.rows, weights[self.features] * self.values, self.n_rows)


def _feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int32)


def _text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> _Features:
    """The hashed words of each text, in lower case and without punctuation, and their stems.

    A feature's value grows slowly with its count. In a long text, where any word may turn up, it is
    the count per `PASSAGE_WORDS` that matters, though one use never counts for nothing.
    """
    words = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+")
    terms = parts.flatten()
    hashes = [hash_strings(terms)]
    for length in STEM_CHARS:
        stems = pc.utf8_slice_codeunits(terms, 0, length).dictionary_encode()
        hashes.append(
            mix_bits(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
        )
    ids = _feature_ids(np.column_stack(hashes))
    used = pc.utf8_length(terms).to_numpy()[:, None] > [0, *STEM_CHARS]
    if wanted is not None:
        used &= np.isin(ids, wanted, kind="table")
    bounds = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[
        parts.offsets.to_numpy()
    ]
    of_words = pa.LargeListArray.from_arrays(bounds, ids[used]).take(words.codes)
    owners = words.owners()[of_words.value_parent_indices().to_numpy()]
    pairs = owners << FEATURE_BITS | of_words.flatten().to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    rows, features = (
        part.astype(np.int32) for part in np.divmod(pairs, 1 << FEATURE_BITS)
    )
    passages = np.clip(np.diff(words.bounds) / PASSAGE_WORDS, 1, MAX_DILUTION)
    values = np.log2(1 + counts / passages[rows], dtype=np.float32)
    return _Features(len(texts), rows, features, values)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _predict(link: CategoryModel, texts: _Features, earlier: np.ndarray) -> np.ndarray:
    margins = texts.among(link.features).times(link.weights)
    return _sigmoid(margins + earlier @ link.chained_weights + link.bias)


def _select_features(
    texts: _Features, truth: np.ndarray, is_used: np.ndarray
) -> np.ndarray:
    """The features that the category uses at a significantly higher rate (Dunning, 1993).

    Uses are counted, not texts. Abuse tends to recur within a text, so a few labelled texts can
    establish it, and a word that only goes with length has the same rate on both sides.
    """
    inside, outside = ((side & is_used)[texts.rows] for side in (truth, ~truth))
    candidates = np.flatnonzero(np.bincount(texts.features[inside]) >= MIN_TEXTS)
    uses = np.array(
        [
            np.bincount(texts.features[side], texts.values[side], 1 << FEATURE_BITS)[
                candidates
            ]
            for side in (inside, outside)
        ]
    )
    totals = np.array(
        [[max(texts.values[side].sum(dtype=float), 1)] for side in (inside, outside)]
    )
    rates = uses / totals
    pooled_rate = uses.sum(axis=0) / totals.sum()
    evidence = 2 * (uses * np.log(np.where(uses > 0, rates / pooled_rate, 1))).sum(
        axis=0
    )
    evidence[rates[0] <= MIN_LIFT * rates[1]] = 0
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    return np.sort(candidates[best[evidence[best] >= MIN_LOG_LIKELIHOOD_RATIO]]).astype(
        np.int32
    )


def _fit_link(
    texts: _Features, earlier: np.ndarray, truth: np.ndarray, weight: np.ndarray
) -> CategoryModel:
    """Ridge logistic regression by Newton's method, on the rows that have a ``weight``."""
    features = _select_features(texts, truth, weight > 0)
    held = texts.among(features)
    dense = np.column_stack([earlier, np.ones(texts.n_rows)])

    def margins(values: np.ndarray) -> np.ndarray:
        return held.times(values) + dense @ values[len(features) :]

    def totals(per_row: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            held.features, per_row[held.rows] * held.values, len(features)
        )
        return np.concatenate([sparse, per_row @ dense])

    def loss(values: np.ndarray) -> float:
        signed = np.where(truth, -1, 1) * margins(values)
        return weight @ np.logaddexp(0, signed) + RIDGE / 2 * values @ values

    values = np.zeros(len(features) + dense.shape[1])
    for _ in range(NEWTON_STEPS):
        chance = _sigmoid(margins(values))
        curvature = weight * chance * (1 - chance)
        step = _solve_conjugate_gradient(
            lambda change: totals(curvature * margins(change)) + RIDGE * change,
            totals(weight * (truth - chance)) - RIDGE * values,
        )
        before = loss(values)
        while (after := loss(values + step)) > before:
            step /= 2
        values += step
        if after > 0.999 * before:
            break
    return CategoryModel(
        features, values[: len(features)], values[len(features) : -1], float(values[-1])
    )


def _solve_conjugate_gradient(multiply, target: np.ndarray) -> np.ndarray:
    """Solve ``multiply(x) = target`` approximately, by conjugate gradients."""
    solution = np.zeros_like(target)
    residual = target
    direction = target
    for _ in range(GRADIENT_STEPS):
        if (error := residual @ residual) <= 1e-4 * (target @ target):
            break
        image = multiply(direction)
        length = error / (direction @ image)
        solution = solution + length * direction
        residual = residual - length * image
        direction = residual + (residual @ residual) / error * direction
    return solution


class Sample(NamedTuple):
    """Training texts: their features, their labels by category, their weights and their hashes."""

    texts: _Features
    labels: dict[str, np.ndarray]
    weights: np.ndarray
    contents: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, categories: Sequence[str]) -> "Sample":
        """The rows of a `labelled_sample`, in a repeatable order."""
        table = table.sort_by("content")
        rows = np.arange(len(table), dtype=np.int32).repeat(
            pc.list_value_length(table["values"])
        )
        features, values, marks = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("features", "values", "marks")
        )
        weights = table["weight"].to_numpy()
        return cls(
            _Features(len(table), rows, features, values),
            dict(zip(categories, marks.reshape(-1, len(categories)).T)),
            weights * len(weights) / max(weights.sum(), 1),
            table["content"].to_numpy(),
        )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    most_rows: int = SAMPLE_ROWS,
    most_chars: int = SAMPLE_CHARS,
) -> DataFrame:
    """Draw at most ``most_rows`` distinct labelled texts, of ``most_chars`` characters in all.

    ``labels`` has ``doc_id`` and a column of 0 or 1 for each category. Half of both bounds goes to
    the texts of the last category and half to the others, and weights restore their proportion.
    Rows with a null id or label are not used. Of conflicting labels, 1 wins.
    """
    marks = [F.max(F.col(name).cast("boolean")) for name in categories]
    known = labels.dropna(subset=list(categories)).groupBy("doc_id")
    labelled = (
        docs.select("doc_id", document_key(), F.length(whole_text()).alias("chars"))
        .join(known.agg(F.array(*marks).alias("marks")), "doc_id")
        .groupBy(F.col("key.content").alias("content"), "chars")
        .agg(
            F.array(*(F.max(F.col("marks")[n]) for n in range(len(marks)))).alias(
                "marks"
            )
        )
    )
    labelled, chosen = materialize(labelled), []
    for verdict in (False, True):
        group = labelled.where(F.element_at("marks", -1) == verdict)
        room, taken = most_chars // 2, []
        for row in group.orderBy("content").limit(most_rows // 2).collect():
            if row.chars <= room:
                room -= row.chars
                taken.append(row)
        weight = group.count() / max(len(taken), 1)
        chosen += [
            {"content": row.content, "marks": row.marks, "weight": weight}
            for row in taken
        ]

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = _text_features(chunk["text"])
            bounds = found.rows.searchsorted(np.arange(len(chunk) + 1)).astype(np.int32)
            features, values = (
                pa.ListArray.from_arrays(bounds, part) for part in found[2:]
            )
            described = chunk.select(SELECTION_SCHEMA.names).append_column(
                "features", features
            )
            yield described.append_column("values", values)

    wanted = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(chosen, SELECTION_SCHEMA)
    )
    return (
        select_keyed_texts(docs)
        .select("key.content", "text")
        .join(F.broadcast(wanted), "content")
        .dropDuplicates(["content"])
        .mapInArrow(
            featurize,
            f"{wanted.schema.toDDL()}, features array<int>, values array<float>",
        )
    )


def with_abuse_kinds(sample: Sample, kinds: Mapping[str, Collection[str]]) -> Sample:
    """Refine labels that only say whether a text is toxic into categories, put before them.

    A toxic text is of each kind whose words it holds, and of `OTHER_KIND` if it holds none.
    """
    toxic = list(sample.labels.values())[-1]
    refined = {}
    for kind, words in kinds.items():
        held = sample.texts.among(
            np.sort(_feature_ids(hash_strings(pa.array(list(words)))))
        )
        refined[kind] = toxic & (np.bincount(held.rows, None, len(toxic)) > 0)
    refined[OTHER_KIND] = toxic & ~np.any(list(refined.values()), axis=0)
    return sample._replace(labels=refined | sample.labels)


def fit_chain(sample: Sample, folds: int = NUM_FOLDS) -> dict[str, CategoryModel]:
    """Fit a model for each category of the sample, in their order.

    A category without any positive text, as in an empty sample, gets the probability 0.
    """
    texts = sample.texts
    fold_of = sample.contents % folds
    chain, earlier = {}, np.zeros((texts.n_rows, 0))

    def fit(truth: np.ndarray, weight: np.ndarray) -> CategoryModel:
        if not (truth & (weight > 0)).any():
            return CategoryModel(
                np.zeros(0, np.int32), np.zeros(0), np.zeros(len(chain)), -np.inf
            )
        return _fit_link(texts, earlier, truth, weight)

    for category, truth in sample.labels.items():
        link = fit(truth, sample.weights)
        out_of_fold = np.zeros(texts.n_rows)
        for fold in range(folds if len(chain) + 1 < len(sample.labels) else 0):
            held_out = fold_of == fold
            without = fit(truth, sample.weights * ~held_out)
            out_of_fold[held_out] = _predict(without, texts, earlier)[held_out]
        chain[category], earlier = link, np.column_stack([earlier, out_of_fold])
    return chain


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    kinds: Mapping[str, Collection[str]] | None = None,
    **bounds: int,
) -> dict[str, CategoryModel]:
    """Fit a chain to a `labelled_sample` with the given ``bounds``, refined by any ``kinds``.

    The sample is fitted in a task, and only the weights are collected.
    """
    drawn = labelled_sample(docs, labels, categories, **bounds)
    schema = to_arrow_schema(drawn.schema)

    def fitted(batches: list[pa.RecordBatch]) -> bytes:
        table = pa.Table.from_batches(batches) if batches else schema.empty_table()
        sample = Sample.of(table, categories)
        chain = fit_chain(with_abuse_kinds(sample, kinds) if kinds else sample)
        return pickle.dumps({category: tuple(link) for category, link in chain.items()})

    def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"chain": [fitted(list(batches))]})

    rows = drawn.repartition(1).mapInArrow(fit_in_task, "chain binary").collect()
    chain = pickle.loads(rows[0].chain if rows else fitted([]))
    return {category: CategoryModel(*link) for category, link in chain.items()}


def category_probabilities(text: Column, chain: Mapping[str, CategoryModel]) -> Column:
    """An array with the probability of each category of the chain, in order."""
    links = list(chain.values())
    wanted = np.unique(np.concatenate([link.features for link in links]))

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        scored = [np.zeros((0, len(links)))]
        for chunk in text_chunks([pa.record_batch({"text": texts})]):
            features = _text_features(chunk["text"], wanted)
            earlier = np.zeros((len(chunk), 0))
            for link in links:
                earlier = np.column_stack([earlier, _predict(link, features, earlier)])
            scored.append(earlier)
        bounds = np.arange(len(texts) + 1, dtype=np.int32) * len(links)
        return pa.ListArray.from_arrays(bounds, np.concatenate(scored).ravel())

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(
    docs: DataFrame, chain: Mapping[str, CategoryModel], threshold: float = THRESHOLD
) -> DataFrame:
    """Per row: ``doc_id``, ``is_toxic``, and ``p_<category>`` for each category of the chain.

    A text is toxic if the probability of the last category is above ``threshold``; a tie is not.
    Null and empty texts hold no features and get the probabilities of a text with no telling
    word. Long texts are read whole, and other columns are ignored. Repeated rows give repeated
    results, and an empty table an empty one.
    """
    scored = docs.select(
        "doc_id", category_probabilities(F.col("text"), chain).alias("scores")
    )
    return scored.select(
        "doc_id",
        (F.element_at("scores", -1) > threshold).alias("is_toxic"),
        *(
            F.col("scores")[place].alias(f"p_{name}")
            for place, name in enumerate(chain)
        ),
    )


def drop_toxic(
    docs: DataFrame, chain: Mapping[str, CategoryModel], threshold: float = THRESHOLD
) -> DataFrame:
    """The rows of ``docs`` that `score_toxicity` does not find toxic."""
    return docs.where(
        F.element_at(category_probabilities(F.col("text"), chain), -1) <= threshold
    )
