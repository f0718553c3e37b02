"""Tests for the toxicity classifier chain on held-out data. The abusive texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetide.llm import toxicity
from casetide.llm.jobs import read_table, train_toxicity_chain
from casetide.llm.toxicity import (
    Sample,
    drop_toxic,
    fit_chain,
    labelled_sample,
    score_toxicity,
)
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
TOXIC_SUFFIXES = {0: " you IDIOT!", 1: " or else, beware"}
ROWS = [(n, prose(n, 30) + TOXIC_SUFFIXES.get(n % 10, "")) for n in range(500)]
LABELS = [(n, int(n % 10 == 0), int(n % 10 == 1), int(n % 10 < 2)) for n in range(400)]


def collect_labelled_sample(docs, labels, categories, **limits):
    return Sample.of(
        labelled_sample(docs, labels, categories, **limits).toArrow(), categories
    )


@pytest.fixture(scope="module")
def sample(spark):
    edge_case_labels = [
        (None, 1, 1, 1),
        (405, None, None, None),
        (0, 0, 0, 0),
        (777, 1, 1, 1),
    ]
    labels = make_df(spark, LABELS_SCHEMA, LABELS + LABELS[:9] + edge_case_labels)
    return collect_labelled_sample(
        documents(spark, ROWS + ROWS[:9] + EDGE_CASE_ROWS), labels, CATEGORIES
    )


def test_predicts_each_category_on_unlabelled_texts(spark, sample):
    assert sample.texts.n_rows == 400 and sample.labels["toxic"].sum() == 80
    chain = fit_chain(sample)
    for row in score_toxicity(documents(spark, ROWS[400:]), chain).collect():
        suffix_key = row.doc_id % 10
        assert (row.p_insult > 0.5, row.p_threat > 0.5) == (
            suffix_key == 0,
            suffix_key == 1,
        )
        assert row.is_toxic == (suffix_key < 2)
    assert (chain["toxic"].chained_weights > 0).all()


def test_downstream_models_train_on_out_of_fold_probabilities(sample, monkeypatch):
    original_fit_link = toxicity._fit_link
    captured = []

    def spy_fit_link(texts, upstream_probs, labels, sample_weights):
        captured.append(upstream_probs)
        return original_fit_link(texts, upstream_probs, labels, sample_weights)

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    in_one_fold = sample.labels["insult"] & (sample.contents % toxicity.NUM_FOLDS == 0)
    fit_chain(
        sample._replace(labels={"rare": in_one_fold, "toxic": sample.labels["toxic"]})
    )
    assert (
        in_one_fold.any() and not captured[-1][in_one_fold].any() and captured[-1].any()
    )


def test_learns_stem_from_four_texts_without_overfitting_to_single_text(spark):
    rows = [(n, f"{prose(n, 30)} grumpish grumpard grumpling") for n in range(500, 504)]
    rows += [(504, "idiot " + "weather " * 150)]
    labels = make_df(spark, LABELS_SCHEMA, LABELS + [(n, 1, 0, 1) for n, _ in rows])
    chain = fit_chain(
        collect_labelled_sample(documents(spark, ROWS + rows), labels, ["toxic"])
    )
    unseen = documents(
        spark, [(1, f"{prose('new', 30)} grumpster grumpy"), (2, "weather " * 9)]
    )
    assert_rows(
        score_toxicity(unseen, chain).select("doc_id", "is_toxic"),
        [(1, True), (2, False)],
    )


def test_sample_respects_limits_and_weights_restore_class_distribution(spark):
    docs = documents(spark, ROWS)
    labels = make_df(spark, LABELS_SCHEMA, LABELS)
    row_capped = collect_labelled_sample(docs, labels, ["toxic"], most_rows=60)
    assert row_capped.texts.n_rows == 60
    assert np.average(
        row_capped.labels["toxic"], weights=row_capped.weights
    ) == pytest.approx(0.2)
    assert (
        collect_labelled_sample(docs, labels, ["toxic"], most_chars=1000).texts.n_rows
        == 4
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, sample):
    long_toxic_text = f"{prose(1, 20_000)} you idiot " * 20
    docs = documents(
        spark, [(1, long_toxic_text), (None, "You idiot."), *EDGE_CASE_ROWS]
    )
    actual = check_passthrough_and_collect(drop_toxic(docs, fit_chain(sample)), docs)
    assert_rows(actual, [row[:2] for row in EDGE_CASE_ROWS])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_flags_no_rows_when_labels_are_empty(spark, rows):
    docs = documents(spark, rows)
    scores = score_toxicity(
        docs, train_toxicity_chain(docs, make_df(spark, LABELS_SCHEMA, [])), 0.0
    )
    assert_rows(scores.select("is_toxic", "p_toxic"), [(False, 0.0)] * len(rows))


def test_held_out_accuracy_on_the_sample_corpus(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores = score_toxicity(
        docs, train_toxicity_chain(docs, labels.where(~is_held_out))
    )
    held_out = scores.join(labels.where(is_held_out), "doc_id").toArrow().to_pandas()
    toxic = held_out[held_out.toxic == 1]
    clean = held_out[held_out.toxic == 0]
    assert clean.is_toxic.mean() <= 0.005
    # Some corrupted texts are labelled toxic even though they no longer contain abusive words.
    assert (
        toxic[toxic.quality == 1].is_toxic.mean() >= 0.98
        and toxic.is_toxic.mean() >= 0.9
    )
