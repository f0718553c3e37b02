"""Tests for the built-in jobs on the sample corpus and for each pipeline stage."""

import html
import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from casetide.llm import jobs
from casetide.workspace import materialize
from tests.builders import make_df
from tests.llm.brute_force import (
    entity_spans,
    jaccard_components,
    deduplicate_word_windows,
    split_words,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_rows


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def test_repeated_passages(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(deduped),
            digest(" ".join(deduped)),
        )
        for (doc_id, text), deduped in deduplicate_word_windows(rows, 20).items()
    ]
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, rows):
    assert_rows(
        jobs.near_duplicate_groups(spark, sample_dir), jaccard_components(rows, 4, 85)
    )


def test_personal_data_spans(spark, sample_dir, rows):
    actual = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in rows:
        spans = entity_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        counts = [kinds.count(kind) for kind in ("email", "ip", "card", "phone")]
        assert actual[doc_id][1:6] == (*counts, digest(serialized_spans))
        assert actual[doc_id].spans.partition(",term:")[0] == serialized_spans


def test_boilerplate_lines(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    pages = {(row.source, row.text) for row in docs}
    totals = Counter(source for source, _ in pages)
    doc_freqs = Counter(
        (source, line)
        for source, text in pages
        for line in set(map(str.strip, text.split("\n")))
    )
    frequent = {
        key
        for key, n in doc_freqs.items()
        if key[1] and n > max(2, totals[key[0]] / 100)
    }
    expected = [
        (
            doc_id,
            "\n".join(
                x for x in text.split("\n") if (source, x.strip()) not in frequent
            ),
        )
        for doc_id, text, _, source, _ in docs
    ]
    assert frequent
    assert_rows(
        jobs.boilerplate_lines(spark, sample_dir).select("doc_id", "text"), expected
    )


def test_benchmark_leaks(spark, sample_dir, rows):
    items = jobs.read_table(spark, sample_dir, "benchmark").collect()
    exact_matches = {
        (doc_id, i) for doc_id, text in rows for i, item in items if item in text
    }
    leaks = jobs.benchmark_leaks(spark, sample_dir).collect()
    actual = {(row.doc_id, match.item_id) for row in leaks for match in row.matches}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.1 * len(exact_matches)
    )


def test_page_articles(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = jobs.read_table(spark, sample_dir, "pages").collect()
    expected = [(page.page_id, extract_article_text(page.html)) for page in pages]
    assert_rows(
        jobs.page_articles(spark, sample_dir).select("page_id", "text"), expected
    )


def test_source_mix(spark, sample_dir, rows):
    plan = jobs.source_mix(spark, sample_dir).toArrow().to_pandas()
    assert dict(zip(plan.doc_id, plan["size"])) == {
        i: len(split_words(text)) for i, text in rows
    }
    sources = plan.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"]).all()
    assert (plan.taken <= 3 * plan["size"]).all()


def write_corpus(spark, path, docs, labels, items):
    docs.write.parquet(f"{path}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    item = prose("item", 20)
    clean = {n: prose(n, 80) for n in range(100, 200)}
    # The toxic texts, duplicates and benchmark leak are synthetic test data.
    toxic = {n: f"{prose(n, 80)} idiot" for n in range(30)}
    duplicates = {200: clean[100], 201: replace_random_words(clean[101], 1, 1)}
    leaks = {300: f"{prose(300, 50)} {item}"}
    texts = toxic | clean | duplicates | leaks
    pages = [(n, f"Menu\n{text}", "ab"[n % 2]) for n, text in texts.items()]
    docs = documents(spark, pages + EDGE_CASE_ROWS)
    labels = [(n, int(n in toxic)) for n in texts if n % 5]
    data_dir = write_corpus(spark, tmp_path, docs, labels, [(1, item)])

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        outputs[name], docs = check_passthrough_and_collect(result, docs), result
    edge_cases = [row[:2] for row in EDGE_CASE_ROWS]
    assert len(outputs["toxicity"]) == len(texts) - len(toxic) + len(edge_cases)
    assert_rows(
        outputs["line_dedup"], [*(clean | duplicates | leaks).items(), *edge_cases]
    )
    assert_rows(
        outputs["ngram_jaccard_join"], [*(clean | leaks).items(), *set(edge_cases)]
    )
    assert_rows(
        outputs["benchmark_decontamination"], [*clean.items(), *set(edge_cases)]
    )
    source_ids = [
        doc_id % 2 for doc_id, _ in outputs["source_mixing"] if doc_id in clean
    ]
    assert [source_ids.count(0), source_ids.count(1)] == pytest.approx(
        [33.3, 66.7], abs=1.5
    )


def test_pipeline_handles_empty_tables_and_deletes_intermediates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "new_folder", lambda *_: str(tmp_path / "stages")
    )
    docs = documents(spark, [])
    data_dir = write_corpus(spark, tmp_path, docs, [], [])
    assert (
        check_passthrough_and_collect(corpus_pipeline.run(spark, data_dir), docs) == []
    )
    assert [table.name for table in (tmp_path / "stages").iterdir()] == [
        "source_mixing"
    ]
