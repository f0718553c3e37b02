"""Tests for PII entity detection and sensitive term redaction. All personal data is synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from casetide.llm.personal_data import find_personal_data, sanitise
from tests.llm.brute_force import entity_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_rows, physical_plan

TEXT_FRAGMENTS = [
    *"a @ . - _ + ( ) 0 1 25 255 256 0007 é \U0001f600 \n".split(" "),
    *[
        " ",
        "a@b.c",
        "10.0.0.1",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ],
]


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for n in range(3000)
    ]
    rows += [(3000, " x ".join(rng.choices(TEXT_FRAGMENTS, k=5000))), *EDGE_CASE_ROWS]
    report = find_personal_data(documents(spark, rows), threshold=2)
    actual = [
        (row.doc_id, [span[:3] for span in row.spans]) for row in report.collect()
    ]
    assert_rows(actual, [(row[0], entity_spans(row[1])) for row in rows])
    assert not re.search("Python|Pandas|InArrow", physical_plan(report))


@pytest.mark.parametrize(("fewest_texts", "name"), [(1, "[redacted]"), (3, "Quillon")])
def test_sensitive_terms_are_generalised_or_redacted(spark, fewest_texts, name):
    template = "Write to Marwick Zurbaran at zurbaran@mail.example today {}"
    rows = [(n, f"Write to the market at once today {n}") for n in range(200)]
    rows += [(200 + n, template.format(n)) for n in range(3)]
    rows += [(300 + n, "Quillon at 10.0.0.1") for n in range(5)]
    report = find_personal_data(documents(spark, rows), fewest_texts=fewest_texts)
    texts = {row.doc_id: row.text for row in report.collect()}
    assert texts[201] == "Write to Mar* [redacted] at [email] today 1"
    assert texts[300] == f"{name} at [ip]"
    assert all(texts[doc_id] == text for doc_id, text in rows[:200])


def test_sanitise_handles_long_runs_overlapping_spans_and_edge_cases(spark):
    long_runs = " ".join(["a" * 300_000, "@", "7" * 300_000, "x", "1 " * 100_000])
    expected_by_input = {
        f"{long_runs}, b@c{'.d' * 100_000}!": f"{long_runs}, [email]!",
        "é 10.0.0.1," * 30_000: "é [ip]," * 30_000,
        "call +4222222222222 now": "call [phone][card] now",
    }
    docs = documents(spark, [*enumerate(expected_by_input), *EDGE_CASE_ROWS])
    expected = [
        *enumerate(expected_by_input.values()),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    assert_rows(
        check_passthrough_and_collect(sanitise(docs, fewest_texts=2), docs), expected
    )


def test_flags_terms_above_threshold_regardless_of_text_length(spark):
    texts = [
        f"{prose(n, 40)} 10.0.0.{n % 25}" if n % 3 else prose(n, 40) for n in range(60)
    ]
    texts += [texts[1], f"{prose('short', 50)} " * 1500 + "10.0.0.99"]
    docs_by_word = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.split():
            docs_by_word[word].add(doc_id)

    def is_sensitive(term, entity):
        information_content = math.log(len(texts) / len(docs_by_word[entity]))
        conditional_prob = len(docs_by_word[term] & docs_by_word[entity]) / len(
            docs_by_word[term]
        )
        return (
            "." in entity
            and (math.log(conditional_prob) + information_content) / information_content
            > 0.8
        )

    for row in find_personal_data(
        documents(spark, enumerate(texts)), threshold=0.8
    ).collect():
        text, entity = texts[row.doc_id], texts[row.doc_id].split()[-1]
        expected = [
            m.span() for m in re.finditer("[a-z]+", text) if is_sensitive(m[0], entity)
        ]
        assert [
            (span.start, span.end) for span in row.spans if span.kind == "term"
        ] == expected


def test_handles_empty_input_and_entity_in_every_row(spark):
    assert_rows(find_personal_data(documents(spark, [])), [])
    docs = documents(spark, [(n, f"mail a@b.example {n}") for n in range(4)])
    result_df = find_personal_data(docs).select("text")
    assert_rows(result_df, [(f"mail [email] {n}",) for n in range(4)])
