"""Tests for per-site boilerplate line removal."""

import re

from pyspark.sql import functions as F

from casetide.llm.line_dedup import drop_boilerplate, report_boilerplate, url_host
from tests.llm.corpus import EDGE_CASE_ROWS, documents, check_passthrough_and_collect
from tests.support import assert_rows, physical_plan


def test_removes_line_only_from_sites_where_it_exceeds_ratio(spark):
    def make_page(doc_id, source, *lines):
        return doc_id, "\n".join([f"own {doc_id}", "", *lines]), source

    rows = [make_page(n, "a", " Menu\r", "at the ratio", "Menu") for n in range(5)]
    rows += [make_page(5, "a", "Menu"), *(make_page(n, "a") for n in range(6, 10))]
    rows += [make_page(n, "b", *["Menu"] * (n < 13)) for n in range(10, 20)]
    rows += [make_page(n, None, "Imprint") for n in range(20, 23)]
    rows += [make_page(n, "small", "Menu") for n in range(23, 25)]
    report = report_boilerplate(documents(spark, rows), ratio=0.5)

    expected = {n: (text.count("\n") + 1, 0, text) for n, text, _ in rows}
    expected |= {n: (5, 2, f"own {n}\n\nat the ratio") for n in range(5)}
    expected |= {n: (3, 1, f"own {n}\n") for n in (5, 20, 21, 22)}
    assert {row.doc_id: row[1:] for row in report.collect()} == expected
    assert not re.search("Python|Pandas|InArrow", physical_plan(report))


def test_duplicates_count_once_and_edge_case_rows_are_unchanged(spark):
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    duplicates = [(n, "an article\nthat was copied", "c") for n in range(10)]
    pages = [(20, "Menu", "d"), (21, "Menu\none", "d"), (22, f"Menu\n{long_text}", "d")]
    docs = documents(spark, duplicates + pages + EDGE_CASE_ROWS)
    expected = [row[:2] for row in duplicates + EDGE_CASE_ROWS] + [
        (20, ""),
        (21, "one"),
        (22, long_text),
    ]
    assert_rows(check_passthrough_and_collect(drop_boilerplate(docs), docs), expected)


def test_supports_url_host_as_site_key(spark):
    urls = [
        "http://A.example/1",
        "https://a.example/2?x",
        "http://a.example:80",
        "no url",
        None,
    ]
    docs = documents(spark, [(n, f"Menu\n{n}", url) for n, url in enumerate(urls)])
    report = report_boilerplate(docs, url_host(F.col("source")))
    assert_rows(report.select("doc_id", "n_removed"), list(enumerate([1, 1, 1, 0, 0])))


def test_empty_table_and_empty_texts_have_no_lines(spark):
    assert_rows(report_boilerplate(documents(spark, [])), [])
    report = report_boilerplate(documents(spark, [(1, None), (2, "")]))
    assert_rows(report, [(1, 0, 0, ""), (2, 0, 0, "")])
