"""Tests for incremental updates to stored tables across multiple runs."""

from functools import reduce

import pytest

from casetide import upkeep
from casetide.operators.revisions import monthly_editions
from tests.builders import (
    EXTRACT_SCHEMA,
    make_clean_case,
    make_clean_df,
    day,
    make_df,
    minute,
)
from tests.support import assert_rows


def make_extract_df(spark, file_id, *cases):
    metadata = {"exported_at": minute(file_id), "file_id": file_id}
    rows = [
        case | metadata | {"line_no": line_no}
        for line_no, case in enumerate(cases, start=2)
    ]
    return make_df(spark, EXTRACT_SCHEMA, rows)


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1)])
def test_merge_extracts_is_order_independent_and_idempotent(spark, tmp_path, order):
    base_df = make_clean_df(
        spark, [make_clean_case(id_de_caso=i, grupo_etnico="old") for i in "ab"]
    )
    extracts = {
        1: make_extract_df(
            spark, 1, make_clean_case(id_de_caso="b"), make_clean_case(id_de_caso="c")
        ),
        2: make_extract_df(
            spark, 2, make_clean_case(id_de_caso="c", grupo_etnico="new")
        ),
    }
    for file_id in order:
        merged_df = upkeep.merge_extracts(base_df, extracts[file_id], str(tmp_path))
    assert_rows(
        merged_df.select("id_de_caso", "grupo_etnico", "merge_result", "last_file_id"),
        [
            ("a", "old", "kept", None),
            ("b", None, "updated", 1),
            ("c", "new", "inserted", 2),
        ],
    )


def test_date_correction_changes_case_month_and_preserves_published_snapshots(
    spark, tmp_path
):
    def publish(base_cases, extracts_df):
        snapshots_df = upkeep.add_missing_snapshots(
            make_clean_df(spark, base_cases), extracts_df, extracts_df, str(tmp_path)
        )
        return snapshots_df.select("exported_at", "mes", "cases", "case_change")

    corrected_df = make_extract_df(spark, 1, make_clean_case(fecha_reporte=day(40)))
    first_snapshot = [(minute(1), 3, 0, -1), (minute(1), 4, 1, 1)]
    assert_rows(publish([make_clean_case()], corrected_df), first_snapshot)
    new_case_df = make_extract_df(
        spark, 2, make_clean_case(id_de_caso="2", fecha_reporte=day(41))
    )
    assert_rows(
        publish([], corrected_df.union(new_case_df)),
        [*first_snapshot, (minute(2), 4, 2, 1)],
    )


@pytest.fixture(scope="module")
def listed(spark):
    return make_clean_df(
        spark, [make_clean_case(id_de_caso=case_id) for case_id in "abc"]
    )


def make_combined_extracts_df(spark, *file_ids):
    cases = {
        1: make_clean_case(
            id_de_caso="a", fecha_reporte=day(40), recuperado="Fallecido"
        ),
        2: make_clean_case(id_de_caso="d", fecha_reporte=day(70)),
        3: make_clean_case(id_de_caso="a", fecha_reporte=day(100)),
        4: make_clean_case(id_de_caso="b", recuperado="Fallecido"),
    }
    extract_dfs = (
        make_extract_df(spark, file_id, cases[file_id]) for file_id in file_ids
    )
    return reduce(lambda acc, df: acc.union(df), extract_dfs)


def test_new_snapshots_are_computed_incrementally(spark, listed, tmp_path, monkeypatch):
    first_df = make_combined_extracts_df(spark, 1)
    all_df = make_combined_extracts_df(spark, 1, 2, 3, 4)
    upkeep.add_missing_snapshots(listed, first_df, first_df, str(tmp_path))
    monkeypatch.delattr(upkeep, "monthly_editions")
    expected = monthly_editions(listed, all_df, all_df).collect()
    assert_rows(
        upkeep.add_missing_snapshots(listed, all_df, all_df, str(tmp_path)), expected
    )
    monkeypatch.delattr(upkeep, "editions_after")
    assert_rows(
        upkeep.add_missing_snapshots(listed, all_df, all_df, str(tmp_path)), expected
    )


def test_late_extract_is_included_in_snapshots_published_after_arrival(
    spark, listed, tmp_path
):
    for file_ids in [(1, 3), (1, 2, 3), (1, 2, 3, 4)]:
        extracts_df = make_combined_extracts_df(spark, *file_ids)
        snapshots_df = upkeep.add_missing_snapshots(
            listed, extracts_df, extracts_df, str(tmp_path)
        )
    expected_totals = [(minute(1), 3), (minute(2), 4), (minute(3), 3), (minute(4), 4)]
    assert_rows(snapshots_df.groupBy("exported_at").sum("cases"), expected_totals)
