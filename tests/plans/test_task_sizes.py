"""Jobs that sort the full case dataset keep task sizes bounded. The test data is synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casetide import workspace
from casetide.functions.cases import age_band
from casetide.operators import revisions, sampling
from casetide.operators.cleaning import clean_cases
from casetide.operators.skew import join_lookup, with_previous
from casetide.plans import inputs
from casetide.plans.catalog import all_jobs
from casetide.schemas import CASE_ID, RAW_SCHEMA
from casetide.sources.tables import input_path
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_clean_case,
    make_clean_df,
    make_csv_line,
    format_report_date,
    day,
    make_file_lines,
    raw_case,
    write_data_folder,
)
from tests.support import assert_matches_sql, assert_rows, assert_same_table

ROWS_PER_TASK = 2000
MAX_ROWS_PER_TASK = 2 * ROWS_PER_TASK
SORTING_STEPS = {
    "deduplicate_cases": 1,
    "hospital_need_classifier": 1,
    "impute_onset_dates": 1,
    "matched_death_controls": 2,
    "incremental_monthly_counts": 2,
    "anonymous_case_release": 1,
}


@pytest.fixture(scope="module")
def long_list(tmp_path_factory):
    """Write enough cases for six tasks to a file small enough for Spark to read in one task."""
    cases = [
        raw_case(
            id_de_caso=str(n % 9000) if n % 7 else "resent",
            fecha_reporte_web=format_report_date(day(n % 401)),
            fecha_inicio_sintomas=(
                format_report_date(day(n % 401 - 4)) if n % 11 else None
            ),
            edad=n % 89,
            ubicacion="Casa" if n % 5 else "Hospital",
            recuperado="Recuperado" if n % 13 else "Fallecido",
        )
        for n in range(6 * ROWS_PER_TASK)
    ]
    lines = make_file_lines(
        1,
        [
            HEADER,
            make_csv_line(recuperado="Fallecido"),
            make_csv_line(id_de_caso="new"),
        ],
    )
    data_dir = write_data_folder(tmp_path_factory.mktemp("long"), case_file_lines=lines)
    path = input_path(data_dir, "raw_cases")
    pq.write_table(make_arrow_table(RAW_SCHEMA, cases), path, row_group_size=500)
    return data_dir


def with_task_row_limit(column):
    """Wrap ``column`` so that a task fails if it evaluates it for more than the row limit."""
    within_limit = F.monotonically_increasing_id() % 2**33 < MAX_ROWS_PER_TASK
    return F.when(within_limit, column).otherwise(F.raise_error("task too large"))


def refusing_large_tasks(raw):
    """Run `clean_cases`, failing any task that evaluates the report date for too many rows."""
    within_limit = F.monotonically_increasing_id() % 2**33 < MAX_ROWS_PER_TASK
    guarded_date = F.when(within_limit, F.col("fecha_reporte")).otherwise(
        F.raise_error("task too large")
    )
    return clean_cases(raw).withColumn("fecha_reporte", guarded_date)


@pytest.mark.parametrize("name", SORTING_STEPS)
def test_bounded_task_size_does_not_change_results(spark, long_list, monkeypatch, name):
    def list_step_dirs():
        return set(Path(workspace.shared_folder(spark)).glob("casetide/sorted-*"))

    job = all_jobs()[name]
    expected = job(spark, long_list).toArrow()
    existing_dirs = list_step_dirs()
    original_conf = spark.conf.getAll
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(inputs, "clean_cases", refusing_large_tasks)
    assert_same_table(job(spark, long_list).toArrow(), expected)

    step_dirs = list_step_dirs() - existing_dirs
    row_counts = [
        pq.read_metadata(part).num_rows
        for step_dir in step_dirs
        for part in step_dir.glob("*.parquet")
    ]
    assert (
        len(step_dirs) == SORTING_STEPS[name] and max(row_counts) <= MAX_ROWS_PER_TASK
    )
    assert expected.num_rows and spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", SORTING_STEPS)
def test_single_large_row_group_is_sorted_in_bounded_tasks(
    spark, long_list, tmp_path, monkeypatch, name
):
    def guarded_in_small_tasks(step, *tables):
        def guarded_step(*dfs):
            return step(*(df.filter(with_task_row_limit(F.lit(True))) for df in dfs))

        return workspace.in_small_tasks(guarded_step, *tables)

    data_dir = str(shutil.copytree(long_list, tmp_path / "data"))
    path = input_path(data_dir, "raw_cases")
    pq.write_table(pq.read_table(path), path)
    assert pq.read_metadata(path).num_row_groups == 1

    job = all_jobs()[name]
    expected = job(spark, data_dir).toArrow()
    original_conf = spark.conf.getAll
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(revisions, "in_small_tasks", guarded_in_small_tasks)
    assert_same_table(job(spark, data_dir).toArrow(), expected)

    assert not list(Path(workspace.shared_folder(spark)).glob("casetide/pieces-*"))
    assert expected.num_rows and spark.conf.getAll == original_conf


def test_high_cardinality_groups_are_generalized_in_bounded_tasks(spark, monkeypatch):
    num_rows = 12 * ROWS_PER_TASK
    clean_df = (
        spark.range(num_rows, numPartitions=12)
        .crossJoin(F.broadcast(make_clean_df(spark, [make_clean_case()])))
        .withColumns(
            {name: F.col("id").cast("string") for name in (CASE_ID, "municipio")}
        )
    )
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(sampling, "age_band", lambda: with_task_row_limit(age_band()))
    groups_df = sampling.k_anonymous_groups(clean_df)

    totals_df = groups_df.groupBy(
        "departamento", "municipio", "age_band", "withheld"
    ).sum("cases")
    assert_rows(totals_df, [("NORTE", None, 40, False, num_rows)])


def test_small_update_is_joined_to_large_dataset_in_bounded_tasks(
    spark, long_list, monkeypatch
):
    def guarded_join_lookup(df, lookup, keys, how):
        shuffled_df = df.repartition(*keys).filter(with_task_row_limit(F.lit(True)))
        return join_lookup(shuffled_df, lookup, keys, how, broadcast_limit=0)

    monkeypatch.setattr(workspace, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(revisions, "join_lookup", guarded_join_lookup)
    changes_df = all_jobs()["extract_field_changes"](spark, long_list)
    assert_matches_sql(changes_df, "extract_field_changes", long_list)
    assert changes_df.count()


def test_large_extracts_are_compared_in_bounded_tasks(spark, tmp_path, monkeypatch):
    def guarded_with_previous(*args, **kwargs):
        return with_previous(*args, **kwargs).filter(with_task_row_limit(F.lit(True)))

    ids = [str(n % 5000) if n % 50 else None for n in range(6 * ROWS_PER_TASK)]
    cases = [raw_case(id_de_caso=case_id, nom_grupo_="") for case_id in ids[:3000] * 2]
    lines = [
        make_csv_line(id_de_caso=case_id, edad=n % 89, per_etn_=n % 3 or None)
        for n, case_id in enumerate(ids)
    ]
    data_dir = write_data_folder(
        tmp_path,
        raw_cases=cases,
        case_file_lines=make_file_lines(1, [HEADER, *lines, "", ",,"]),
    )
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(revisions, "with_previous", guarded_with_previous)
    changes_df = all_jobs()["extract_field_changes"](spark, data_dir)
    assert_matches_sql(changes_df, "extract_field_changes", data_dir)
    assert changes_df.count()
