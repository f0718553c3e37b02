"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from casetide.plans.catalog import all_jobs
from tests.support import physical_plan

JOBS = all_jobs()


@pytest.fixture
def plan(spark, odd_dir):
    return lambda name, mode="simple": physical_plan(JOBS[name](spark, odd_dir), mode)


@pytest.mark.parametrize(
    "name", ["clean_cases_custom_rules", "encode_events", "case_consistency_checks"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python", plan(name))


def test_count_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("cases_by_department", "formatted")
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1]
    )
    assert scanned_columns == [
        "fecha_reporte_web",
        "departamento_nom",
        "ciudad_municipio_nom",
        "edad",
        "unidad_medida",
    ]
    assert "IsNotNull(departamento_nom)" in re.search("PushedFilters: .*", plan_text)[0]
    assert plan_text.count("RLIKE") == 1


def test_top_departments_avoids_global_sort(plan):
    plan_text = plan("top_departments")
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_deduplication_uses_partial_aggregation_before_single_shuffle(plan):
    _, before_shuffle = plan("deduplicate_cases").split("Exchange")
    assert "partial_max" in before_shuffle


def test_sample_uses_partial_window_group_limit(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("stratified_review_sample"))
