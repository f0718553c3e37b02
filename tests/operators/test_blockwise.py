"""Test that blockwise operators return the same results with very small block sizes."""

import pytest

from casetide.operators import deliveries, revisions
from casetide.plans.inputs import read_clean_extracts, read_clean_cases
from casetide.sources.tables import read_input
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (revisions.status_history, "case_status_history"),
        (revisions.field_changes, "extract_field_changes"),
    ],
)
def test_links_case_versions_across_blocks(spark, odd_dir, operator, statement):
    result_df = operator(
        read_clean_cases(spark, odd_dir),
        read_clean_extracts(spark, odd_dir),
        lines_per_block=4,
    )
    assert_matches_sql(result_df, statement, odd_dir)


def test_detects_offset_gaps_across_blocks(spark, odd_dir):
    messages_df = read_input(spark, odd_dir, "case_messages")
    health_df = deliveries.topic_health(messages_df, offsets_per_block=3)
    assert_matches_sql(health_df, "topic_health_audit", odd_dir)
