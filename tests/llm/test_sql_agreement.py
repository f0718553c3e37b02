"""Tests that corpus jobs with a SQL equivalent return the same results as that SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casetide.llm import jobs
from casetide.llm.sql import equivalent_statements
from casetide.sources.tables import input_path
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA
from tests.support import assert_same_table


@pytest.mark.parametrize("name", equivalent_statements())
def test_job_matches_equivalent_sql_on_sample_with_edge_cases(
    spark, samples, tmp_path, name
):
    sample_docs = pq.read_table(
        input_path(samples / "sf0.01", "documents"), schema=SCHEMA
    )
    edge_cases = [
        dict(zip(SCHEMA.names, (-n, *row[1:])))
        for n, row in enumerate(EDGE_CASE_ROWS, 1)
    ]
    docs = pa.concat_tables([sample_docs, pa.Table.from_pylist(edge_cases, SCHEMA)])
    pq.write_table(docs, input_path(tmp_path, "documents"))
    expected = (
        duckdb.connect().register("documents", docs).sql(equivalent_statements()[name])
    )
    actual = getattr(jobs, name)(spark, str(tmp_path))
    assert_same_table(actual.toArrow(), expected.to_arrow_table())
