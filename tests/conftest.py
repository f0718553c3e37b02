"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from casetide.session import build_session
from casetide.sources.tables import INPUT_SCHEMAS, input_path
from tests.builders import make_arrow_table, write_data_folder
from tests.odd_rows import EDGE_CASE_ROWS

# On a local disk, Hadoop runs several shell commands per checkpoint file, so write fewer files.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# The tests run thousands of tiny jobs. Reduce per-job overhead without changing query plans.
SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **LOCAL_CHECKPOINT_SETTINGS,
        **SMALL_JOB_SETTINGS,
    }
    with build_session("casetide tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    """Return the directory of a sample large enough to measure model accuracy."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> str:
    """Return a data directory holding the smallest sample with `EDGE_CASE_ROWS` appended."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for name, schema in INPUT_SCHEMAS.items():
        edge_cases = make_arrow_table(schema, EDGE_CASE_ROWS[name])
        sample = pq.read_table(
            input_path(samples / "sf0.001", name), schema=edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), input_path(data_dir, name)
        )
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory of empty input tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
