"""Persist intermediate results to shared storage so that they survive executor loss."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.session import temporary_settings
from casetide.sources import folders

log = logging.getLogger(__name__)

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

ROWS_PER_TASK = 250_000

# The file open cost equals the maximum partition size, so files are neither split nor combined.
ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="casetide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/casetide/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return a job's output directory: ``requested`` if given, otherwise a new unique path."""
    output_dir = requested or new_folder(spark, "output")
    log.info("Storing outputs in %s", output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputation when a plan reuses them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _has_large_task(rows: DataFrame, total: int) -> bool:
    """Return whether any partition holds more than twice `ROWS_PER_TASK` of the ``total`` rows."""
    max_rows = 2 * ROWS_PER_TASK
    partition_sizes = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return (
        total > max_rows and partition_sizes.agg(F.max("count")).first()[0] > max_rows
    )


@contextmanager
def _stage_in_small_files(inputs: Sequence[DataFrame]) -> Iterator[list[DataFrame]]:
    """Yield staged copies of ``inputs`` with at most `ROWS_PER_TASK` rows per task in this context.

    Rows are streamed to the staging files, whereas ``repartition`` would first sort each task's rows.
    """
    spark = inputs[0].sparkSession
    with scratch_tables(spark, "pieces") as write_temp_table:
        with temporary_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}
        ):
            staged_inputs = [write_temp_table(df) for df in inputs]
        with temporary_settings(spark, ONE_FILE_PER_TASK):
            yield staged_inputs


def in_small_tasks(step: Callable[..., DataFrame], *inputs: DataFrame) -> DataFrame:
    """Run a ``step`` that sorts its ``inputs``, using tasks of about `ROWS_PER_TASK` rows.

    A sort buffers all rows in its task, but Spark sizes tasks by compressed bytes and a fixed
    shuffle partition count. This function instead sizes scan and shuffle partitions from the input
    row counts. The settings apply only to actions run while they are active, so the result is
    written to a new directory. If the inputs fit in one task, the session's settings are used and
    nothing is written.

    Scans are split by bytes and never within a Parquet row group. If that leaves an oversized
    partition, the step reads staged copies of the inputs that are split by row count.
    """
    row_counts = [df.count() for df in inputs]
    num_tasks = math.ceil(sum(row_counts) / ROWS_PER_TASK)
    if num_tasks <= 1:
        return step(*inputs)
    spark = inputs[0].sparkSession
    num_partitions = str(max(num_tasks, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.files.openCostInBytes": "4k",
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        needs_staging = any(map(_has_large_task, inputs, row_counts))
        with (
            _stage_in_small_files(inputs) if needs_staging else nullcontext(inputs)
        ) as step_inputs:
            return _stored(step(*step_inputs), new_folder(spark, "sorted"))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a compressed temporary table and reads it back.

    Use this for results that are too large to checkpoint or that benefit from column pruning. The
    tables are deleted on exit, so `materialize` anything that is needed afterwards.
    """
    scratch_dir = new_folder(spark, purpose)

    def write_temp_table(rows: DataFrame) -> DataFrame:
        return _stored(rows, f"{scratch_dir}/{uuid.uuid4().hex}")

    try:
        yield write_temp_table
    finally:
        folders.remove(spark, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple sinks. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
