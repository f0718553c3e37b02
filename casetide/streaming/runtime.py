"""Shared runtime for streaming jobs: output modes, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from time import sleep
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casetide.functions.dates import ntz_to_instant
from casetide.session import temporary_settings
from casetide.sources.console import DISPLAY_ROWS
from casetide.sources.versioned import VersionedTable

WATERMARK_DELAY_MINUTES = 10
POLL_SECONDS = 0.1
EVENT_TIME = "event_time"
BATCH_TIMESTAMP = "batch_stamp"

# Per-case state outgrows the heap. RocksDB keeps it on disk and checkpoints only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A foreachBatch callback taking a micro-batch and its ID. A batch may be retried after a failure.
Sink = Callable[[DataFrame, int], None]


def with_event_watermark(
    events: DataFrame, time_col: str, minutes: int = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Add `EVENT_TIME` from the timestamp_ntz ``time_col``, with a watermark delay of ``minutes``.

    Spark evicts state older than the watermark and drops late events that arrive afterwards.
    """
    with_event_time = events.withColumn(EVENT_TIME, ntz_to_instant(F.col(time_col)))
    return with_event_time.withWatermark(EVENT_TIME, f"{minutes} minutes")


def with_batch_timestamp(events: DataFrame) -> DataFrame:
    """Add `BATCH_TIMESTAMP`, the micro-batch timestamp, which Spark preserves across retries."""
    return events.withColumn(BATCH_TIMESTAMP, F.current_timestamp())


def is_from_current_batch(struct_col: str) -> Column:
    """Check whether an event struct in aggregation state has the current `BATCH_TIMESTAMP`."""
    return F.col(struct_col)[BATCH_TIMESTAMP] == F.current_timestamp()


def emit_complete(df: DataFrame, sink: Sink) -> DataStreamWriter:
    """Write the full aggregation result to ``sink`` after every batch (complete mode)."""
    return df.writeStream.outputMode("complete").foreachBatch(sink)


def emit_updates(df: DataFrame, sink: Sink) -> DataStreamWriter:
    """Write each batch's changed rows, with their new totals, to ``sink`` (update mode)."""
    return df.writeStream.outputMode("update").foreachBatch(sink)


def append_to_table(rows: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table with exactly-once semantics."""
    return rows.writeStream.format("parquet").option("path", path)


def write_console(
    df: DataFrame, mode: str, rows: int = DISPLAY_ROWS
) -> DataStreamWriter:
    """Print up to ``rows`` untruncated rows per batch to the console, without storing them."""
    writer = df.writeStream.outputMode(mode).format("console")
    return writer.options(numRows=rows, truncate=False)


def _check_active_queries(queries: list[StreamingQuery]) -> list[StreamingQuery]:
    """Return the queries that are still active, or raise the exception of a failed query."""
    return [query for query in queries if not query.awaitTermination(timeout=0.001)]


@dataclass
class StreamJob(ABC):
    """Base class for one or more streaming queries that write their results under ``output_dir``.

    Checkpoints are stored under ``checkpoint``, by default alongside the results. When restarted
    with the same two directories, a job resumes without data loss or duplicates. A micro-batch is
    triggered every ``interval_seconds``, or by default as soon as input is available.
    """

    spark: SparkSession
    output_dir: str
    _: KW_ONLY
    checkpoint: str | None = None
    interval_seconds: float = 0

    # Whether batches must be ordered by arrival time. Order within a batch never matters.
    needs_arrival_order: ClassVar[bool] = True
    # Session settings applied when the queries start.
    settings: ClassVar[Mapping[str, str]] = {}

    def __post_init__(self) -> None:
        self.checkpoint = self.checkpoint or self.path("checkpoint")
        self._tables: dict[str, VersionedTable] = {}

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's writers for ``stream``, keyed by checkpoint subdirectory name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def initial_state_bytes(self) -> int:
        """Return the on-disk size of any data loaded into state in addition to the stream."""
        return 0

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def table(
        self, name: str, schema: str, *keys: str, **table_options
    ) -> VersionedTable:
        """Return the named output as a table versioned by batch ID."""
        table = VersionedTable(
            self.spark, self.path(name), schema, keys, **table_options
        )
        return self._tables.setdefault(name, table)

    @contextmanager
    def running(
        self, stream: DataFrame, once: bool = False
    ) -> Iterator[list[StreamingQuery]]:
        """Start the queries and stop them all on exit, even if an exception is raised."""
        queries = []
        interval_trigger = {
            "processingTime": f"{round(self.interval_seconds * 1000)} milliseconds"
        }
        try:
            with temporary_settings(self.spark, self.settings):
                for name, writer in self.writers(stream).items():
                    with_trigger = writer.trigger(
                        **({"availableNow": True} if once else interval_trigger)
                    )
                    queries.append(
                        with_trigger.start(
                            checkpointLocation=f"{self.checkpoint}/{name}"
                        )
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def run(self, stream: DataFrame, once: bool = False) -> None:
        """Run until stopped or, if ``once`` is set, until all available input is processed.

        If one query fails, the others are stopped and its error is raised.
        """
        with self.running(stream, once) as queries:
            # Sleep in Python so that Ctrl+C does not interrupt a blocking JVM call.
            while _check_active_queries(queries):
                sleep(POLL_SECONDS)
