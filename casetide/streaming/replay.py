"""Replay an archived topic through a streaming job to backfill or validate its results."""

import math
from collections import deque

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import epoch_micros
from casetide.session import temporary_settings
from casetide.sources import folders
from casetide.sources.topics import BYTES_PER_BATCH, FolderTopic, StartPosition
from casetide.streaming.runtime import StreamJob
from casetide.workspace import new_folder

MIN_BATCHES = 2
MIN_STATE_PARTITIONS = 4
INPUT_BYTES_PER_STATE_PARTITION = 2 * 1024**2


def replay_settings(job: StreamJob, archive_bytes: int) -> dict[str, str]:
    """Return Spark settings for a bounded run of ``job`` over ``archive_bytes`` of messages.

    Adaptive query execution cannot coalesce state partitions, so their count is scaled to the input
    size, capped at the session's shuffle partition count. No-data micro-batches, which would only
    evict state, are disabled.
    """
    spark = job.spark
    input_bytes = archive_bytes + job.initial_state_bytes()
    target_partitions = max(
        MIN_STATE_PARTITIONS, input_bytes // INPUT_BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }


class OrderedReplay:
    """Batches archived messages by arrival time and publishes the batches in order to a new topic.

    Batching requires no shuffle. Each batch is published atomically by renaming its directory, so a
    running job never sees a partial batch.
    """

    def __init__(self, messages: DataFrame, batches: int):
        self.spark = messages.sparkSession
        replay_dir = new_folder(self.spark, "replay")
        self.topic = FolderTopic(f"{replay_dir}/topic", bytes_per_batch=None)
        folders.create(self.spark, self.topic.path)
        self._waiting = deque(self._cut(messages, batches, f"{replay_dir}/waiting"))
        self._bytes = folders.size_in_bytes(self.spark, replay_dir)

    def _cut(self, messages: DataFrame, batches: int, staging_dir: str) -> list[str]:
        with_arrival = messages.withColumn(
            "arrival", epoch_micros(F.col("arrived_at")).cast("double")
        )
        percentiles = [i / batches for i in range(batches)]
        boundaries = with_arrival.agg(
            F.percentile_approx("arrival", percentiles)
        ).first()[0]
        if boundaries is None:
            return []
        splits = [-math.inf, *sorted(set(boundaries)), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol="arrival", outputCol="batch"
        ).transform(with_arrival)
        batched = bucketed.select(*messages.columns, F.col("batch").cast("int"))
        batched.write.partitionBy("batch").parquet(staging_dir)
        batch_paths = folders.glob_paths(self.spark, f"{staging_dir}/batch=*")
        return sorted(batch_paths, key=lambda path: int(path.rpartition("=")[2]))

    @property
    def remaining(self) -> int:
        """The number of batches not yet delivered."""
        return len(self._waiting)

    def deliver(self) -> None:
        """Publish the next pending batch, if any, to the topic."""
        if self._waiting:
            batch_path = self._waiting.popleft()
            folders.move(
                self.spark,
                batch_path,
                f"{self.topic.path}/{batch_path.rpartition('=')[2]}",
            )

    def feed(
        self,
        job: StreamJob,
        batches: int | None = None,
        start: StartPosition = "earliest",
    ) -> None:
        """Start or resume ``job``, process ``batches`` more batches (default: all), then stop it."""
        stream = self.topic.subscribe(self.spark, job.checkpoint, start)
        settings = replay_settings(job, self._bytes)
        with temporary_settings(self.spark, settings), job.running(stream) as queries:
            for step in range(1 + (self.remaining if batches is None else batches)):
                if step:
                    self.deliver()
                for query in queries:
                    query.processAllAvailable()

    def feed_with_outage(
        self, job: StreamJob, start: StartPosition = "earliest"
    ) -> None:
        """Replay all batches, restarting ``job`` halfway and delivering one batch while it is down."""
        self.feed(job, self.remaining // 2, start)
        self.deliver()
        self.feed(job, start=start)


def replay_batch_count(spark: SparkSession, archive_path: str) -> int:
    """Return the number of batches needed to limit each to roughly `BYTES_PER_BATCH`."""
    return max(
        MIN_BATCHES,
        math.ceil(folders.size_in_bytes(spark, archive_path) / BYTES_PER_BATCH),
    )


def replay(job: StreamJob, archive: FolderTopic) -> DataFrame:
    """Run ``job`` over all messages in ``archive`` and return its result.

    Archive files are not guaranteed to be in arrival order. Jobs that require that order use an
    `OrderedReplay`; all others read the files in place.
    """
    spark = job.spark
    if job.needs_arrival_order:
        OrderedReplay(
            archive.read(spark), replay_batch_count(spark, archive.path)
        ).feed(job)
    else:
        settings = replay_settings(job, folders.size_in_bytes(spark, archive.path))
        with temporary_settings(spark, settings):
            job.run(archive.subscribe(spark, job.checkpoint, "earliest"), once=True)
    return job.result()
