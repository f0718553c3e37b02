"""Topics of keyless messages, backed by Kafka or a directory.

Both backends return the `MESSAGE_SCHEMA` columns, so streaming jobs can use either one.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import ClassVar, Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions.dates import instant_to_ntz, epoch_micros
from casetide.schemas import MESSAGE_SCHEMA
from casetide.sources import folders
from casetide.sources.versioned import VersionedTable

BYTES_PER_BATCH = 32 * 1024**3
MESSAGES_PER_FILE = 2_000_000

# Starting position for a job with no checkpoint: latest, earliest or a timezone-naive arrival time.
StartPosition = Literal["latest", "earliest"] | datetime


class Topic(Protocol):
    """Interface for reading messages and publishing a ``payload`` column."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Return the message stream for the job whose checkpoint location is ``checkpoint``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


def _since_epoch(timestamp: datetime, unit: timedelta) -> int:
    return (timestamp - datetime(1970, 1, 1)) // unit


def _file_name() -> Column:
    """Return a row's source file path without the scheme and host, which vary between readers."""
    return F.regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?", "").alias(
        "file"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    ``options`` are passed to the connector unchanged: ``failOnDataLoss``, ``minPartitions``,
    ``maxOffsetsPerTrigger``, ``kafka.acks``, ``kafka.retries`` and so on.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    connector: ClassVar[str] = "kafka"

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Build the Kafka source options."""
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(
                    _since_epoch(start, timedelta(milliseconds=1))
                ),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": start}
        connection_options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
        }
        return {**connection_options, **start_options, **self.options}

    def write_options(self) -> dict[str, str]:
        """Build the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka records to the message schema, using their UTC timestamps as arrival times."""
        return records.select(
            F.col("partition").cast("bigint").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            instant_to_ntz(F.col("timestamp")).alias("arrived_at"),
            F.col("value").alias("payload"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers."""
        reader = spark.read.format(self.connector).options(
            **self.read_options("earliest")
        )
        return self.as_messages(reader.load())

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Return the message stream. The connector checkpoints the initial offsets itself."""
        reader = spark.readStream.format(self.connector).options(
            **self.read_options(start)
        )
        return self.as_messages(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages from the executors."""
        records = messages.select(F.col("payload").alias("value"))
        records.write.format(self.connector).options(**self.write_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages to Kafka."""
        records = messages.select(F.col("payload").alias("value"))
        return records.writeStream.format(self.connector).options(
            **self.write_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, written either by a single stream or by batch jobs.

    Stored partitions, offsets and arrival times are preserved. For payload-only messages, they
    default to the file name hash, the row index and the file modification time, respectively.
    """

    path: str
    bytes_per_batch: int | None = BYTES_PER_BATCH
    messages_per_file: int = MESSAGES_PER_FILE

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._addressed(self._stored(spark))

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Return the message stream. ``latest`` is resolved once, when the job first starts."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        raw_df = reader.parquet(self._stream_path(spark))
        if start == "earliest":
            return self._addressed(raw_df)
        if start == "latest":
            messages = self._addressed(raw_df, _file_name())
            return messages.join(self._backlog(spark, checkpoint), "file", "anti").drop(
                "file"
            )
        start_micros = _since_epoch(start, timedelta(microseconds=1))
        return self._addressed(raw_df).filter(
            epoch_micros(F.col("arrived_at")) >= start_micros
        )

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages as new files."""
        writer = messages.write.option("maxRecordsPerFile", self.messages_per_file)
        writer.parquet(self.path, mode="append")

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages with exactly-once semantics."""
        return messages.writeStream.format("parquet").options(
            path=self.path, maxRecordsPerFile=self.messages_per_file
        )

    def _stream_path(self, spark: SparkSession) -> str:
        """Return the source path, using a glob for a single file since file streams reject one."""
        if not folders.is_file(spark, self.path):
            return self.path
        parent, slash, name = self.path.rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def _stored(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        return reader.parquet(self.path)

    def _backlog(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the files present at first start, persisted so restarts do not skip newer ones."""
        backlog_table = VersionedTable(spark, f"{checkpoint}/backlog", "file string")
        if not backlog_table.exists():
            backlog_table.replace(
                self._stored(spark).select(_file_name()).distinct(), version=0
            )
        return backlog_table.read()

    @staticmethod
    def _addressed(raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
        defaults = {
            "topic_partition": F.xxhash64("_metadata.file_name"),
            "topic_offset": F.col("_metadata.row_index"),
            "arrived_at": instant_to_ntz(F.col("_metadata.file_modification_time")),
        }
        return raw_df.select(
            *(
                F.coalesce(name, default).alias(name)
                for name, default in defaults.items()
            ),
            "payload",
            *extra_cols,
        )


def resolve_topic(
    location: str, kafka_options: Mapping[str, str] | None = None
) -> Topic:
    """Return a `KafkaTopic` for ``kafka://host:port[,host:port]/name``, else a `FolderTopic`."""
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    brokers, _, name = location.removeprefix("kafka://").partition("/")
    if not brokers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {location!r}")
    return KafkaTopic(brokers, name, kafka_options or {})
