"""Jobs that serialize and publish the case list as messages, and decode message payloads."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators import events
from casetide.plans.inputs import read_clean_cases
from casetide.sources import folders
from casetide.sources.tables import read_input
from casetide.sources.topics import (
    BYTES_PER_BATCH,
    MESSAGES_PER_FILE,
    FolderTopic,
    Topic,
)
from casetide.streaming.monitors import DEPARTMENT, DepartmentMonitor
from casetide.streaming.replay import replay
from casetide.workspace import new_folder

MIN_HISTORY_BATCHES = 3


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived messages with their payloads decoded to strings."""
    return events.decode_payload(read_input(spark, data_dir, "case_messages"))


def cases_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw cases to the event schema, leaving values unchanged."""
    return events.cases_to_events(read_input(spark, data_dir, "raw_cases"))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw case as a binary JSON payload for publishing."""
    return events.encode_events(cases_to_events(spark, data_dir))


def replay_cases_as_events(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish all cases to ``topic`` (a new topic by default) and return its parsed messages."""
    topic = topic or FolderTopic(new_folder(spark, "history"))
    topic.publish(encode_events(spark, data_dir))
    return events.parse_events(topic.read(spark).select("payload"))


def replay_into_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all cases through a topic into the department monitor as an end-to-end check.

    Return, per department name, the streamed count and the row counts kept and dropped by cleaning.
    """
    work_dir = new_folder(spark, "history")
    payloads_df = encode_events(spark, data_dir)
    # Write enough files for every micro-batch to use all cores.
    num_files = MIN_HISTORY_BATCHES * spark.sparkContext.defaultParallelism
    messages_per_file = min(
        MESSAGES_PER_FILE, math.ceil(payloads_df.count() / num_files)
    )
    topic = FolderTopic(f"{work_dir}/topic", messages_per_file=messages_per_file)
    topic.publish(payloads_df)

    batch_bytes = math.ceil(
        folders.size_in_bytes(spark, topic.path) / MIN_HISTORY_BATCHES
    )
    monitor = DepartmentMonitor(spark, work_dir, display_rows=0)
    replay(monitor, replace(topic, bytes_per_batch=min(BYTES_PER_BATCH, batch_bytes)))

    clean_counts_df = (
        read_clean_cases(spark, data_dir)
        .groupBy("departamento")
        .count()
        .toDF(DEPARTMENT, "cleaned")
    )
    return (
        monitor.counts.read()
        .withColumnRenamed("count", "streamed")
        .join(clean_counts_df, DEPARTMENT, "left")
        .fillna(0, ["cleaned"])
        .withColumn("dropped", F.col("streamed") - F.col("cleaned"))
    )
