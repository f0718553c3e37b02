"""Tests for folder-backed topics and Kafka connector inputs. Broker names are placeholders."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from casetide.session import temporary_settings
from casetide.sources.topics import FolderTopic, KafkaTopic, resolve_topic
from casetide.streaming.routing import EventLog
from tests.builders import (
    DEFAULT_ARRIVAL_TIME,
    make_df,
    make_input_df,
    make_message_df,
    messages,
    minute,
    payload,
)
from tests.support import values


class FakeKafkaConnector(KafkaTopic):
    """Reads and writes Kafka records as Parquet, since the connector is unavailable in tests."""

    connector = "parquet"


def test_resolves_topic_type_from_location():
    assert resolve_topic("/data/topic") == FolderTopic("/data/topic")
    assert resolve_topic(
        "kafka://a:9092,b:9092/cases", {"minPartitions": "64"}
    ) == KafkaTopic("a:9092,b:9092", "cases", {"minPartitions": "64"})
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        resolve_topic("kafka://a:9092")


def test_kafka_options_include_topic_and_starting_position():
    topic = KafkaTopic("a:9092", "cases", {"kafka.acks": "all"})
    common_options = {"kafka.bootstrap.servers": "a:9092", "kafka.acks": "all"}
    assert topic.write_options() == common_options | {"topic": "cases"}
    subscribe_options = common_options | {"subscribe": "cases"}
    assert topic.read_options("latest") == subscribe_options | {
        "startingOffsets": "latest"
    }
    assert topic.read_options(datetime(1970, 1, 2)) == subscribe_options | {
        "startingTimestamp": "86400000",
        "startingOffsetsByTimestampStrategy": "latest",
    }


def test_kafka_records_are_read_as_messages_and_published_without_keys(spark, tmp_path):
    source, target = (
        FakeKafkaConnector("a:9092", name, {"path": str(tmp_path / name)})
        for name in "AB"
    )
    schema = "key binary, value binary, partition int, offset bigint"
    noon_utc = F.lit(f"{DEFAULT_ARRIVAL_TIME}Z").cast("timestamp")
    records_df = make_df(spark, schema, [(b"key", b"{}", 0, 0)]).withColumn(
        "timestamp", noon_utc
    )
    records_df.write.parquet(source.options["path"])
    actual_df = source.read(spark)
    expected_df = make_message_df(spark, [b"{}"])
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )

    target.publish(actual_df)
    assert spark.read.parquet(target.options["path"]).first().asDict() == {
        "value": b"{}"
    }
    checkpoint = str(tmp_path / "checkpoint")
    with temporary_settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        writer = target.stream_writer(source.subscribe(spark, checkpoint))
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
    assert spark.read.parquet(target.options["path"]).first().asDict() == {
        "value": b"{}"
    }


def test_payload_only_messages_get_stable_unique_partition_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), messages_per_file=2)
    for _ in range(2):
        topic.publish(make_df(spark, "payload binary", [(b"same",)] * 5).coalesce(1))
    rows = topic.read(spark).collect()
    assert len({(row.topic_partition, row.topic_offset) for row in rows}) == 10
    assert all(row.arrived_at and row.payload == b"same" for row in rows)
    assert sorted(topic.read(spark).collect()) == sorted(rows)


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("latest", ["2", "3"]),
        (minute(1), ["1", "2", "3"]),
        ("earliest", ["0", "1", "2", "3"]),
    ],
)
def test_starting_position_applies_only_to_first_run(spark, tmp_path, start, expected):
    input_messages = messages((minute(n), payload(id_de_caso=str(n))) for n in range(4))
    topic = FolderTopic(str(tmp_path / "topic"))
    event_log = EventLog(spark, str(tmp_path / "log"))
    for batch in (input_messages[:2], input_messages[2:]):
        topic.publish(make_input_df(spark, "case_messages", batch))
        event_log.run(topic.subscribe(spark, event_log.checkpoint, start), once=True)
    assert sorted(values(event_log.result(), "id_de_caso")) == expected


def test_latest_includes_new_messages_with_equal_or_older_timestamps(spark, tmp_path):
    arrivals = [0, 5, 5, 2, 5, 0]
    input_messages = messages(
        (minute(minutes), payload(id_de_caso=str(n)))
        for n, minutes in enumerate(arrivals)
    )
    topic = FolderTopic(str(tmp_path / "a topic"))
    for batch in (input_messages[:2], input_messages[2:4], input_messages[4:]):
        topic.publish(make_input_df(spark, "case_messages", batch))
        event_log = EventLog(spark, str(tmp_path / "log"))
        event_log.run(topic.subscribe(spark, event_log.checkpoint, "latest"), once=True)
    assert sorted(values(event_log.result(), "id_de_caso")) == ["2", "3", "4", "5"]
