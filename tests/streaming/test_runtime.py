"""Tests for starting, stopping and replaying streams."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from casetide.operators.events import parse_events
from casetide.operators.revisions import CASE_VALUES
from casetide.session import temporary_settings
from casetide.sources.topics import FolderTopic
from casetide.streaming.case_state import TotalsWithHistory
from casetide.streaming.monitors import CombinedMonitor, running_department_counts
from casetide.streaming.replay import OrderedReplay, replay, replay_settings
from casetide.streaming.routing import ReportDeduplicator
from casetide.streaming.runtime import write_console
from tests.builders import make_input_df, make_message_df, messages, minute, payload
from tests.support import values


@pytest.fixture
def topic(spark, tmp_path):
    folder_topic = FolderTopic(str(tmp_path / "topic"))
    folder_topic.publish(make_message_df(spark, [payload(), None]))
    return folder_topic


def test_monitor_failure_stops_all_queries_and_propagates(spark, topic, tmp_path):
    monitor = CombinedMonitor(spark, str(tmp_path), display_rows=0)
    (tmp_path / "severity_windows").write_text("a file where the table should go")
    with pytest.raises(StreamingQueryException):
        monitor.run(topic.subscribe(spark, monitor.checkpoint, "earliest"))
    assert spark.streams.active == []


def test_replay_restores_session_config_and_stops_queries(spark, topic, tmp_path):
    original_conf = spark.conf.getAll
    assert replay(ReportDeduplicator(spark, str(tmp_path / "out")), topic).count() == 2
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []


def test_state_partition_count_scales_with_history_and_topic_size(spark, tmp_path):
    long_ids = F.sha2(F.col("id").cast("string"), 512).alias("id_de_caso")
    history_df = spark.range(150_000).select(
        long_ids, *(F.lit("same").alias(name) for name in CASE_VALUES)
    )
    jobs = [
        ReportDeduplicator(spark, str(tmp_path)),
        TotalsWithHistory(spark, str(tmp_path), history_df),
    ]
    partitions_key = "spark.sql.shuffle.partitions"
    with temporary_settings(spark, {partitions_key: "200"}):
        partition_counts = [
            int(replay_settings(job, archive_bytes=0)[partitions_key]) for job in jobs
        ]
        assert partition_counts[0] < partition_counts[1] < 200
        assert replay_settings(jobs[0], archive_bytes=10**12)[partitions_key] == "200"


def test_replay_delivers_in_arrival_order_and_keeps_ties_in_same_batch(spark):
    arrival_times = [minute(n // 4) for n in reversed(range(60))]
    archive_df = make_input_df(
        spark, "case_messages", messages((ts, None) for ts in arrival_times)
    )
    ordered_replay = OrderedReplay(archive_df, batches=12)
    assert ordered_replay.remaining == 12
    while ordered_replay.remaining:
        ordered_replay.deliver()
        delivered_times = sorted(values(ordered_replay.topic.read(spark), "arrived_at"))
        assert delivered_times == [
            ts for ts in reversed(arrival_times) if ts <= delivered_times[-1]
        ]
    assert len(delivered_times) == len(arrival_times)


def test_console_sink_receives_all_result_rows(spark, topic, tmp_path):
    counts_df = running_department_counts(
        parse_events(topic.subscribe(spark, "", "earliest"))
    )
    writer = write_console(counts_df, "complete", rows=1).trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 2
