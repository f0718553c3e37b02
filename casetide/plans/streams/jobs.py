"""Backfills that run a streaming job over the entire archive and return its stored output.

The same job classes run live against Kafka or a directory; see the ``stream`` command.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.plans.inputs import read_clean_cases, restore_extracts
from casetide.sources.case_files import watch_cases_csv
from casetide.sources.tables import input_path
from casetide.sources.topics import BYTES_PER_BATCH, FolderTopic
from casetide.streaming import alerts, case_state, monitors, routing, traffic
from casetide.streaming.replay import OrderedReplay, replay_batch_count, replay
from casetide.streaming.runtime import StreamJob
from casetide.workspace import new_folder

FIRST_MONITOR_START = datetime(2022, 7, 3)


def _archive_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(input_path(data_dir, "case_messages"))


def _backfill(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, **kwargs
) -> DataFrame:
    return replay(
        job_cls(spark, new_folder(spark, "backfill"), **kwargs),
        _archive_topic(data_dir),
    )


def parse_case_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into a typed event. Malformed messages produce null event fields."""
    return _backfill(routing.EventLog, spark, data_dir)


def department_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by running message count."""
    return _backfill(monitors.DepartmentMonitor, spark, data_dir)


def windowed_severity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by severity in five-minute arrival-time windows that slide every minute."""
    return _backfill(monitors.SeverityMonitor, spark, data_dir)


def combined_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both monitors with a simulated outage halfway through, while messages keep arriving."""
    archive = _archive_topic(data_dir)
    monitor = monitors.CombinedMonitor(spark, new_folder(spark, "backfill"))
    OrderedReplay(
        archive.read(spark), replay_batch_count(spark, archive.path)
    ).feed_with_outage(monitor)
    return monitor.result()


def monitor_new_messages_only(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_MONITOR_START
) -> DataFrame:
    """Count messages per department, starting from the latest offsets as of ``first_start``.

    The monitor skips the initial backlog but processes messages that arrive during a later outage.
    """
    archive = _archive_topic(data_dir)
    messages_df = archive.read(spark)
    is_backlog = F.col("arrived_at") < F.lit(first_start.isoformat()).cast(
        "timestamp_ntz"
    )
    replayer = OrderedReplay(
        messages_df.filter(~is_backlog), replay_batch_count(spark, archive.path)
    )
    replayer.topic.publish(messages_df.filter(is_backlog))
    monitor = monitors.DepartmentMonitor(spark, new_folder(spark, "backfill"))
    replayer.feed_with_outage(monitor, start="latest")
    return monitor.counts.read()


def stream_report_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by severity in event-time windows on report time, dropping late events."""
    return _backfill(monitors.ReportTimeWindows, spark, data_dir)


def stream_republish_severe_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward severe and fatal events to an output topic and return its contents."""
    return _backfill(routing.SevereCaseForwarder, spark, data_dir)


def stream_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events, routing every message to either the clean table or quarantine."""
    return _backfill(routing.EventCleaner, spark, data_dir)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent reports, emitting each report once."""
    return _backfill(routing.ReportDeduplicator, spark, data_dir)


def stream_case_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV extracts from a directory into a clean table partitioned by report month."""
    extracts_dir = restore_extracts(spark, data_dir)
    job = routing.CaseFileIngest(spark, new_folder(spark, "backfill"))
    job.run(
        watch_cases_csv(spark, extracts_dir, maxBytesPerTrigger=str(BYTES_PER_BATCH)),
        once=True,
    )
    return job.result()


def stream_case_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported state of each case on the topic."""
    return _backfill(case_state.CaseStateTable, spark, data_dir)


def stream_active_case_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active cases by department and severity, based on each case's latest message."""
    return _backfill(case_state.ActiveCaseLoad, spark, data_dir)


def stream_totals_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cumulative cases per department from the published list plus new IDs on the topic."""
    history_df = read_clean_cases(spark, data_dir)
    return _backfill(case_state.TotalsWithHistory, spark, data_dir, history=history_df)


def stream_severity_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a report exceeds the case's previous maximum severity."""
    return _backfill(alerts.SeverityEscalations, spark, data_dir)


def stream_severe_to_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each death report to the case's severe reports from the preceding 48 hours."""
    return _backfill(alerts.SevereToDeathMatcher, spark, data_dir)


def stream_surge_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's share of daily reports with its share of the published list."""
    return _backfill(
        alerts.SurgeDetector, spark, data_dir, history=read_clean_cases(spark, data_dir)
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each department's uploads to show the timing and size of reporting bursts."""
    return _backfill(traffic.ReportingSessions, spark, data_dir)


def stream_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that send at least 1% of reports (heavy hitters) using bounded memory."""
    return _backfill(traffic.FrequentPlaces, spark, data_dir)


def stream_approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case and place counts over rolling 24-hour windows."""
    return _backfill(traffic.RollingDistinctCases, spark, data_dir)
