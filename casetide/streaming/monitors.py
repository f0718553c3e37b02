"""Streaming report counts by department, and by severity over sliding windows.

Raw events are counted without cleaning. Null keys form their own group, so malformed messages are
included and the counts always add up to the number of messages received.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions.columns import evaluate_once, first_matching_condition_name
from casetide.functions.dates import instant_to_ntz, micros_between, parse_timestamp
from casetide.operators.events import parse_events, with_processing_time
from casetide.operators.reports import count_desc_order, order_by_count
from casetide.operators.skew import with_position
from casetide.schemas import MESSAGE_SCHEMA
from casetide.sources.console import DISPLAY_ROWS, show
from casetide.sources.tables import read_table_or_empty
from casetide.sources.versioned import VersionedTable
from casetide.streaming.runtime import (
    EVENT_TIME,
    WATERMARK_DELAY_MINUTES,
    StreamJob,
    append_to_table,
    emit_complete,
    emit_updates,
    with_event_watermark,
    write_console,
)
from casetide.workspace import cached

DEPARTMENT = "departamento_nom"
WINDOW_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, estado string, count bigint"
)


def running_department_counts(events: DataFrame) -> DataFrame:
    """Count events by department name. State never expires and has one row per distinct spelling."""
    return events.groupBy(DEPARTMENT).count()


def windowed_severity_counts(
    events: DataFrame,
    time_col: str = "processing_timestamp",
    size: str = "5 minutes",
    slide: str = "1 minute",
) -> DataFrame:
    """Count events by severity in sliding windows over ``time_col``. Window ends are exclusive."""
    return (
        with_event_watermark(events, time_col)
        .groupBy(F.window(EVENT_TIME, size, slide), "estado")
        .count()
        .select(
            instant_to_ntz(F.col("window.start")).alias("window_start"),
            instant_to_ntz(F.col("window.end")).alias("window_end"),
            "estado",
            "count",
        )
    )


def _severity_windows(messages: DataFrame, wall_clock: bool) -> DataFrame:
    clock = None if wall_clock else F.col("arrived_at")
    return windowed_severity_counts(
        with_processing_time(parse_events(messages, ["estado"]), clock)
    )


def order_by_window(counts: DataFrame) -> DataFrame:
    """Sort a micro-batch of window counts by window start, then severity."""
    return counts.orderBy("window_start", F.asc_nulls_last("estado"))


@dataclass
class DepartmentMonitor(StreamJob):
    """Ranks departments by running count, storing and displaying the ranking after every batch."""

    display_rows: int = DISPLAY_ROWS

    needs_arrival_order = False

    @property
    def counts(self) -> VersionedTable:
        """The full ranking after each batch."""
        return self.table("department_counts", f"{DEPARTMENT} string, count bigint")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = running_department_counts(parse_events(stream, [DEPARTMENT]))
        return {"departments": emit_complete(counts, self._emit)}

    def _emit(self, counts: DataFrame, batch_id: int) -> None:
        with cached(counts):
            ranking = order_by_count(counts, DEPARTMENT)
            self.counts.replace(ranking, batch_id)
            if self.display_rows:
                show(
                    f"Reports per department, batch {batch_id}",
                    ranking,
                    self.display_rows,
                )

    def result(self) -> DataFrame:
        ranked = with_position(
            self.counts.read(),
            "row_no",
            keys=[],
            order=count_desc_order(DEPARTMENT),
            block=-F.col("count"),
        )
        return ranked.withColumn("row_no", F.col("row_no").cast("int"))


@dataclass
class SeverityMonitor(StreamJob):
    """Counts events by severity in five-minute windows with a one-minute slide.

    Each batch upserts and displays the totals of the windows it updated. Windows use message
    arrival time, which makes replays reproducible, or the batch timestamp if ``wall_clock`` is set.
    """

    display_rows: int = DISPLAY_ROWS
    wall_clock: bool = False

    @property
    def counts(self) -> VersionedTable:
        """The latest count for each window and severity."""
        return self.table("severity_windows", WINDOW_SCHEMA, "window_start", "estado")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "severities": emit_updates(
                _severity_windows(stream, self.wall_clock), self._emit
            )
        }

    def _emit(self, updated_counts: DataFrame, batch_id: int) -> None:
        with cached(updated_counts):
            sorted_counts = order_by_window(updated_counts)
            self.counts.merge(sorted_counts, batch_id)
            if self.display_rows:
                show(
                    f"Reports per severity, batch {batch_id}",
                    sorted_counts,
                    self.display_rows,
                )

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class CombinedMonitor(StreamJob):
    """Runs the department and severity monitors concurrently, each with its own checkpoint."""

    display_rows: int = DISPLAY_ROWS
    wall_clock: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        common_args = self.spark, self.output_dir, self.display_rows
        self.departments = DepartmentMonitor(*common_args)
        self.severities = SeverityMonitor(*common_args, self.wall_clock)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {**self.departments.writers(stream), **self.severities.writers(stream)}

    def result(self) -> DataFrame:
        severities = self.severities.counts.read().select(
            F.lit("severity").alias("monitor"),
            "window_start",
            F.col("estado").alias("label"),
            "count",
        )
        departments = self.departments.counts.read().select(
            F.lit("department").alias("monitor"),
            F.col(DEPARTMENT).alias("label"),
            "count",
        )
        return severities.unionByName(departments, allowMissingColumns=True)


@dataclass
class ConsoleMonitor(StreamJob):
    """Prints the department ranking, plus updated windows if ``windowed``, without storing results."""

    display_rows: int = DISPLAY_ROWS
    windowed: bool = False
    wall_clock: bool = False

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = running_department_counts(parse_events(stream, [DEPARTMENT]))
        ranking = order_by_count(counts, DEPARTMENT)
        writers = {"departments": write_console(ranking, "complete", self.display_rows)}
        if self.windowed:
            windows = _severity_windows(stream, self.wall_clock)
            writers["severities"] = write_console(windows, "update", self.display_rows)
        return writers

    def result(self) -> DataFrame:
        """Return an empty DataFrame with no columns, since this job stores no results."""
        return self.spark.range(0).drop("id")


def _exclusion_reason() -> Column:
    lag_micros = micros_between(F.col("reported_at"), F.col("arrived_at"))
    return first_matching_condition_name(
        {
            "no_report_time": lag_micros.isNull(),
            "dated_after_arrival": lag_micros < 0,
            "late": lag_micros > WATERMARK_DELAY_MINUTES * 60_000_000,
        }
    )


@dataclass
class ReportTimeWindows(StreamJob):
    """Counts events by severity in sliding windows, using the report timestamp as event time.

    An event is counted if it arrives within ten minutes after its report time; all others are
    quarantined with a reason. Filtering happens before the watermark is applied, so a future-dated
    report cannot close windows early and the counts do not depend on micro-batch boundaries.
    """

    @property
    def counts(self) -> VersionedTable:
        """The latest count for each window and severity."""
        return self.table(
            "report_time_windows", WINDOW_SCHEMA, "window_start", "estado"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = (
            parse_events(stream, ["fecha_reporte_web", "estado"], keep_payload=True)
            .withColumn(
                "reported_at",
                evaluate_once(parse_timestamp(F.col("fecha_reporte_web"))),
            )
            .withColumn("reason", _exclusion_reason())
        )
        counts = windowed_severity_counts(
            events.filter(F.col("reason").isNull()), "reported_at"
        )
        excluded = events.filter(F.col("reason").isNotNull()).select(
            *stream.columns, "reason"
        )
        return {
            "windows": emit_updates(counts, self.counts.merge),
            "uncounted": append_to_table(excluded, self.path("uncounted")),
        }

    def uncounted(self) -> DataFrame:
        """Return the messages excluded from the counts, each with its ``reason``."""
        return read_table_or_empty(
            self.spark, self.path("uncounted"), f"{MESSAGE_SCHEMA}, reason string"
        )

    def result(self) -> DataFrame:
        return self.counts.read()
