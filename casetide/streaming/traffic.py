"""Streaming jobs that profile topic traffic: sessions, heavy hitters and distinct counts."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions.cases import is_severe
from casetide.functions.columns import all_not_null
from casetide.functions.dates import instant_to_ntz
from casetide.operators.events import parse_events
from casetide.operators.sketches import distinct_estimate, distinct_sketch
from casetide.schemas import CASE_ID, PLACE_FIELDS, source_schema
from casetide.sources import folders
from casetide.sources.tables import read_table_or_empty
from casetide.sources.versioned import VersionedTable
from casetide.streaming.runtime import (
    EVENT_TIME,
    StreamJob,
    append_to_table,
    emit_complete,
    emit_updates,
    with_event_watermark,
)


@dataclass
class ReportingSessions(StreamJob):
    """Sessionizes each department's messages, splitting on inactivity longer than ``gap``.

    Closed sessions are appended to a table and evicted from state. `result` also includes open
    sessions by reading the state store directly.
    """

    gap: str = "10 minutes"

    # Merge sessions within each input partition before the shuffle, so that a skewed department's
    # messages do not all go to one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = parse_events(stream, ["departamento_nom", "estado"])
        sessions = (
            with_event_watermark(
                events.filter(all_not_null("departamento_nom")), "arrived_at"
            )
            .groupBy("departamento_nom", F.session_window(EVENT_TIME, self.gap))
            .agg(
                F.min("arrived_at").alias("first_arrival"),
                F.max("arrived_at").alias("last_arrival"),
                F.count("*").alias("messages"),
                F.sum(is_severe().cast("int")).alias("severe_messages"),
            )
            .drop("session_window")
        )
        return {"sessions": append_to_table(sessions, self.path("closed_sessions"))}

    def result(self) -> DataFrame:
        schema = (
            "departamento_nom string, first_arrival timestamp_ntz, last_arrival timestamp_ntz, "
            "messages bigint, severe_messages bigint"
        )
        closed_sessions = read_table_or_empty(
            self.spark, self.path("closed_sessions"), schema
        )
        checkpoint_dir = f"{self.checkpoint}/sessions"
        if not folders.glob_paths(self.spark, f"{checkpoint_dir}/commits/[0-9]*"):
            return closed_sessions
        state = self.spark.read.format("statestore").load(checkpoint_dir)
        # State columns are named after their aggregate function, so the query uses each only once.
        open_sessions = state.select("value.*").drop("session_window")
        # Deduplicate: a session that closes during this read can appear in both with the same values.
        return closed_sessions.union(open_sessions).distinct()


@dataclass
class FrequentPlaces(StreamJob):
    """Tracks places that account for at least ``share`` of events, using fixed-size state.

    The state is a single frequent-items sketch with a count error below ``error`` times the total
    event count. There are no false negatives, and no place below ``share - 2 * error`` is reported.
    """

    share: float = 0.01
    error: float = 0.001

    needs_arrival_order = False

    @property
    def places(self) -> VersionedTable:
        """The frequent places after each batch."""
        return self.table(
            "frequent_places", f"{source_schema(PLACE_FIELDS)}, messages bigint"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        min_share = self.share - self.error
        # A sketch with n counters has a maximum error of 3.5 / n times the total event count.
        num_counters = math.ceil(3.5 / self.error)
        max_places = math.ceil(1 / (min_share - self.error))
        place_key = F.to_json(F.struct(*PLACE_FIELDS))
        top_k = F.call_function(
            "approx_top_k", place_key, F.lit(max_places), F.lit(num_counters)
        )
        frequent_places = (
            parse_events(stream, PLACE_FIELDS)
            .filter(all_not_null(*PLACE_FIELDS))
            .agg(top_k.alias("top"), F.count("*").alias("events"))
            .select(F.inline("top"), "events")
            .filter(F.col("count") >= F.col("events") * min_share)
            .withColumn("place", F.from_json("item", source_schema(PLACE_FIELDS)))
            .select("place.*", F.col("count").alias("messages"))
        )
        return {"frequent_places": emit_complete(frequent_places, self.places.replace)}

    def result(self) -> DataFrame:
        return self.places.read()


@dataclass
class RollingDistinctCases(StreamJob):
    """Estimates distinct case and place counts in windows of ``hours`` with a one-hour slide.

    Each event updates only the sketches for its own hour. Windows are computed by merging the
    stored hourly sketches, so the streaming cost is independent of the window length.
    """

    hours: int = 24

    @property
    def hourly(self) -> VersionedTable:
        """The message count, case ID sketch and place sketch for each hour."""
        schema = "hour_start timestamp_ntz, messages bigint, ids binary, places binary"
        return self.table("hourly_sketches", schema, "hour_start")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sketches = (
            with_event_watermark(
                parse_events(stream, [CASE_ID, *PLACE_FIELDS]), "arrived_at"
            )
            .groupBy(F.window(EVENT_TIME, "1 hour"))
            .agg(
                F.count("*").alias("messages"),
                distinct_sketch(CASE_ID).alias("ids"),
                distinct_sketch(*PLACE_FIELDS).alias("places"),
            )
            .withColumn("hour_start", instant_to_ntz(F.col("window.start")))
            .drop("window")
        )
        return {"hourly_sketches": emit_updates(sketches, self.hourly.merge)}

    def result(self) -> DataFrame:
        window_start = F.timestamp_add("HOUR", -F.col("hours_in"), F.col("hour_start"))
        return (
            self.hourly.read()
            .withColumn(
                "hours_in", F.explode(F.sequence(F.lit(0), F.lit(self.hours - 1)))
            )
            .groupBy(window_start.alias("window_start"))
            .agg(
                F.sum("messages").alias("messages"),
                distinct_estimate("ids").alias("distinct_ids"),
                distinct_estimate("places").alias("distinct_places"),
            )
        )
