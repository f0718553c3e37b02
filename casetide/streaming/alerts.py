"""Streaming alerts for severity escalations, deaths with no prior warning, and report surges."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions.cases import SEVERITIES, standardize_label
from casetide.functions.columns import all_not_null
from casetide.functions.dates import instant_to_ntz
from casetide.operators.events import parse_events
from casetide.schemas import (
    PARTITION_OFFSET_SCHEMA,
    ARRIVAL_ORDER,
    CASE_ID,
    PARTITION_OFFSET_COLUMNS,
)
from casetide.sources.tables import append_batch, read_table_or_empty
from casetide.sources.versioned import VersionedTable
from casetide.streaming.runtime import (
    BATCH_TIMESTAMP,
    EVENT_TIME,
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    append_to_table,
    emit_updates,
    is_from_current_batch,
    with_batch_timestamp,
    with_event_watermark,
)
from casetide.workspace import cached, materialize

_PAIR_COLUMNS = {
    f"{role}_{suffix}": data_type
    for role in ("death", "warning")
    for suffix, data_type in [
        ("partition", "bigint"),
        ("offset", "bigint"),
        ("arrival", "timestamp_ntz"),
    ]
}


class SeverityEscalations(StreamJob):
    """Appends an alert whenever a case is reported above its previous maximum severity.

    Only the first report at each severity can be an escalation, so the state holds at most four
    reports per case. One triggers an alert if earlier reports exist and all have a lower severity.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        severities = F.lit(list(SEVERITIES))
        graded_events = (
            with_batch_timestamp(
                parse_events(stream, [CASE_ID, "departamento_nom", "estado"])
            )
            .withColumn(
                "grade",
                F.array_position(severities, standardize_label("estado")).cast("int"),
            )
            .filter(all_not_null(CASE_ID) & (F.col("grade") > 0))
        )
        report = F.struct(*ARRIVAL_ORDER, BATCH_TIMESTAMP, "departamento_nom", "grade")
        grades = range(1, len(SEVERITIES) + 1)
        first_per_grade = F.array(
            *(F.min(F.when(F.col("grade") == n, report)) for n in grades)
        )
        earlier_reports = F.filter("firsts", lambda other: other < F.col("report"))
        alerts = (
            graded_events.groupBy(CASE_ID)
            .agg(first_per_grade.alias("firsts"))
            .withColumn("report", F.explode("firsts"))
            .filter(is_from_current_batch("report"))
            .withColumn("worst_before", F.array_max(earlier_reports["grade"]))
            .filter(F.col("worst_before") < F.col("report.grade"))
            .select(
                *(f"report.{name}" for name in (*ARRIVAL_ORDER, "departamento_nom")),
                CASE_ID,
                F.element_at(severities, F.col("worst_before")).alias("previous_worst"),
                F.element_at(severities, F.col("report.grade")).alias("new_severity"),
            )
        )
        sink = partial(append_batch, path=self.path("escalations"))
        return {"escalations": emit_updates(alerts, sink)}

    def result(self) -> DataFrame:
        schema = (
            f"{PARTITION_OFFSET_SCHEMA}, {CASE_ID} string, departamento_nom string, "
            "arrived_at timestamp_ntz, previous_worst string, new_severity string"
        )
        return read_table_or_empty(self.spark, self.path("escalations"), schema)


@dataclass
class SevereToDeathMatcher(StreamJob):
    """Joins each death report to its case's severe reports (warnings) in the preceding ``hours``.

    A stream-stream outer join would delay unmatched deaths until the watermark passes, and would
    never emit the final ones. Instead, every death is written immediately alongside the inner join
    matches. To reduce skew, the join key includes the death's arrival time bucket, which is
    ``period_hours`` long, and a salt from each side, giving ``salts`` by ``salts`` combinations.
    Each side is replicated across the other's salts, so a pair matches exactly once and no salted
    key receives all rows of either side.
    """

    hours: int = 48
    salts: int = 3
    period_hours: int = 48

    # State format 3 keeps both sides of the join in one state store per partition instead of four.
    settings = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = parse_events(stream, [CASE_ID, "estado"])

        def build_join_side(role: str, severity: str) -> DataFrame:
            reports = events.filter(standardize_label("estado") == severity)
            return with_event_watermark(reports, "arrived_at").select(
                F.col(CASE_ID).alias(f"{role}_id"),
                F.col("topic_partition").alias(f"{role}_partition"),
                F.col("topic_offset").alias(f"{role}_offset"),
                F.col("arrived_at").alias(f"{role}_arrival"),
                F.col(EVENT_TIME).alias(f"{role}_time"),
                F.pmod(F.hash(*PARTITION_OFFSET_COLUMNS), self.salts).alias(
                    f"{role}_line"
                ),
            )

        deaths = build_join_side("death", "Fallecido")
        warnings = build_join_side("warning", "Grave")
        exploded_salts = F.explode(F.lit(list(range(self.salts))))
        warned_at = F.col("warning_time")
        expires_at = warned_at + F.make_dt_interval(hours=F.lit(self.hours))

        def to_time_bucket(timestamp: Column) -> Column:
            return F.floor(F.unix_seconds(timestamp) / (self.period_hours * 3600))

        warning_buckets = F.explode(
            F.sequence(to_time_bucket(warned_at), to_time_bucket(expires_at))
        )
        bucketed_deaths = deaths.withColumn(
            "death_period", to_time_bucket(F.col("death_time"))
        )
        matches = bucketed_deaths.withColumn("column", exploded_salts).join(
            warnings.withColumn("warning_period", warning_buckets).withColumn(
                "row", exploded_salts
            ),
            (F.col("death_id") == F.col("warning_id"))
            & (F.col("death_period") == F.col("warning_period"))
            & (F.col("death_line") == F.col("row"))
            & (F.col("column") == F.col("warning_line"))
            & (F.col("death_time") >= warned_at)
            & (
                F.col("death_time")
                <= warned_at + F.make_interval(hours=F.lit(self.hours))
            ),
        )
        output_df = matches.unionByName(deaths, allowMissingColumns=True).select(
            F.col("death_id").alias(CASE_ID), *_PAIR_COLUMNS
        )
        return {"deaths": append_to_table(output_df, self.path("deaths"))}

    def result(self) -> DataFrame:
        pair_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PAIR_COLUMNS.items()
        )
        stored_df = read_table_or_empty(
            self.spark, self.path("deaths"), f"{CASE_ID} string, {pair_schema}"
        )
        is_match = all_not_null("warning_offset")
        join_keys = ["death_partition", "death_offset"]
        matches = stored_df.filter(is_match)
        unmatched_deaths = stored_df.filter(~is_match).join(
            matches.select(join_keys).distinct(), join_keys, "anti"
        )
        return matches.unionByName(unmatched_deaths)


@dataclass
class SurgeDetector(StreamJob):
    """Flags departments whose share of a day's reports is far above their share of ``history``.

    A surge requires a daily count of at least ``fewest_messages`` and more than ``ratio`` times
    the expected count.
    """

    history: DataFrame
    ratio: float = 2.0
    fewest_messages: int = 10

    key = ("arrival_day", "departamento_nom")

    @property
    def days(self) -> VersionedTable:
        """Table of daily message counts per department, compared with the historical baseline."""
        schema = (
            "arrival_day date, departamento_nom string, messages bigint, history_share double, "
            "expected double, ratio double, surge boolean"
        )
        return self.table("surges", schema, *self.key)

    def _history_shares(self) -> DataFrame:
        counts = materialize(self.history.groupBy("departamento").count())
        total = counts.agg(F.sum("count")).first()[0]
        return counts.select(
            F.col("departamento").alias("departamento_nom"),
            (F.col("count") / F.lit(total)).alias("history_share"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = parse_events(stream, ["departamento_nom"]).filter(
            all_not_null("departamento_nom")
        )
        counts = (
            with_event_watermark(events, "arrived_at")
            .groupBy(F.window(EVENT_TIME, "1 day"), "departamento_nom")
            .agg(F.count("*").alias("messages"))
            .withColumn(
                "arrival_day", instant_to_ntz(F.col("window.start")).cast("date")
            )
            .select(*self.key, "messages")
        )
        return {
            "surges": emit_updates(
                counts, partial(self._compare, self._history_shares())
            )
        }

    def _compare(
        self, history_shares: DataFrame, updated_counts: DataFrame, batch_id: int
    ) -> None:
        """Rescore all departments for the updated days, since the daily totals have changed."""
        day_total = F.sum("messages").over(Window.partitionBy("arrival_day"))
        is_surge = (F.col("messages") >= self.fewest_messages) & (
            F.round("ratio", 9) > self.ratio
        )
        with cached(updated_counts):
            daily_scores = (
                self.days.read(batch_id - 1)
                .join(updated_counts, "arrival_day", "semi")
                .select(updated_counts.columns)
                .union(updated_counts)
                .groupBy(*self.key)
                .agg(F.max("messages").alias("messages"))
                .join(history_shares, "departamento_nom", "left")
                .fillna(0.0, ["history_share"])
                .withColumn("expected", F.col("history_share") * day_total)
                .withColumn("ratio", F.try_divide("messages", "expected"))
                .withColumn("surge", is_surge.eqNullSafe(True))
            )
            self.days.merge(daily_scores, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()
