"""Streaming jobs that route reports to tables, quarantine or another topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions.cases import is_severe
from casetide.functions.columns import all_not_null, first_matching_condition_name
from casetide.operators.cleaning import clean_cases, standardize
from casetide.operators.events import (
    encode_events,
    is_empty_event,
    parse_events,
    with_processing_time,
    with_standard_dates,
)
from casetide.operators.reports import with_report_month
from casetide.rules import DEFAULT_RULES, CleaningRules
from casetide.schemas import (
    PARTITION_OFFSET_SCHEMA,
    ARRIVAL_ORDER,
    CLEAN_COLUMNS,
    CLEAN_EVENT_COLUMNS,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    PARTITION_OFFSET_COLUMNS,
    MESSAGE_SCHEMA,
    clean_schema,
)
from casetide.sources.tables import append_batch, read_table_or_empty
from casetide.sources.topics import FolderTopic, Topic
from casetide.streaming.runtime import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    append_to_table,
    emit_updates,
)
from casetide.workspace import cached


class EventLog(StreamJob):
    """Appends every message to a table as a typed event, using arrival time as processing time."""

    needs_arrival_order = False

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = with_processing_time(parse_events(stream), F.col("arrived_at")).drop(
            "arrived_at"
        )
        return {"events": append_to_table(events, self.path("events"))}

    def result(self) -> DataFrame:
        schema = f"{PARTITION_OFFSET_SCHEMA}, {EVENT_SCHEMA}, processing_timestamp timestamp_ntz"
        return read_table_or_empty(self.spark, self.path("events"), schema)


class EventCleaner(StreamJob):
    """Applies the case list's cleaning rules to events and quarantines invalid messages."""

    needs_arrival_order = False

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = parse_events(stream, keep_payload=True).withColumn(
            "is_empty", is_empty_event()
        )
        rejection_rules = {
            "empty": F.col("is_empty"),
            "bad_report_date": ~all_not_null("fecha_reporte"),
            "no_place": ~all_not_null("departamento", "municipio"),
            "no_age": ~all_not_null("edad_anios"),
        }
        validated = (
            standardize(events)
            .withColumn(
                "verdict",
                first_matching_condition_name(rejection_rules, otherwise="clean"),
            )
            .withColumn(
                "payload", F.when(F.col("verdict") != "clean", F.col("payload"))
            )
        )
        return {"cleaning": validated.writeStream.foreachBatch(self._store)}

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_clean = F.col("verdict") == "clean"
        with cached(batch_df):
            clean = batch_df.filter(is_clean).select(
                *PARTITION_OFFSET_COLUMNS, *CLEAN_EVENT_COLUMNS
            )
            append_batch(clean, batch_id, self.path("clean_events"))
            rejected = batch_df.filter(~is_clean).select(
                *ARRIVAL_ORDER, "payload", "verdict"
            )
            append_batch(rejected, batch_id, self.path("quarantine"))

    def quarantine(self) -> DataFrame:
        """Return the raw quarantined messages, with the rejection reason in ``verdict``."""
        return read_table_or_empty(
            self.spark, self.path("quarantine"), f"{MESSAGE_SCHEMA}, verdict string"
        )

    def result(self) -> DataFrame:
        schema = f"{PARTITION_OFFSET_SCHEMA}, {clean_schema(CLEAN_EVENT_COLUMNS)}"
        clean = read_table_or_empty(
            self.spark, self.path("clean_events"), schema
        ).select(
            *PARTITION_OFFSET_COLUMNS,
            F.lit("clean").alias("verdict"),
            *CLEAN_EVENT_COLUMNS,
        )
        rejected = self.quarantine().select(*PARTITION_OFFSET_COLUMNS, "verdict")
        return clean.unionByName(rejected, allowMissingColumns=True)


class ReportDeduplicator(StreamJob):
    """Deduplicates reports by case ID and report time, appending only the first arrival.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates
    to one task. Instead, a stateful aggregation tracks the partition and offset of each report's
    first message, and only that message is kept. Events with a null ID or time are always kept.
    """

    settings = ROCKSDB_STATE_SETTINGS
    report_key = ("id_de_caso", "fecha_reporte_web")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        first_offsets = (
            parse_events(stream, self.report_key)
            .filter(all_not_null(*self.report_key))
            .groupBy(*self.report_key)
            .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
            .select("first.*", F.lit(True).alias("is_permit"))
        )
        events_and_offsets = parse_events(stream).unionByName(
            first_offsets, allowMissingColumns=True
        )
        return {"resends": emit_updates(events_and_offsets, self._pass_on)}

    def _pass_on(self, events_and_offsets: DataFrame, batch_id: int) -> None:
        is_first_arrival = (
            F.count("is_permit").over(Window.partitionBy(*PARTITION_OFFSET_COLUMNS)) > 0
        )
        deduplicated = (
            events_and_offsets.withColumn(
                "passes", is_first_arrival | ~all_not_null(*self.report_key)
            )
            .filter(F.col("passes") & F.col("is_permit").isNull())
            .drop("passes", "is_permit")
        )
        append_batch(deduplicated, batch_id, self.path("first_reports"))

    def result(self) -> DataFrame:
        schema = f"{PARTITION_OFFSET_SCHEMA}, arrived_at timestamp_ntz, {EVENT_SCHEMA}"
        return read_table_or_empty(self.spark, self.path("first_reports"), schema)


@dataclass
class SevereCaseForwarder(StreamJob):
    """Publishes severe and fatal events to ``target``, with dates in the standard format.

    The target defaults to a folder topic under the job's output directory.
    """

    target: Topic | None = None

    needs_arrival_order = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self.target = self.target or FolderTopic(self.path("severe_cases"))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        severe_events = with_standard_dates(parse_events(stream).filter(is_severe()))
        return {"forwarding": self.target.stream_writer(encode_events(severe_events))}

    def result(self) -> DataFrame:
        return parse_events(self.target.read(self.spark)).select(*EVENT_FIELDS)


@dataclass
class CaseFileIngest(StreamJob):
    """Cleans a stream of raw cases from CSV files and appends them to a table partitioned by month."""

    rules: CleaningRules = DEFAULT_RULES

    needs_arrival_order = False

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Rebalance to write each small month as one file and split skewed months across tasks.
        cases = with_report_month(clean_cases(stream, self.rules)).hint(
            "rebalance", "anio", "mes"
        )
        return {
            "ingest": append_to_table(cases, self.path("cases")).partitionBy(
                "anio", "mes"
            )
        }

    def result(self) -> DataFrame:
        schema = f"{clean_schema(CLEAN_COLUMNS)}, anio int, mes int"
        return read_table_or_empty(self.spark, self.path("cases"), schema)
