"""Streaming jobs with per-case state: latest status, active case counts and all-time totals.

Events are reduced per case with partial aggregation before the shuffle, so a hot case id sends only
one row per input partition to its task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions.cases import standardize_label
from casetide.functions.columns import all_not_null, evaluate_once
from casetide.functions.dates import parse_timestamp
from casetide.operators.events import parse_events
from casetide.operators.revisions import STATUS_LABELS, latest_cases
from casetide.schemas import (
    PARTITION_OFFSET_SCHEMA,
    ARRIVAL_ORDER,
    CASE_ID,
    PLACE_FIELDS,
)
from casetide.sources import folders
from casetide.sources.versioned import VersionedTable
from casetide.streaming.runtime import (
    BATCH_TIMESTAMP,
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    emit_updates,
    is_from_current_batch,
    with_batch_timestamp,
)
from casetide.workspace import cached

ID_BUCKETS = 65_536
MAX_BUCKET_RANGES = 512

# Forces a _SUCCESS marker after a write, even if the cluster has disabled them.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class CaseStateTable(StreamJob):
    """Keeps the latest report for each case. A late-arriving older report only updates counts."""

    needs_arrival_order = False
    settings = ROCKSDB_STATE_SETTINGS

    @property
    def cases(self) -> VersionedTable:
        """Table with the latest state of each case."""
        string_fields = ", ".join(
            f"{name} string" for name in (*PLACE_FIELDS, *STATUS_LABELS)
        )
        schema = (
            f"{CASE_ID} string, reported_at timestamp_ntz, {string_fields}, "
            "first_arrival timestamp_ntz, reports bigint"
        )
        return self.table("case_states", schema, CASE_ID)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        state = F.struct("reported_at", *PLACE_FIELDS, *STATUS_LABELS)
        states = (
            parse_events(
                stream, [CASE_ID, "fecha_reporte_web", *PLACE_FIELDS, *STATUS_LABELS]
            )
            .withColumn(
                "reported_at",
                evaluate_once(parse_timestamp(F.col("fecha_reporte_web"))),
            )
            .filter(all_not_null(CASE_ID, "reported_at"))
            .withColumns({name: standardize_label(name) for name in STATUS_LABELS})
            .groupBy(CASE_ID)
            .agg(
                F.max_by(state, F.struct("reported_at", *ARRIVAL_ORDER)).alias(
                    "newest"
                ),
                F.min("arrived_at").alias("first_arrival"),
                F.count("*").alias("reports"),
            )
            .select(CASE_ID, "newest.*", "first_arrival", "reports")
        )
        return {"case_states": emit_updates(states, self.cases.merge)}

    def result(self) -> DataFrame:
        return self.cases.read()


def _latest_per_case(states: DataFrame) -> DataFrame:
    state = F.struct(*states.drop(CASE_ID).columns)
    latest_state = F.max_by(state, F.struct(*ARRIVAL_ORDER)).alias("last")
    return states.groupBy(CASE_ID).agg(latest_state).select(CASE_ID, "last.*")


def bucket_range_filter(buckets: Sequence[int]) -> Column:
    """Build a filter that covers ``buckets`` with range predicates, for Parquet page skipping.

    If more than `MAX_BUCKET_RANGES` ranges are needed, the closest ones are merged, so the filter
    also matches the buckets between them.
    """
    sorted_buckets = sorted(buckets)
    gaps = sorted(pairwise(sorted_buckets), key=lambda gap: gap[0] - gap[1])[
        : MAX_BUCKET_RANGES - 1
    ]
    bounds = sorted(
        [
            sorted_buckets[0],
            *chain(*(g for g in gaps if g[1] > g[0] + 1)),
            sorted_buckets[-1],
        ]
    )
    predicates = [
        F.col("bucket").between(low, high)
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


class ActiveCaseLoad(StreamJob):
    """Counts active cases per department and severity, retracting cases whose state changes.

    A streaming aggregation does not expose a row's previous value, so each case's state is stored
    in a table sorted by a hash bucket of its id. Each batch reads only the buckets of its own
    cases, subtracts their previous states from the counts and adds the new ones.
    """

    needs_arrival_order = False
    group = ("departamento_nom", "estado")

    @property
    def cases(self) -> VersionedTable:
        """Table with the latest state of each case, by arrival order."""
        schema = (
            f"{CASE_ID} string, arrived_at timestamp_ntz, {PARTITION_OFFSET_SCHEMA}, "
            "departamento_nom string, estado string, is_active boolean, bucket int"
        )
        return self.table("last_states", schema, CASE_ID, "bucket", sorted_by="bucket")

    @property
    def loads(self) -> VersionedTable:
        """Table of active case counts, versioned by batch."""
        schema = "departamento_nom string, estado string, active_cases bigint"
        return self.table("active_cases", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        states = (
            parse_events(stream, [CASE_ID, *self.group, "recuperado"])
            .filter(all_not_null(CASE_ID))
            .withColumn("estado", standardize_label("estado"))
            .withColumn("is_active", standardize_label("recuperado") == "Activo")
            .withColumn("bucket", F.pmod(F.xxhash64(CASE_ID), ID_BUCKETS).cast("int"))
            .drop("recuperado")
        )
        return {"active_cases": states.writeStream.foreachBatch(self._apply)}

    def _apply(self, states: DataFrame, batch_id: int) -> None:
        def to_count_deltas(cases: DataFrame, sign: int) -> DataFrame:
            return cases.filter("is_active").select(*self.group, F.lit(sign))

        with cached(_latest_per_case(states)) as updates:
            # This also materializes the cache, whose size stats let Spark avoid shuffling the table.
            buckets = updates.agg(F.collect_set("bucket")).first()[0]
            if not buckets:
                return
            candidate_states = self.cases.read(
                batch_id - 1, where=bucket_range_filter(buckets)
            )
            with cached(candidate_states.join(updates, CASE_ID, "semi")) as prev_states:
                new_states = _latest_per_case(updates.unionByName(prev_states))
                self.cases.merge(new_states, batch_id)
                active_counts = (
                    self.loads.read(batch_id - 1)
                    .union(to_count_deltas(prev_states, -1))
                    .union(to_count_deltas(new_states, 1))
                    .groupBy(*self.group)
                    .agg(F.sum("active_cases").alias("active_cases"))
                )
                self.loads.replace(
                    active_counts.filter(F.col("active_cases") > 0), batch_id
                )

    def result(self) -> DataFrame:
        return self.loads.read()


@dataclass
class TotalsWithHistory(StreamJob):
    """Counts all-time cases per department: the cleaned ``history`` plus new ids from the stream.

    Historical ids seed the state store in the first batch, as events that sort before all others.
    Later batches only look up their own ids, and the history is never read again.
    """

    history: DataFrame

    settings = ROCKSDB_STATE_SETTINGS

    @property
    def totals(self) -> VersionedTable:
        """Table of case totals per department, versioned by batch."""
        schema = "departamento string, listed_cases bigint, new_cases bigint, total_cases bigint"
        return self.table("case_totals", schema)

    def _listed_ids(self) -> str:
        """Return the path of the historical ids and departments, writing them on first use."""
        path = self.path("listed_ids")
        if not folders.exists(self.spark, f"{path}/_SUCCESS"):
            history_ids = latest_cases(self.history, ["departamento"]).drop("entries")
            history_ids.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                path, mode="overwrite"
            )
        return path

    def initial_state_bytes(self) -> int:
        return folders.size_in_bytes(self.spark, self._listed_ids())

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        history_reader = self.spark.readStream.schema(
            f"{CASE_ID} string, departamento string"
        )
        events = (
            parse_events(stream, [CASE_ID, "departamento_nom"])
            .withColumnRenamed("departamento_nom", "departamento")
            .filter(all_not_null(CASE_ID, "departamento"))
            .unionByName(
                history_reader.parquet(self._listed_ids()), allowMissingColumns=True
            )
        )
        new_ids = (
            with_batch_timestamp(events)
            .groupBy(CASE_ID)
            .agg(
                F.min(F.struct(*ARRIVAL_ORDER, BATCH_TIMESTAMP, "departamento")).alias(
                    "first"
                )
            )
            .filter(is_from_current_batch("first"))
            .select(
                "first.departamento",
                F.col("first.arrived_at").isNull().alias("is_listed"),
            )
        )
        return {"case_totals": emit_updates(new_ids, self._add)}

    def _add(self, new_ids: DataFrame, batch_id: int) -> None:
        is_listed = F.col("is_listed").cast("int")
        deltas = new_ids.select("departamento", is_listed, 1 - is_listed, F.lit(1))
        prev_totals = self.totals.read(batch_id - 1)
        sum_exprs = [F.sum(name).alias(name) for name in prev_totals.columns[1:]]
        self.totals.replace(
            prev_totals.union(deltas).groupBy("departamento").agg(*sum_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()
