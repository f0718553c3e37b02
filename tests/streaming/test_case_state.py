"""Tests for jobs that track per-case state when a case's reports span multiple batches."""

from pyspark.sql import functions as F

from casetide.sources.versioned import VersionedTable
from casetide.streaming.case_state import (
    ID_BUCKETS,
    ActiveCaseLoad,
    CaseStateTable,
    bucket_range_filter,
)
from casetide.streaming.routing import EventCleaner
from tests.builders import format_report_date, messages, minute, payload
from tests.streaming.harness import run_batch
from tests.support import assert_rows, values


def test_late_older_report_does_not_overwrite_a_newer_one(spark, tmp_path):
    newer = payload(fecha_reporte_web=format_report_date(minute(0)), estado="grave")
    older = payload(fecha_reporte_web=format_report_date(minute(-60)), estado="leve")
    table = CaseStateTable(spark, str(tmp_path))
    for message in messages([(minute(1), newer), (minute(2), older)]):
        run_batch(table, [message])
    state_df = table.result().select(
        "reported_at", "estado", "first_arrival", "reports"
    )
    assert state_df.collect() == [(minute(0), "Grave", minute(1), 2)]


def test_active_case_is_removed_from_group_when_moved_or_closed(spark, tmp_path):
    reports = [
        payload(),
        payload(departamento_nom=None),
        payload(),
        payload(recuperado="N/A"),
    ]
    first, moved, delayed, closed = messages(
        (minute(n), body) for n, body in enumerate(reports)
    )
    job = ActiveCaseLoad(spark, str(tmp_path))
    for message, expected in [
        (first, [("NORTE", "Leve", 1)]),
        (moved, [(None, "Leve", 1)]),
        (closed, []),
        (delayed, []),
    ]:
        run_batch(job, [message])
        assert job.result().collect() == expected


def test_small_batch_scans_small_fraction_of_large_state_table(
    spark, tmp_path, monkeypatch
):
    input_messages = messages(
        (minute(n), payload(id_de_caso=str(n), estado="Grave")) for n in range(11)
    )
    job = ActiveCaseLoad(spark, str(tmp_path))
    original_read = VersionedTable.read
    state_reads = []
    run_batch(job, input_messages[:1])
    case_id = F.explode(F.sequence(F.lit(0), F.lit(499_999)).cast("array<string>"))
    large_state_df = (
        job.cases.read()
        .withColumn("id_de_caso", case_id)
        .withColumn("is_active", F.lit(False))
    )
    bucket = F.pmod(F.xxhash64("id_de_caso"), ID_BUCKETS).cast("int")
    job.cases.replace(large_state_df.withColumn("bucket", bucket), version=0)

    def spy_on_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        state_reads.extend([df] * (table == job.cases))
        return df

    monkeypatch.setattr(VersionedTable, "read", spy_on_read)
    run_batch(job, input_messages[1:])
    [lookup_df] = state_reads
    assert {str(n) for n in range(1, 11)} <= {
        row.id_de_caso for row in lookup_df.collect()
    }
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.05 * 500_000
    assert job.result().collect() == [("NORTE", "Grave", 11)]


def test_bucket_range_filter_matches_all_requested_buckets(spark):
    buckets = {n * n % ID_BUCKETS for n in range(3000)}
    candidates_df = spark.range(ID_BUCKETS).toDF("bucket")
    assert buckets <= set(
        values(candidates_df.filter(bucket_range_filter(list(buckets))), "bucket")
    )
    assert values(candidates_df.filter(bucket_range_filter([9, 3, 4])), "bucket") == [
        3,
        4,
        9,
    ]


def test_quarantine_preserves_raw_payload(spark, tmp_path):
    # The first payload is corrupted on purpose.
    invalid_records = [(b"\xff{", "empty"), (payload(edad=None), "no_age")]
    cleaner = EventCleaner(spark, str(tmp_path))
    run_batch(
        cleaner,
        messages((minute(0), body) for body in [payload(), *dict(invalid_records)]),
    )
    assert_rows(cleaner.quarantine().select("payload", "verdict"), invalid_records)
