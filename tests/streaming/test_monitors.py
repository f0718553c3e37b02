"""Tests for monitor results, console output and state eviction across batches."""

from datetime import UTC, datetime, timedelta

from casetide.streaming.monitors import (
    DepartmentMonitor,
    ReportTimeWindows,
    SeverityMonitor,
)
from tests.builders import format_report_date, messages, minute, payload
from tests.streaming.harness import run_batch
from tests.support import assert_rows, values


def parse_console_rows(output):
    table_lines = [line for line in output.splitlines() if line.startswith("|")]
    return [
        [cell.strip() for cell in line.strip("|").split("|")]
        for line in table_lines[1:]
    ]


def test_stores_full_ranking_and_displays_only_top_rows(spark, tmp_path, capsys):
    long_name = "ARCHIPIÉLAGO DE LAS ISLAS LEJANAS DEL NORTE"
    names = [None, *(f"D{n:02}" for n in range(25)), long_name, long_name]
    input_messages = messages(
        (minute(0), payload(departamento_nom=name)) for name in names
    )
    monitor = DepartmentMonitor(spark, str(tmp_path))
    run_batch(monitor, input_messages[:-2])
    capsys.readouterr()
    run_batch(monitor, input_messages[-2:])

    ranking = [(long_name, 2), *((name, 1) for name in names[1:-2]), (None, 1)]
    assert_rows(
        monitor.result(), [(*row, rank) for rank, row in enumerate(ranking, start=1)]
    )
    assert parse_console_rows(capsys.readouterr().out) == [
        [name, str(n)] for name, n in ranking[:20]
    ]


def test_only_changed_windows_are_emitted_in_order_and_with_totals(
    spark, tmp_path, capsys
):
    arrivals = [(0.5, "Leve"), (0.5, "Grave"), (3, "Leve"), (3, None)]
    input_messages = messages(
        (minute(minutes), payload(estado=severity)) for minutes, severity in arrivals
    )
    monitor = SeverityMonitor(spark, str(tmp_path))
    run_batch(monitor, input_messages[:2])
    capsys.readouterr()
    run_batch(monitor, input_messages[2:])

    output = capsys.readouterr().out.split("Reports per severity")[1]
    assert parse_console_rows(output) == [
        [str(minute(start)), str(minute(start + 5)), severity, str(count)]
        for start in range(-1, 4)
        for severity, count in [("Leve", 2 if start <= 0 else 1), ("NULL", 1)]
    ]


def test_closed_windows_are_evicted_and_ignore_late_events(spark, tmp_path):
    input_messages = messages(
        (minute(minutes), payload()) for minutes in (0.5, 31, 0.7, 18.5)
    )
    monitor = SeverityMonitor(spark, str(tmp_path), display_rows=0)
    [progress] = run_batch(monitor, input_messages[:2])
    assert progress.stateOperators[0].numRowsTotal == 5
    run_batch(monitor, input_messages[2:])
    window_starts = [*range(-4, 1), 17, 18, *range(27, 32)]
    assert_rows(
        monitor.result().select("window_start", "count"),
        [(minute(n), 1) for n in window_starts],
    )


def test_wall_clock_mode_uses_processing_time(spark, tmp_path):
    monitor = SeverityMonitor(spark, str(tmp_path), display_rows=0, wall_clock=True)
    run_batch(monitor, messages([(minute(0), payload())]))
    window_starts = values(monitor.result(), "window_start")
    assert len(window_starts) == 5
    assert datetime.now(UTC) - max(window_starts).replace(tzinfo=UTC) < timedelta(
        minutes=10
    )


def test_late_future_dated_and_undated_reports_are_excluded_with_reason(
    spark, tmp_path
):
    report_dates = [
        format_report_date(minute(900)),
        format_report_date(minute(-10)),
        format_report_date(minute(-10.1)),
        "ayer",
    ]
    input_messages = messages(
        (minute(0), payload(fecha_reporte_web=text)) for text in report_dates
    )
    job = ReportTimeWindows(spark, str(tmp_path))
    run_batch(job, input_messages[:1])
    run_batch(job, input_messages[1:])

    assert sorted(values(job.result(), "window_start")) == list(
        map(minute, range(-14, -9))
    )
    assert_rows(
        job.uncounted().select("topic_offset", "reason"),
        [(0, "dated_after_arrival"), (2, "late"), (3, "no_report_time")],
    )
