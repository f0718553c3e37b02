"""Streaming job results are unaffected by batch boundaries, crashes and redelivered batches."""

import pytest
from casetide.sources.case_files import watch_cases_csv
from casetide.streaming import alerts, case_state, monitors, routing, traffic
from tests.builders import HEADER, make_csv_line, format_report_date, day
from tests.streaming.harness import drop_last_commits
from tests.support import assert_rows

# Jobs keyed by the name of the SQL query that produces their expected final result.
JOBS = {
    "combined_monitor_restart": monitors.CombinedMonitor,
    "parse_case_events": routing.EventLog,
    "stream_active_case_load": case_state.ActiveCaseLoad,
    "stream_case_state_upsert": case_state.CaseStateTable,
    "stream_clean_and_quarantine": routing.EventCleaner,
    "stream_drop_resends": routing.ReportDeduplicator,
    "stream_report_time_windows": monitors.ReportTimeWindows,
    "stream_reporting_sessions": traffic.ReportingSessions,
    "stream_republish_severe_cases": routing.SevereCaseForwarder,
    "stream_severe_to_death": alerts.SevereToDeathMatcher,
    "stream_severity_escalations": alerts.SeverityEscalations,
    "stream_surge_against_history": alerts.SurgeDetector,
    "stream_totals_with_history": case_state.TotalsWithHistory,
}


def test_ingests_each_file_exactly_once_and_partitions_by_month(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = routing.CaseFileIngest(spark, str(tmp_path / "out"))
    for n in (0, 40):
        line = make_csv_line(id_de_caso=n, fecha_reporte_web=format_report_date(day(n)))
        (input_dir / f"{n}.csv").write_text(
            "\n".join([HEADER, line, line, make_csv_line(edad="")])
        )
        job.run(watch_cases_csv(spark, str(input_dir)), once=True)
    drop_last_commits(job)
    job.run(watch_cases_csv(spark, str(input_dir)), once=True)

    assert_rows(job.result().select("id_de_caso", "mes"), [("0", 3), ("40", 4)] * 2)
    month_partitions = (tmp_path / "out" / "cases" / "anio=2021").iterdir()
    assert sorted(partition.name for partition in month_partitions) == [
        "mes=3",
        "mes=4",
    ]
