"""End-to-end tests for CLI commands, checking output files and exit codes."""

import csv
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock, patch

import pytest

from casetide import DEFAULT_RULES, cli
from casetide.batch import CLEAN_TABLE, run_batch
from casetide.schemas import CLEAN_COLUMNS
from casetide.streaming import monitors, runtime
from tests.builders import (
    HEADER,
    DEFAULT_ARRIVAL_TIME,
    make_csv_line,
    format_report_date,
    day,
    messages,
    payload,
    raw_case,
    write_data_folder,
)


@pytest.fixture
def casetide(spark):
    return lambda *args: cli.execute(
        spark, cli.build_parser().parse_args(map(str, args))
    )


@pytest.fixture
def inbox(tmp_path):
    lines = [
        make_csv_line(),
        make_csv_line(edad=41, estado="GRAVE"),
        make_csv_line(
            departamento_nom="SUR, EL",
            sexo="m",
            fecha_reporte_web=format_report_date(day(-1)),
        ),
        make_csv_line(fecha_reporte_web="4/3/2021"),
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "cases.csv").write_text("\n".join([HEADER, *lines]))
    return input_dir


def read_saved_reports(output_dir):
    return {
        path.parent.stem: list(map(tuple, csv.reader(path.read_text().splitlines())))
        for path in output_dir.glob("*.csv/*.csv")
    }


def test_batch_overwrites_clean_table_and_five_reports_on_rerun(
    spark, casetide, inbox, tmp_path, capsys
):
    output_dir = tmp_path / "out"
    assert casetide("batch", inbox, output_dir, "--lenient") == 0
    assert "Rows read: 4, dropped: 0, kept: 4" in capsys.readouterr().out
    assert casetide("batch", inbox, output_dir) == 0

    stdout = capsys.readouterr().out
    for line in (
        "Rows read: 4, dropped: 1, kept: 3",
        "Total cases: 3",
        "Mean age: 40.33",
    ):
        assert line in stdout
    clean_df = spark.read.parquet(str(output_dir / CLEAN_TABLE))
    assert (tuple(clean_df.columns), clean_df.count()) == (CLEAN_COLUMNS, 3)
    assert read_saved_reports(output_dir) == {
        "cases_by_dept": [("departamento", "count"), ("NORTE", "2"), ("SUR, EL", "1")],
        "cases_by_sex": [("sexo", "count"), ("F", "2"), ("M", "1")],
        "cases_by_status": [("recuperado", "count"), ("Activo", "3")],
        "cases_by_contagion": [("tipo_contagio", "count"), ("En Estudio", "3")],
        "cases_by_month": [
            ("anio", "mes", "count"),
            ("2021", "2", "1"),
            ("2021", "3", "2"),
        ],
    }


def test_totals_are_correct_when_rules_allow_null_department_and_age(spark, tmp_path):
    lines = [
        make_csv_line(edad=10),
        make_csv_line(edad=20),
        make_csv_line(departamento_nom=None, edad=60),
    ]
    lines += [make_csv_line(edad=None), make_csv_line(fecha_reporte_web="ayer")]
    (tmp_path / "cases.csv").write_text("\n".join([HEADER, *lines]))
    rules = replace(DEFAULT_RULES, required=("fecha_reporte",))
    result = run_batch(spark, str(tmp_path / "cases.csv"), str(tmp_path / "out"), rules)
    assert (
        result.reports.total_cases,
        result.reports.mean_age,
        result.rows_dropped,
    ) == (4, 30, 1)
    assert result.reports.tables["cases_by_dept"].collect() == [
        ("NORTE", 3, 1),
        (None, 1, 2),
    ]


def test_batch_fails_on_missing_input_or_write_error(casetide, inbox, tmp_path, capsys):
    assert casetide("batch", tmp_path / "absent", tmp_path / "out") == 1
    assert "absent" in capsys.readouterr().err
    assert casetide("batch", inbox, inbox / "cases.csv" / "below a file") == 1


def test_loaded_cases_can_be_published_monitored_and_forwarded(
    spark, casetide, inbox, tmp_path, capsys
):
    raw_path = tmp_path / "raw_cases.parquet"
    topic = tmp_path / "topic"
    severe_topic = tmp_path / "severe"
    replay_args = ("--start", "earliest", "--once")
    assert casetide("load", inbox, tmp_path) == 0
    assert "Rows loaded: 4" in capsys.readouterr().out
    assert (
        casetide("publish", raw_path, topic) == casetide("publish", inbox, topic) == 0
    )

    monitor_args = (
        "monitor",
        topic,
        "--windowed",
        "--checkpoint",
        tmp_path / "progress",
    )
    assert casetide(*monitor_args, *replay_args) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|NORTE|6|" in stdout and "|GRAVE|" in stdout

    forward_args = (
        "stream",
        "forward-severe",
        topic,
        tmp_path / "out",
        "--target",
        severe_topic,
    )
    assert casetide(*forward_args, *replay_args) == 0
    assert spark.read.parquet(str(severe_topic)).count() == 2


@pytest.mark.parametrize("stores", [False, True])
def test_monitor_supports_wall_clock_and_console_only_output(
    casetide, tmp_path, capfd, stores
):
    write_data_folder(
        tmp_path, case_messages=messages([(DEFAULT_ARRIVAL_TIME, payload())] * 3)
    )
    output_args = ["--output", tmp_path / "out"] * stores
    monitor_args = (
        "monitor",
        tmp_path / "case_messages.parquet",
        "--start",
        "earliest",
        "--once",
    )
    assert casetide(*monitor_args, "--wall-clock") == 2
    mock_console = Mock(side_effect=lambda df, mode, _: print_console_output(df, mode))
    with patch.object(monitors, "write_console", mock_console):
        assert casetide(*monitor_args, "--windowed", "--wall-clock", *output_args) == 0
    stdout = capfd.readouterr().out.replace(" ", "")
    assert (
        "|NORTE|3|" in stdout
        and "|Leve|3|" in stdout
        and str(DEFAULT_ARRIVAL_TIME.date()) not in stdout
    )
    assert (mock_console.call_count, (tmp_path / "out").exists()) == (
        0 if stores else 2,
        stores,
    )


def print_console_output(df, mode):
    """Emulate the console sink in Python, since tests cannot capture its JVM output."""
    return df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: batch_df.show(20, False)
    )


def test_stream_accepts_interval_and_salts_options(casetide, tmp_path):
    with patch.object(cli, "_follow") as mock_follow:
        assert (
            casetide(
                "stream", "deaths", "topic", tmp_path, "--salts", 7, "--interval", 30
            )
            == 0
        )
    job = mock_follow.call_args.args[0]
    assert (job.salts, job.interval_seconds) == (7, 30)


def test_ingest_appends_clean_rows(spark, casetide, inbox, tmp_path):
    assert casetide("ingest", inbox, tmp_path / "out", "--once") == 0
    assert spark.read.parquet(str(tmp_path / "out" / "cases")).count() == 3


def test_run_writes_job_result(spark, casetide, tmp_path):
    data_dir = write_data_folder(tmp_path, raw_cases=[raw_case()])
    assert (
        casetide("run", "cases_by_severity", data_dir, "--output", tmp_path / "out")
        == 0
    )
    result_df = spark.read.parquet(
        str(tmp_path / "out" / "results" / "cases_by_severity.parquet")
    )
    assert result_df.collect() == [("Leve", 1, 1)]
    assert list(read_saved_reports(tmp_path / "out")) == ["cases_by_severity"]


@pytest.mark.parametrize(
    "words",
    [
        ("totals", "topic"),
        ("events", "topic", "--target", "other"),
        ("events", "kafka://a:9092"),
    ],
)
def test_stream_rejects_invalid_arguments(casetide, tmp_path, words):
    assert casetide("stream", *words, tmp_path) == 2


def test_keyboard_interrupt_stops_monitor(spark, casetide, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "sleep", Mock(side_effect=KeyboardInterrupt))
    (tmp_path / "topic").mkdir()
    assert (
        casetide("monitor", tmp_path / "topic", "--checkpoint", tmp_path / "progress")
        == 130
    )
    assert spark.streams.active == []


def test_timezone_aware_start_time_is_converted_to_utc():
    args = ["stream", "events", "topic", "out", "--start", "2022-07-03T00:00-05:00"]
    assert cli.build_parser().parse_args(args).start == datetime(2022, 7, 3, 5)
