"""Tests for reading case CSV files and writing reports. The malformed lines are synthetic."""

import csv

import pytest
from pyspark.errors import PySparkException

from casetide.operators.deliveries import validate_case_files
from casetide.schemas import FILE_ORDER, RAW_COLUMNS
from casetide.session import temporary_settings
from casetide.sources.case_files import (
    parse_case_lines,
    read_cases_csv,
    restore_case_files,
    watch_cases_csv,
)
from casetide.sources.csv_outputs import write_csv, store_report_csv
from tests.builders import (
    HEADER,
    make_csv_line,
    make_file_lines,
    make_df,
    make_input_df,
    raw_case,
)
from tests.odd_rows import NAMES, EDGE_CASE_ROWS
from tests.support import assert_rows, values


def write_and_read_csv(spark, folder, lines, line_ending="\n", **options):
    path = folder / "cases.csv"
    path.write_bytes(line_ending.join(lines).encode())
    return [
        row.asDict() for row in read_cases_csv(spark, str(path), **options).collect()
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_text_is_loaded_unchanged(spark, tmp_path, ending):
    overrides = {"id_de_caso": "007", "sexo": " f ", "nom_grupo_": 'PEÑA, "EL ALTO" \\'}
    assert write_and_read_csv(
        spark, tmp_path, [HEADER, make_csv_line(**overrides)], ending
    ) == [raw_case(**overrides)]


def test_records_with_malformed_fields_are_not_dropped(spark, tmp_path):
    lines = [make_csv_line(edad=age) for age in ("x", "7.0", " 7", 2**31)]
    lines += [
        make_csv_line() + ",extra",
        make_csv_line() + "," * 30_000,
        'ayer,"",',
        "",
        "  ",
    ]
    assert write_and_read_csv(spark, tmp_path, [HEADER, *lines]) == [
        *[raw_case(edad=None)] * 4,
        *[raw_case()] * 2,
        dict.fromkeys(RAW_COLUMNS) | {"fecha_reporte_web": "ayer"},
    ]


def test_header_is_validated_only_when_check_header_is_set(spark, tmp_path):
    lines = [",".join(reversed(RAW_COLUMNS)), make_csv_line()]
    assert write_and_read_csv(spark, tmp_path, lines) == [raw_case()]
    assert write_and_read_csv(spark, tmp_path, ["", make_csv_line()]) == [raw_case()]
    assert write_and_read_csv(
        spark, tmp_path, [HEADER, make_csv_line()], check_header=True
    ) == [raw_case()]
    with pytest.raises(PySparkException, match="Unexpected header"):
        write_and_read_csv(spark, tmp_path, lines, check_header=True)


def test_edge_case_lines_parse_to_one_row_each_in_batch_stream_and_archive(
    spark, tmp_path
):
    expected = {
        "\t": dict.fromkeys(RAW_COLUMNS) | {"fecha_reporte_web": "\t"},
        make_csv_line() + '"one\rline"': raw_case(nom_grupo_="one\rline"),
        make_csv_line() + "ends in\r": raw_case(nom_grupo_="ends in\r"),
        make_csv_line(edad="٣٠"): raw_case(edad=None),
        make_csv_line(edad=1) + "," * 300_000: raw_case(edad=1),
        make_csv_line(edad=2) + ',"x"' * 300_000: raw_case(edad=2),
    }
    lines_df = make_input_df(
        spark, "case_file_lines", make_file_lines(1, [HEADER, *expected])
    )
    input_dir, output_dir, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "out", "progress")
    )
    restore_case_files(lines_df, input_dir)
    writer = watch_cases_csv(spark, input_dir).writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint).awaitTermination()

    archived_df = parse_case_lines(lines_df).drop(*FILE_ORDER)
    for actual_df in (
        read_cases_csv(spark, input_dir),
        spark.read.parquet(output_dir),
        archived_df,
    ):
        assert_rows(actual_df, [tuple(row.values()) for row in expected.values()])
    audit = validate_case_files(lines_df).first()
    assert (audit.data_lines, audit.bad_integer_lines, audit.long_lines) == (
        len(expected),
        1,
        2,
    )


@pytest.mark.parametrize("split_bytes", ["7k", "10m"])
def test_skips_only_first_line_of_each_file_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    for name in "abc":
        lines = [
            HEADER,
            *(make_csv_line(id_de_caso=f"{name}{n}") for n in range(300)),
            HEADER,
        ]
        (tmp_path / f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "151",
    }
    with temporary_settings(spark, settings):
        ids = values(read_cases_csv(spark, str(tmp_path)), "id_de_caso")
    expected = [f"{name}{n}" for name in "abc" for n in range(300)] + ["id_de_caso"] * 3
    assert sorted(ids) == sorted(expected)


def test_large_extracts_are_restored_as_multiple_files_with_headers(spark, tmp_path):
    lines_df = make_input_df(
        spark, "case_file_lines", EDGE_CASE_ROWS["case_file_lines"]
    )
    restore_case_files(lines_df, str(tmp_path), lines_per_file=100)
    files = [
        path.read_text(encoding="utf-8").splitlines()
        for path in tmp_path.rglob("part-*")
    ]
    assert {file[0] for file in files} == {HEADER, HEADER.upper()}
    assert max(map(len, files)) == 1 + 100
    expected = parse_case_lines(lines_df).drop(*FILE_ORDER).collect()
    assert_rows(read_cases_csv(spark, str(tmp_path)), expected)


def test_edge_case_names_round_trip_through_csv(spark, tmp_path):
    rows = [
        (name, index) for index, name in enumerate([*NAMES, None, '"', "a\rb", "null"])
    ]
    assert_rows(
        write_csv(make_df(spark, "name string, count bigint", rows), str(tmp_path)),
        rows,
    )


def test_report_overwrites_previous_output_with_single_ordered_file(spark, tmp_path):
    store_report_csv(spark.range(100), str(tmp_path))
    report_df = spark.range(3, numPartitions=3).orderBy("id", ascending=False)
    stored_df = store_report_csv(report_df, str(tmp_path))
    [path] = tmp_path.glob("*.csv")
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["id"],
        ["2"],
        ["1"],
        ["0"],
    ]
    assert stored_df.collect() == [(2, 1), (1, 2), (0, 3)]
