"""Check jobs against hand-computed results on small inputs with ties, nulls and boundary values."""

from datetime import date

import pytest

from casetide.plans.catalog import all_jobs
from tests.builders import (
    HEADER,
    make_csv_line,
    format_report_date,
    make_file_lines,
    messages,
    minute,
    municipality,
    payload,
    raw_case,
    write_data_folder,
)
from tests.support import assert_rows

MARCH, APRIL, JUNE = (date(2021, month, 1) for month in (3, 4, 6))


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_jobs()[name](
        spark, write_data_folder(tmp_path, **tables)
    )


def test_dashboard_cube(run):
    cases = [
        raw_case(edad=10),
        raw_case(edad=20),
        raw_case(id_de_caso=None, sexo="m", edad=60),
    ]
    cube = run("dashboard_cube", raw_cases=[*cases, raw_case(edad=None)]).collect()
    metrics_by_sex = {"F": (2, 1, 15.0), "M": (1, 0, 60.0), None: (3, 1, 30.0)}
    expected = [
        (month, department, sex, outcome, source, *metrics)
        for month in (MARCH, None)
        for department in ("NORTE", None)
        for sex, metrics in metrics_by_sex.items()
        for outcome in ("Activo", None)
        for source in ("En Estudio", None)
    ]
    assert_rows(cube, expected)


def test_geographic_rollup(run):
    cases = [
        raw_case(edad=30, recuperado="fallecido"),
        raw_case(edad=6, unidad_medida=2, estado="Fallecido"),
        raw_case(ciudad_municipio_nom="alto", edad=-1),
        raw_case(departamento_nom="SUR", edad=999),
        raw_case(departamento_nom=None),
    ]
    assert_rows(
        run("geographic_rollup", raw_cases=cases),
        [
            ("municipality", "NORTE", "ALTO", 2, 1, 15.25, 2 / 3),
            ("municipality", "NORTE", "alto", 1, 0, -1.0, 1 / 3),
            ("municipality", "SUR", "ALTO", 1, 0, 999.0, 1.0),
            ("department", "NORTE", None, 3, 1, 29.5 / 3, 0.75),
            ("department", "SUR", None, 1, 0, 999.0, 0.25),
            ("country", None, None, 4, 1, 257.125, None),
        ],
    )


def test_top_municipalities_per_department(run):
    municipalities_by_date = {date(2021, 3, 31): "DDaCB", APRIL: "aaaD", JUNE: "a"}
    cases = [
        raw_case(
            fecha_reporte_web=format_report_date(report_date), ciudad_municipio_nom=name
        )
        for report_date, names in municipalities_by_date.items()
        for name in names
    ]
    assert_rows(
        run("top_municipalities_per_department", raw_cases=cases).drop("departamento"),
        [
            (MARCH, 1, "D", 2, 0.4, None),
            (MARCH, 2, "B", 1, 0.2, None),
            (MARCH, 3, "C", 1, 0.2, None),
            (APRIL, 1, "a", 3, 0.75, 4),
            (APRIL, 2, "D", 1, 0.25, 1),
            (JUNE, 1, "a", 1, 1.0, None),
        ],
    )


def test_validate_case_files(run):
    invalid_lines = [
        "",
        "  ",
        "\t",
        HEADER,
        make_csv_line() + ",",
        make_csv_line(edad=2**31, per_etn_="x"),
    ]
    valid_lines = [make_csv_line(edad=-(2**31)), make_csv_line(nom_grupo_='a,"b"')]
    lines = [
        *make_file_lines(1, [HEADER, *invalid_lines, *valid_lines]),
        *make_file_lines(2, [HEADER.upper(), HEADER]),
        *make_file_lines(3, [f" {HEADER}"]),
        *make_file_lines(4, [HEADER, make_csv_line()])[1:],
    ]
    assert_rows(
        run("validate_case_files", case_file_lines=lines),
        [
            (1, True, 2, 6, 1, 1, 2, 1),
            (2, True, 0, 1, 0, 0, 1, 0),
            (3, False, 0, 0, 0, 0, 0, 0),
            (4, False, 0, 1, 0, 0, 0, 0),
        ],
    )


def test_place_code_audit(run):
    expected = [
        ("05", "05001", "ALTO", "05001", "ok", 2),
        ("5", "05001", "ALTO", "05001", "zero_lost", 1),
        ("05", "5001", "ALTO", "05001", "zero_lost", 1),
        ("5", "5001", "alto", "05001", "name_differs", 1),
        ("05", "05001", None, "05001", "name_differs", 1),
        (None, "05001", None, "05001", "wrong_department", 1),
        ("005", "05001", "ALTO", "05001", "wrong_department", 1),
        ("05", "050011", "ALTO", None, "unknown_code", 1),
        ("05", " 5001", "ALTO", None, "unknown_code", 1),
        (None, None, None, None, "no_code", 3),
    ]
    cases = [
        raw_case(
            departamento=department, ciudad_municipio=code, ciudad_municipio_nom=name
        )
        for department, code, name, _, _, count in expected
        for _ in range(count)
    ]
    audit_df = run(
        "place_code_audit", raw_cases=cases, municipalities=[municipality("05001")]
    )
    assert_rows(audit_df, expected)


def test_stream_drop_resends(run):
    reformatted_date_payload = payload(fecha_reporte_web="2021-3-4T00:00:00.000")
    partition_0 = [
        (0, payload()),
        (5, payload(id_de_caso=None)),
        (6, b"{"),
        (9000, payload(edad=9)),
    ]
    partition_1 = [(0, payload()), (5, payload(id_de_caso=None)), (6, b"{")]
    partition_1 += [(7, reformatted_date_payload), (8, payload(id_de_caso="01"))]
    input_messages = [
        message
        for partition, arrivals in enumerate([partition_0, partition_1])
        for message in messages(
            ((minute(minutes), body) for minutes, body in arrivals), partition
        )
    ]
    deduplicated_df = run("stream_drop_resends", case_messages=input_messages)
    assert_rows(
        deduplicated_df.select("topic_partition", "topic_offset"),
        [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (1, 3), (1, 4)],
    )


def test_stream_severity_escalations(run):
    reports = [
        ("a", "moderado"),
        ("a", "Leve"),
        ("a", "Moderado"),
        ("a", "Grave "),
        ("a", "GRAVE"),
    ]
    reports += [("a", "Grave"), ("a", "Fallecido"), ("b", "Grave"), ("A", "Fallecido")]
    reports += [(None, "Leve"), (None, "Grave"), ("c", "Leve"), ("c", "Fallecido")]
    input_messages = messages(
        (minute(min(index, 11)), payload(id_de_caso=case_id, estado=severity))
        for index, (case_id, severity) in enumerate(reports)
    )
    alerts_df = run("stream_severity_escalations", case_messages=input_messages)
    assert_rows(
        alerts_df.select(
            "topic_offset", "id_de_caso", "previous_worst", "new_severity"
        ),
        [
            (4, "a", "Moderado", "Grave"),
            (6, "a", "Grave", "Fallecido"),
            (12, "c", "Leve", "Fallecido"),
        ],
    )


def test_stream_surge_against_history(run):
    history = [raw_case(), *[raw_case(departamento_nom="SUR")] * 3]
    before_midnight = ["NORTE"] * 10 + ["SUR"] * 10 + [None]
    at_midnight = ["NORTE"] * 10 + ["norte"] * 6
    arrivals = {minute(720, -1): before_midnight, minute(720): at_midnight}
    arrivals[minute(2160)] = ["NORTE"] * 9
    input_messages = messages(
        (arrived_at, payload(departamento_nom=name))
        for arrived_at, names in arrivals.items()
        for name in names
    )
    assert_rows(
        run(
            "stream_surge_against_history",
            raw_cases=history,
            case_messages=input_messages,
        ),
        [
            (date(2022, 7, 4), "NORTE", 10, 0.25, 5.0, 2.0, False),
            (date(2022, 7, 4), "SUR", 10, 0.75, 15.0, 2 / 3, False),
            (date(2022, 7, 5), "NORTE", 10, 0.25, 4.0, 2.5, True),
            (date(2022, 7, 5), "norte", 6, 0.0, 0.0, None, False),
            (date(2022, 7, 6), "NORTE", 9, 0.25, 2.25, 4.0, False),
        ],
    )
