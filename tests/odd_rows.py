"""Edge-case rows for every input table: nulls, ties, boundaries, skewed keys and malformed text.

All rows, including the corrupted lines and payloads, are synthetic test data.
"""

from datetime import date, datetime

from casetide.schemas import RAW_COLUMNS
from tests.builders import (
    HEADER,
    make_csv_line,
    format_report_date,
    day,
    make_file_lines,
    messages,
    minute,
    municipality,
    payload,
    raw_case,
)

# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = [
    "",
    " ",
    " NORTE ",
    'SAN JOSÉ, "EL ALTO"',
    "a\\b",
    "two\nlines",
    "#1",
    "～",
    "\U0001f9a0",
]
SEVERITIES = ["Leve", "GRAVE", "moderado", "Fallecido", "Grave ", None]
OUTCOMES = ["Activo", "fallecido", "RECUPERADO", "N/A", None]
DATE_TEXTS = [
    "2021-3-4T5:6:7.089Z",
    "2021-03-04T23:59:59.999-05:00",
    "2021-03-04T05:06:07.000000",
    "2021-03-04T05:06:07.089123",
    "2021-02-30T00:00:00.000",
    "2021-03-04T24:00:00.000",
    "2021-03-4 T00:00:00.000",
    "2021-09-05T00:30:00.5",
    "2021-03-04",
    "2021-03-04 late",
    "4/3/2021 0:00:00",
    "31/2/2021",
    " 2021-03-04T00:00:00.000",
    "",
]
BROKEN_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"plain text",
    b"[" + payload() + b"]",
    payload()[:-20],
    payload() + b" and more",
    payload() + b"," + payload(),
    payload() + b"]",
    payload() + b"," + payload() + b"]",
    b"{'estado': 'Grave'}",
    payload(edad=float("nan")),
    payload(edad=float("inf")),
    payload(extra=[-float("inf")]),
    payload() + b",null] junk",
    payload() + b',{"_end":""}] junk',
]


def _make_cases() -> list[dict]:
    null_rows = [
        raw_case(id_de_caso=f"gap {name}") | {name: None} for name in RAW_COLUMNS
    ]
    names = [
        raw_case(
            id_de_caso=f"{name}{n}", departamento_nom=name, ciudad_municipio_nom=name
        )
        for name in NAMES
        for n in range(120)
    ]
    dates = [
        raw_case(
            id_de_caso=f"date {n}", fecha_reporte_web=text, fecha_inicio_sintomas=text
        )
        for n, text in enumerate(DATE_TEXTS)
    ]
    ages = [
        raw_case(id_de_caso=f"age {age} {unit}", edad=age, unidad_medida=unit)
        for age in (-1, 0, 120, 999, 2**31 - 1)
        for unit in (1, 2, 3, 9, None)
    ]
    inconsistent = [
        raw_case(
            id_de_caso=f"early {column}",
            recuperado="Recuperado",
            fecha_inicio_sintomas=format_report_date(day(0)),
        )
        | {column: format_report_date(date(1900, 1, 1))}
        for column in ("fecha_inicio_sintomas", "fecha_muerte", "fecha_recuperado")
    ]
    skewed = [
        raw_case(
            id_de_caso="flood",
            fecha_reporte_web=format_report_date(day(n % 16)),
            fuente_tipo_contagio=["Importado", "Relacionado", "Comunitaria"][n % 3],
            estado=SEVERITIES[n % 6],
            recuperado=OUTCOMES[n % 5],
        )
        for n in range(2000)
    ]
    all_null = dict.fromkeys(RAW_COLUMNS)
    return [
        all_null,
        *null_rows,
        *null_rows,
        *names,
        *dates,
        *ages,
        *inconsistent,
        *skewed,
    ]


def _make_lines() -> list[dict]:
    tied_ts = datetime(2022, 8, 20)
    later_ts = datetime(2022, 9, 11, 0, 30)
    age_texts = [
        "+7",
        "-0",
        "007",
        " 7",
        "7.0",
        "2147483648",
        "-2147483648",
        "seven",
        "٣٠",
    ]
    malformed = [
        "",
        "   ",
        ",,,",
        HEADER,
        make_csv_line() + ",,extra",
        make_csv_line()[:40],
    ]
    malformed += ["\t", make_csv_line() + '"a\rb"', make_csv_line() + "ends in\r"]
    ages = [make_csv_line(edad=text) for text in age_texts]
    skewed = [
        make_csv_line(
            id_de_caso="flood",
            fecha_reporte_web=format_report_date(day(n % 70)),
            estado=SEVERITIES[n // 3 % 6],
        )
        for n in range(300)
    ]
    return [
        *make_file_lines(901, [HEADER.upper(), *malformed, *ages], tied_ts),
        *make_file_lines(
            902,
            ["", make_csv_line(id_de_caso="after an empty header"), *skewed],
            tied_ts,
        ),
        *make_file_lines(903, [HEADER], datetime(2022, 8, 21)),
        *make_file_lines(
            904,
            [HEADER, make_csv_line(id_de_caso="flood", nom_grupo_=NAMES[3])],
            later_ts,
        )[1:],
    ]


def _make_messages() -> list[dict]:
    two_days = 48 * 60

    def make_event(ts: datetime, **overrides) -> tuple[datetime, bytes]:
        return ts, payload(**{"fecha_reporte_web": format_report_date(ts), **overrides})

    late = [
        make_event(
            ts,
            id_de_caso="on the edge",
            fecha_reporte_web=format_report_date(minute(0)),
        )
        for ts in (minute(0, -1), minute(0), minute(10), minute(10, 1))
    ]
    gaps = [
        make_event(ts, departamento_nom="PAUSA")
        for ts in (minute(0), minute(10), minute(20, 1))
    ]
    alerts = [
        make_event(ts, id_de_caso=case_id, estado=severity)
        for case_id in ("warned", None)
        for ts, severity in [
            (minute(0), "Fallecido"),
            (minute(0), "Grave"),
            (minute(two_days), "Fallecido"),
            (minute(two_days, 1), "Fallecido"),
        ]
    ]
    types = [
        make_event(minute(1), edad=age, id_de_caso=7)
        for age in ("7", 7.5, 2**31, True, [7])
    ]
    extra_keys = [make_event(minute(1), Sexo="M", remitente={"edad": 1}, cod_etnia=6.0)]
    names = [
        make_event(minute(2), id_de_caso=name, departamento_nom=name) for name in NAMES
    ]
    dates = [
        make_event(minute(3), fecha_reporte_web=text, estado="grave")
        for text in DATE_TEXTS
    ]
    skewed = [
        make_event(
            minute(n // 2 * 7),
            id_de_caso="flood",
            estado=SEVERITIES[n % 6],
            recuperado=OUTCOMES[n % 5],
        )
        for n in range(250)
    ]
    malformed = [(minute(4), body) for body in BROKEN_PAYLOADS]
    events = [
        *late,
        *gaps,
        *alerts,
        *types,
        *extra_keys,
        *names,
        *dates,
        *skewed,
        *malformed,
    ]
    return messages(sorted(events, key=lambda event: event[0]), partition=90)


EDGE_CASE_ROWS = {
    "raw_cases": _make_cases(),
    "case_file_lines": _make_lines(),
    "case_messages": _make_messages(),
    "municipalities": [
        municipality("XX001", "NADIE", "VACÍO"),
        municipality("XX002", "PERDIDO", "VACÍO", x=None, y=None),
    ],
    "census_counts": [
        ("XX001", "F", 0, 0),
        ("XX002", "M", 80, 3),
        ("unregistered", "F", 10, 50),
    ],
    "municipality_borders": [
        ("XX001", "XX001"),
        ("XX002", "05001"),
        ("05001", "nowhere"),
    ],
}
