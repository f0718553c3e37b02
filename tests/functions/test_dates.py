"""Tests that date parsing and formatting are independent of session settings."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from casetide.functions import dates
from casetide.session import temporary_settings
from tests.builders import make_df
from tests.odd_rows import DATE_TEXTS
from tests.support import values

# Clocks in Santiago, the test session's time zone, jumped from 00:00 to 01:00 on this day.
DST_GAP_TIMESTAMP = datetime(2021, 9, 5, 0, 30)


def texts(spark, *strings):
    return make_df(spark, "text string", [(text,) for text in strings])


def make_timestamp_df(spark, *timestamps):
    return make_df(spark, "moment timestamp_ntz", [(ts,) for ts in timestamps])


def read_in_python(text):
    match = re.match(
        r"(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?)\.(\d+)", text or "", re.A
    )
    if not match:
        return None
    *fields, milliseconds = map(int, match.groups())
    try:
        return datetime(*fields, microsecond=milliseconds * 1000)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        },
        {
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
        },
    ],
)
def test_standard_format_parsing_matches_python_reference(spark, settings):
    days = [
        "2021-03-04",
        "2021-3-4",
        "2020-02-29",
        "2021-02-29",
        "2021-13-01",
        "21-03-04",
    ]
    times = [
        "T00:30:00",
        "T5:6:7",
        "T23:59:59",
        "T24:00:00",
        "T12:60:00",
        "T12:00",
        " 12:00:00",
    ]
    suffixes = [
        "",
        ".",
        ".1",
        ".089",
        ".999Z",
        ".1000",
        ".000123",
        ".089-05:00",
        ".5 at night",
    ]
    grid = map("".join, product([*days, "2021-09-05", "1582-10-10"], times, suffixes))
    inputs = [*grid, *DATE_TEXTS, "sin fecha", None]
    expected = list(map(read_in_python, inputs))
    with temporary_settings(spark, settings):
        df = texts(spark, *inputs)
        assert values(df, dates.parse_timestamp(df.text)) == expected
        assert values(df, dates.parse_date(df.text)) == [
            ts and ts.date() for ts in expected
        ]


def test_custom_formats_parse_first_token(spark):
    expected = {
        "4/3/2021 0:00:00": date(2021, 3, 4),
        "04/03/2021": date(2021, 3, 4),
        "2021-03-05 late": date(2021, 3, 5),
        "2021-03-06T00:00:00.000": date(2021, 3, 6),
        "2021-3-5": None,
        "31/2/2021": None,
        "4/3/21": None,
        " 4/3/2021": None,
    }
    parsed = dates.parse_date(F.col("text"), ["yyyy-MM-dd", "d/M/yyyy"])
    assert values(texts(spark, *expected), parsed) == list(expected.values())


@pytest.mark.parametrize("layout", ["yy-MM-dd", "yyyy-MM", "d/d/yyyy", "dd MMM yyyy"])
def test_rejects_unsupported_date_format(spark, layout):
    with pytest.raises(ValueError, match="date layout"):
        dates.parse_date(F.col("text"), [layout])


def test_format_timestamp_pads_and_truncates_to_milliseconds(spark):
    timestamps = [
        datetime(2021, 3, 4, 5, 6, 7, micros) for micros in (0, 100_000, 89_999)
    ]
    timestamps += [DST_GAP_TIMESTAMP, datetime(987, 1, 2)]
    df = make_timestamp_df(spark, *timestamps, None)
    assert values(df, dates.format_timestamp(df.moment)) == [
        *(ts.isoformat(timespec="milliseconds") for ts in timestamps),
        None,
    ]


def test_timestamp_ntz_arithmetic_ignores_dst(spark):
    df = make_timestamp_df(spark, DST_GAP_TIMESTAMP)
    next_noon = F.lit("2021-09-05 12:00:00").cast("timestamp_ntz")
    assert values(df, dates.instant_to_ntz(dates.ntz_to_instant(df.moment))) == [
        DST_GAP_TIMESTAMP
    ]
    assert values(df, dates.hour_start(df.moment)) == [datetime(2021, 9, 5)]
    assert values(df, dates.micros_between(df.moment, next_noon)) == [
        11.5 * 3600 * 10**6
    ]


def test_weeks_start_on_monday(spark):
    sunday_and_monday = make_df(
        spark, "day date", [(date(2021, 3, 7),), (date(2021, 3, 8),)]
    )
    week_starts = values(sunday_and_monday, dates.week_start("day"))
    assert week_starts == [date(2021, 3, 1), date(2021, 3, 8)]
