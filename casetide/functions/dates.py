"""Date parsing and formatting for case reports.

These expressions never raise on malformed input and do not depend on the session time zone, ANSI
mode or parser policy. The report date determines whether a case is counted, so it must parse
identically in every environment.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard format, e.g. 2021-03-04T05:06:07.089. Zero padding is optional, the fraction is an
# integer number of milliseconds, and any suffix (such as a time zone or offset) is ignored.
_STANDARD_FORMAT_REGEX = (
    r"^(?!0000)\d{4}-\d\d?-\d\d?T(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.0*\d{1,3}(?!\d)"
)

_FORMAT_TOKEN_REGEXES = {
    "yyyy": r"(?!0000)(?<year>\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
}


def parse_date(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a string as a date, returning null if it is invalid.

    ``fallback_formats`` are tried in order when the string is not in the standard format.
    """
    parsed = F.when(text.rlike(_STANDARD_FORMAT_REGEX), text.try_cast("date"))
    return F.coalesce(
        parsed, *(_parse_date_with_format(text, fmt) for fmt in fallback_formats)
    )


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    parts = re.split(r"(y+|M+|d+)", fmt)
    tokens = parts[1::2]
    if sorted(token[0] for token in tokens) != ["M", "d", "y"] or set(tokens) - set(
        _FORMAT_TOKEN_REGEXES
    ):
        raise ValueError(
            f"A date layout needs yyyy, M or MM, and d or dd, once each: {fmt!r}"
        )
    pattern = (
        "^"
        + "".join(_FORMAT_TOKEN_REGEXES.get(part) or re.escape(part) for part in parts)
        + r"\z"
    )
    date_part = F.substring_index(text, " ", 1)
    reordered = F.regexp_replace(date_part, pattern, "${year}-${month}-${day}")
    return F.when(date_part.rlike(pattern), reordered.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a string in the standard format as ``timestamp_ntz``, returning null if invalid."""
    whole_seconds = F.substring_index(text, ".", 1).try_cast("timestamp_ntz")
    milliseconds = F.regexp_extract(text, r"\.0*(\d{1,3})", 1).try_cast("int")
    timestamp = F.timestamp_add("MILLISECOND", milliseconds, whole_seconds)
    return F.when(text.rlike(_STANDARD_FORMAT_REGEX), timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Format a date or timestamp in the standard format, truncated to milliseconds."""
    text = timestamp.cast("timestamp_ntz").cast("string")
    milliseconds = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(
        F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."), milliseconds
    )


def month_start(date_col: str = "fecha_reporte") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(date_col: str | Column = "fecha_reporte") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two ``timestamp_ntz`` values, unaffected by DST."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def ntz_to_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant, because watermarks accept only instants."""
    return F.timestamp_micros(epoch_micros(timestamp))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of `ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
