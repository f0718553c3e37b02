"""Serialize cases to the topic's JSON messages and parse those messages into events."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.columns import all_of, evaluate_once
from casetide.functions.dates import instant_to_ntz, format_timestamp, parse_timestamp
from casetide.schemas import EVENT_DATE_FIELDS, EVENT_FIELDS, RAW_NAMES, source_schema

END_SENTINEL = "_end"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_payload(messages: DataFrame) -> DataFrame:
    """Decode the binary ``payload`` as a UTF-8 string."""
    return messages.withColumn("payload", F.col("payload").cast("string"))


def with_payload_object(
    messages: DataFrame, parse_array: Callable[[Column], Column]
) -> DataFrame:
    """Add ``object``: the parsed payload if it is exactly one JSON object, otherwise null.

    Spark stops reading after the first JSON value and would miss trailing content. To detect it,
    ``parse_array`` gets an array of the payload and a sentinel object, and must reach the
    `END_SENTINEL` field. That field holds a random token, which no producer can spoof.
    """
    token = uuid.uuid4().hex
    suffix = F.lit(f',{{"{END_SENTINEL}":"{token}"}}]')
    json_array = F.concat(F.lit("["), F.col("payload").cast("string"), suffix)
    is_valid = (F.size("object") == 2) & (
        F.get("object", 1)[END_SENTINEL].try_cast("string") == token
    )
    parsed = messages.withColumn("object", evaluate_once(parse_array(json_array)))
    return parsed.withColumn("object", F.when(is_valid, F.get("object", 0)))


def parse_events(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    keep_payload: bool = False,
) -> DataFrame:
    """Parse a binary or string ``payload`` into the given event fields, one row per message.

    A field with the wrong type becomes null without affecting the others. A payload that is not
    exactly one JSON object yields all nulls. Requesting fewer fields makes parsing cheaper.
    """
    schema = f"array<struct<{source_schema(fields)}, {END_SENTINEL} string>>"
    parse = partial(F.from_json, schema=schema, options=STRICT_JSON_OPTIONS)
    envelope_cols = [
        name for name in messages.columns if keep_payload or name != "payload"
    ]
    return (
        with_payload_object(messages, parse)
        .select(*envelope_cols, "object.*")
        .drop(END_SENTINEL)
    )


def is_empty_event() -> Column:
    """Return whether all fields of a fully parsed event are null, e.g. for a malformed payload."""
    return all_of(F.col(name).isNull() for name in EVENT_FIELDS)


def with_processing_time(
    events: DataFrame, timestamp: Column | None = None
) -> DataFrame:
    """Add ``processing_timestamp`` from ``timestamp``, defaulting to the micro-batch's UTC time."""
    now = instant_to_ntz(F.current_timestamp())
    return events.withColumn(
        "processing_timestamp", now if timestamp is None else timestamp
    )


def cases_to_events(raw_cases: DataFrame) -> DataFrame:
    """Project raw cases onto the event fields, formatting typed dates and leaving strings as is."""
    dtypes = dict(raw_cases.dtypes)

    def to_event_field(name: str) -> Column:
        source = name if name in dtypes else RAW_NAMES.get(name, name)
        is_typed_date = name in EVENT_DATE_FIELDS and dtypes.get(source) != "string"
        return (
            format_timestamp(F.col(source)) if is_typed_date else F.col(source)
        ).alias(name)

    return raw_cases.select(*map(to_event_field, EVENT_FIELDS))


def with_standard_dates(events: DataFrame) -> DataFrame:
    """Normalize date strings to zero-padded form with no time zone, or null if unparseable."""
    for name in EVENT_DATE_FIELDS:
        events = events.withColumn(name, evaluate_once(parse_timestamp(F.col(name))))
    return events.withColumns(
        {name: format_timestamp(F.col(name)) for name in EVENT_DATE_FIELDS}
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a binary UTF-8 JSON ``payload``, including null fields."""
    json_text = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(json_text.cast("binary").alias("payload"))
