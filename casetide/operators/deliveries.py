"""Ingestion checks: CSV file validation, topic health and reconciliation of the two sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import standardize_label
from casetide.functions.columns import (
    any_of,
    evaluate_once,
    first_matching_condition_name,
    map_lookup,
)
from casetide.functions.dates import hour_start, micros_between, parse_timestamp
from casetide.operators.events import is_empty_event, parse_events, with_payload_object
from casetide.operators.revisions import latest_cases
from casetide.operators.skew import join_lookup
from casetide.schemas import ARRIVAL_ORDER, EVENT_FIELDS, INTEGER_FIELDS, RAW_COLUMNS
from casetide.sources.case_files import (
    as_integer,
    is_expected_header,
    is_header_line,
    is_record_line,
    split_csv_line,
)

LATE_AFTER_MINUTES = 10
OFFSETS_PER_BLOCK = 250_000

# Maps Spark type names to the non-numeric JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _is_invalid_integer(name: str) -> Column:
    field = F.get("fields", RAW_COLUMNS.index(name))
    return (field != "") & as_integer(field).isNull()


def validate_case_files(lines: DataFrame) -> DataFrame:
    """Report the format errors that positional loading would silently ignore, per archived file."""
    headers = lines.filter(is_header_line()).select(
        "file_id", F.col("line_text").alias("header")
    )
    parsed_lines = join_lookup(lines, headers, ["file_id"]).withColumn(
        "fields", evaluate_once(split_csv_line(F.col("line_text")))
    )
    error_conditions = {
        "short_lines": F.size("fields") < len(RAW_COLUMNS),
        "long_lines": F.size("fields") > len(RAW_COLUMNS),
        "bad_integer_lines": any_of(
            _is_invalid_integer(name) for name in RAW_COLUMNS if name in INTEGER_FIELDS
        ),
        "repeated_headers": F.col("line_text") == F.col("header"),
    }
    return parsed_lines.groupBy("file_id").agg(
        (F.count_if(is_header_line() & is_expected_header(F.col("fields"))) > 0).alias(
            "header_ok"
        ),
        F.count_if(~is_header_line() & ~is_record_line()).alias("blank_lines"),
        F.count_if(is_record_line()).alias("data_lines"),
        *(
            F.count_if(is_record_line() & cond).alias(name)
            for name, cond in error_conditions.items()
        ),
    )


def topic_health(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Count messages, missing offsets, bytes, empty events and late reports per partition and hour.

    A topic has few partitions, so gap detection avoids a window over a whole partition. Gaps are
    found within blocks of offsets, then between blocks using each block's min and max offset.
    """
    offset = F.col("topic_offset")
    lag = micros_between(
        parse_timestamp(F.col("fecha_reporte_web")), F.col("arrived_at")
    )
    message_metrics = parse_events(
        messages.withColumn("bytes", F.octet_length("payload"))
    ).select(
        "topic_partition",
        "topic_offset",
        "bytes",
        F.floor(offset / offsets_per_block).alias("block"),
        hour_start(F.col("arrived_at")).alias("hour_start"),
        is_empty_event().alias("is_empty"),
        lag.alias("lag_micros"),
    )
    block_window = Window.partitionBy("topic_partition", "block").orderBy(offset)
    block_metrics = (
        message_metrics.withColumn("gap", offset - F.lag(offset).over(block_window) - 1)
        .groupBy("topic_partition", "block", "hour_start")
        .agg(
            F.count("*").alias("messages"),
            F.sum("gap").alias("inner_gaps"),
            F.min(F.when(F.col("gap").isNull(), offset)).alias("block_opening"),
            F.max(offset).alias("highest"),
            F.sum("bytes").alias("bytes"),
            F.count_if("is_empty").alias("empty"),
            F.count_if(F.col("lag_micros") > LATE_AFTER_MINUTES * 60_000_000).alias(
                "late"
            ),
            F.max("lag_micros").alias("lag_micros"),
        )
    )
    prior_blocks_window = (
        Window.partitionBy("topic_partition")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    boundary_gap = (
        F.col("block_opening") - F.max("highest").over(prior_blocks_window) - 1
    )
    max_lag_ms = F.max("lag_micros").cast("decimal(19, 0)") / 1000
    return (
        block_metrics.withColumn("opening_gap", boundary_gap)
        .fillna(0, ["inner_gaps", "opening_gap", "bytes"])
        .groupBy("topic_partition", "hour_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(F.col("inner_gaps") + F.col("opening_gap")).alias("missing_offsets"),
            F.sum("bytes").alias("payload_bytes"),
            F.sum("empty").alias("empty_events"),
            F.sum("late").alias("late_messages"),
            F.floor(max_lag_ms).cast("bigint").alias("max_lag_ms"),
        )
    )


def _objects_as_maps(text: Column) -> Column:
    return F.try_parse_json(text).try_cast("array<map<string, variant>>")


def _json_type(value: Column) -> Column:
    """Return the JSON type of a variant. ``integer`` means a number that fits an integer field."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    is_integer = (spark_type == "BIGINT") & value.try_cast("int").isNotNull()
    numeric_types = {"integer": is_integer, "number": spark_type.isNotNull()}
    return F.coalesce(
        map_lookup(_JSON_TYPES, spark_type),
        first_matching_condition_name(numeric_types),
    )


def payload_keys(messages: DataFrame) -> DataFrame:
    """Profile payload keys and JSON types, with first and last arrival and the parsing result.

    The parser matches fields by exact name and fails silently, so this report exposes schema drift.
    A payload that is not a single non-empty object with distinct keys is counted under a null key.
    """
    key, json_type = F.col("key"), F.col("json_type")
    error_conditions = {
        "no_keys": key.isNull(),
        "unknown_key": ~F.lower(key).isin(*EVENT_FIELDS),
        "wrong_case": ~key.isin(*EVENT_FIELDS),
        "value_lost": key.isin(*INTEGER_FIELDS) & ~json_type.isin("integer", "null"),
        "read_as_text": ~key.isin(*INTEGER_FIELDS) & ~json_type.isin("string", "null"),
    }
    return (
        with_payload_object(messages, _objects_as_maps)
        .select("arrived_at", F.explode_outer("object"))
        .groupBy("key", _json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumn(
            "verdict", first_matching_condition_name(error_conditions, otherwise="ok")
        )
    )


def reconcile_events_with_list(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Count list-only ids, topic-only ids, and matching and mismatched outcomes per department."""
    list_cases = latest_cases(cases, ["departamento", "recuperado"])
    state = F.struct(
        "departamento_nom", standardize_label("recuperado").alias("streamed_outcome")
    )
    topic_cases = (
        events.filter(F.col("id_de_caso").isNotNull())
        .groupBy("id_de_caso")
        .agg(F.max_by(state, F.struct(*ARRIVAL_ORDER)).alias("last"))
        .select("id_de_caso", "last.*")
    )
    list_outcome = F.col("recuperado")
    topic_outcome = F.col("streamed_outcome")
    return (
        list_cases.join(topic_cases, "id_de_caso", "full")
        .groupBy(F.coalesce("departamento", "departamento_nom").alias("departamento"))
        .agg(
            F.count_if(topic_outcome.isNull()).alias("list_only"),
            F.count_if(list_outcome.isNull()).alias("topic_only"),
            F.count_if(list_outcome == topic_outcome).alias("same_outcome"),
            F.count_if(list_outcome != topic_outcome).alias("other_outcome"),
        )
    )
