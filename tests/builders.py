"""Builders for small test inputs. All cases, ids and locations are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casetide.schemas import (
    CLEAN_COLUMNS,
    EVENT_FIELDS,
    MESSAGE_SCHEMA,
    RAW_COLUMNS,
    RAW_NAMES,
    RAW_SCHEMA,
    clean_schema,
)
from casetide.sources.tables import INPUT_SCHEMAS, input_path

FIRST_MONDAY = date(2021, 3, 1)
DEFAULT_ARRIVAL_TIME = datetime(2022, 7, 4, 12)
HEADER = ",".join(RAW_COLUMNS)
CLEAN_SCHEMA = clean_schema(CLEAN_COLUMNS)
EXTRACT_SCHEMA = (
    f"exported_at timestamp_ntz, file_id bigint, line_no bigint, {CLEAN_SCHEMA}"
)

_ARROW_TYPES = {
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date ``number`` days after `FIRST_MONDAY`."""
    return FIRST_MONDAY + timedelta(days=number)


def minute(number: float, microseconds: int = 0) -> datetime:
    """Return the timestamp ``number`` minutes after `DEFAULT_ARRIVAL_TIME`."""
    return DEFAULT_ARRIVAL_TIME + timedelta(minutes=number, microseconds=microseconds)


def format_report_date(value: date | datetime) -> str:
    """Format a date or timestamp as it appears in case reports."""
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds")
    return f"{value}T00:00:00.000"


def raw_case(**changes) -> dict:
    """Build a default raw case record, with ``changes`` as overrides."""
    defaults = {
        "fecha_reporte_web": format_report_date(day(3)),
        "id_de_caso": "1",
        "departamento": "05",
        "departamento_nom": "NORTE",
        "ciudad_municipio": "05001",
        "ciudad_municipio_nom": "ALTO",
        "edad": 40,
        "unidad_medida": 1,
        "sexo": "F",
        "fuente_tipo_contagio": "En estudio",
        "ubicacion": "Casa",
        "estado": "Leve",
        "recuperado": "Activo",
    }
    return dict.fromkeys(RAW_COLUMNS) | defaults | changes


def make_clean_case(**changes) -> dict:
    """Build the cleaned version of `raw_case`, with ``changes`` as overrides."""
    defaults = {
        "fecha_reporte": day(3),
        "id_de_caso": "1",
        "cod_departamento": "05",
        "departamento": "NORTE",
        "ciudad_municipio": "05001",
        "municipio": "ALTO",
        "sexo": "F",
        "tipo_contagio": "En Estudio",
        "ubicacion": "Casa",
        "estado": "Leve",
        "recuperado": "Activo",
        "edad_anios": 40.0,
    }
    return dict.fromkeys(CLEAN_COLUMNS) | defaults | changes


def event(**changes) -> dict:
    """Build an event from `raw_case`, with ``changes`` as overrides."""
    raw = raw_case()
    return {
        name: raw[name if name in raw else RAW_NAMES[name]] for name in EVENT_FIELDS
    } | changes


def payload(**changes) -> bytes:
    """Serialize an `event` as a JSON message payload."""
    return json.dumps(event(**changes)).encode()


def messages(
    arrivals: Iterable[tuple[datetime, bytes | None]], partition: int = 0
) -> list[dict]:
    """Convert (arrival time, payload) pairs to consecutive messages in one topic partition."""
    return [
        {
            "topic_partition": partition,
            "topic_offset": offset,
            "arrived_at": ts,
            "payload": body,
        }
        for offset, (ts, body) in enumerate(arrivals)
    ]


def make_csv_line(**changes) -> str:
    """Serialize a `raw_case` as one line of a CSV extract."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(raw_case(**changes).values())
    return buffer.getvalue()


def make_file_lines(
    file_id: int, lines: Iterable[str], exported_at: datetime = DEFAULT_ARRIVAL_TIME
) -> list[dict]:
    """Convert the lines of one extract file to archive rows."""
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "exported_at": exported_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def municipality(
    code: str, name: str = "ALTO", department: str = "NORTE", x=0.0, y=0.0
) -> tuple:
    """Build a municipality reference row. ``code`` is prefixed with the department code."""
    return code, name, code[:2], department, x, y


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from dict or tuple rows. ``schema`` must be flat."""
    fields = [field.split() for field in schema.split(",")]
    pa_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(pa_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dict or tuple rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw cases."""
    return make_df(spark, RAW_SCHEMA, rows)


def make_clean_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of cleaned cases."""
    return make_df(spark, CLEAN_SCHEMA, rows)


def make_message_df(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    """Create a DataFrame with one message per payload, all arriving at `DEFAULT_ARRIVAL_TIME`."""
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        messages((DEFAULT_ARRIVAL_TIME, body) for body in payloads),
    )


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, INPUT_SCHEMAS[name], rows)


def write_data_folder(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), input_path(data_dir, name)
        )
    return str(data_dir)
