"""Read CSV extracts of the case list from files or from an archive with one row per line.

Both sources use the same line parser. Fields map to columns by position. Invalid integers become
null, short lines are padded and extra fields are dropped, so malformed fields never drop a record.

Spark's CSV reader is not used: it skips tab-only lines, treats a bare carriage return as a line
ending, and fails on lines that exceed its configured width limit.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions.columns import evaluate_once
from casetide.functions.text import is_blank
from casetide.schemas import FILE_ORDER, INTEGER_FIELDS, RAW_COLUMNS

LINES_PER_RESTORED_FILE = 100_000

_FILE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Matches a field and its comma. Possessive quantifiers keep matching linear on very long fields.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^,]*+)),'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, leaving any extra fields in one trailing element."""
    max_fields = len(RAW_COLUMNS) + 1
    delimited = F.regexp_replace(F.concat(line, F.lit(",")), _FIELD_PATTERN, "$1$2\n")
    unquoted = F.replace(
        F.regexp_replace(delimited, r"\n\z", ""), F.lit('""'), F.lit('"')
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n", max_fields)).otherwise(
        F.split(line, ",", max_fields)
    )


def as_integer(field: Column) -> Column:
    """Cast optionally signed ASCII digits to a 32-bit integer; null if invalid or out of range."""
    return F.when(field.rlike(r"^[+-]?[0-9]+\z"), field.try_cast("int"))


def is_expected_header(fields: Column) -> Column:
    """Check whether the fields match the raw column names in order, ignoring case."""
    return F.lower(F.array_join(fields, "\n")) == "\n".join(RAW_COLUMNS)


def _parse_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    def parse_field(position: int, name: str) -> Column:
        field = F.get("fields", position)
        value = (
            as_integer(field) if name in INTEGER_FIELDS else F.when(field != "", field)
        )
        return value.alias(name)

    fields_df = lines.select(
        *passthrough_cols,
        evaluate_once(split_csv_line(F.col("line_text"))).alias("fields"),
    )
    return fields_df.select(
        *passthrough_cols, *(parse_field(*column) for column in enumerate(RAW_COLUMNS))
    )


def _is_first_line() -> Column:
    """Flag the first line of each file during a scan.

    Spark does not expose line numbers for text files, but a task reads lines in order. A first line
    is therefore the row where a new file's first split begins. Only the file hash is sent to Python.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = pa.nulls(1, pa.int64())
        for values in batches:
            shifted = pa.concat_arrays([previous, values])
            previous = shifted[-1:]
            yield pc.coalesce(pc.not_equal(values, shifted[:-1]), values.is_valid())

    is_first_split = F.col("_metadata.file_block_start") == 0
    file_hash = F.when(is_first_split, F.xxhash64("_metadata.file_path"))
    return differs_from_previous.asNondeterministic()(file_hash)


def _parse_files(text_df: DataFrame, check_header: bool) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    lines = text_df.select(_is_first_line().alias("is_header"), line.alias("line_text"))
    is_record = ~F.col("is_header") & ~is_blank(F.col("line_text"))
    if check_header:
        is_invalid_header = F.col("is_header") & ~is_expected_header(
            split_csv_line(F.col("line_text"))
        )
        header_error = F.raise_error(
            F.concat(F.lit("Unexpected header: "), "line_text")
        )
        is_record = F.when(is_invalid_header, header_error).otherwise(is_record)
    return _parse_records(lines.filter(is_record))


def read_cases_csv(
    spark: SparkSession, path: str, check_header: bool = False, **options: str
) -> DataFrame:
    """Read raw cases from a CSV file with a header, or recursively from a directory.

    Lines may end in LF or CRLF, and large files are read in parallel. The first line of each file
    is skipped; set ``check_header`` to fail if it is not the expected header. ``options`` are
    passed to Spark's file source.
    """
    return _parse_files(
        spark.read.options(**_FILE_OPTIONS | options).text(path), check_header
    )


def watch_cases_csv(
    spark: SparkSession, input_dir: str, check_header: bool = False, **options: str
) -> DataFrame:
    """Stream raw cases from files arriving in a directory, parsed as in `read_cases_csv`."""
    text_df = spark.readStream.options(**_FILE_OPTIONS | options).text(input_dir)
    return _parse_files(text_df, check_header)


def is_header_line() -> Column:
    """Check whether an archived line is the first line of its file."""
    return F.col("line_no") == 1


def is_record_line() -> Column:
    """Check whether an archived line is a data record (neither the header nor blank)."""
    return ~is_header_line() & ~is_blank(F.col("line_text"))


def parse_case_lines(lines: DataFrame) -> DataFrame:
    """Parse archived lines into raw cases, keeping each record's source file and line number."""
    return _parse_records(lines.filter(is_record_line()), *FILE_ORDER)


def restore_case_files(
    lines: DataFrame, output_dir: str, lines_per_file: int = LINES_PER_RESTORED_FILE
) -> None:
    """Write archived extracts to ``output_dir`` as CSV files for file-based jobs.

    Large extracts are split into several files so that no single task writes an entire extract.
    Files that lack the original header get the standard one, since readers would otherwise skip a
    record. Lines whose text ends in a carriage return are terminated with CRLF, since readers would
    otherwise strip that character.
    """
    partition_cols = ["file_id", "piece"]
    line = F.col("line_text")
    is_first = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    missing_header = F.when(is_first & ~is_header_line(), ",".join(RAW_COLUMNS))
    escaped_line = F.when(line.endswith("\r"), F.concat(line, F.lit("\r"))).otherwise(
        line
    )
    (
        lines.filter(~is_blank(line))
        .withColumn("piece", F.floor(F.col("line_no") / lines_per_file))
        .withColumn("line_text", F.concat_ws("\n", missing_header, escaped_line))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .mode("append")
        .text(output_dir)
    )
