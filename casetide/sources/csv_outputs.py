"""Write CSV outputs with headers that round-trip without data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quotes inside a quoted field are escaped by doubling them.
_SHARED_OPTIONS = {"escape": '"', "header": "true", "lineSep": "\n"}

# Spark trims values on CSV write by default, which would conflate padded and unpadded names.
_WRITE_OPTIONS = {
    **_SHARED_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and an empty string as "". The reader distinguishes them only
# if nullValue is non-empty, so use a code point that Unicode never assigns.
_READ_OPTIONS = {**_SHARED_OPTIONS, "multiLine": "true", "nullValue": "￿"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files, including headers, and return the data read back."""
    df.write.options(**_WRITE_OPTIONS).csv(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).options(**_READ_OPTIONS).csv(path)


def store_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write a small, sorted report as a single CSV file, overwriting any existing output.

    Returns the stored rows with ``row_no``, their 1-based position in the file.
    """
    stored_df = write_csv(report.coalesce(1), path)
    return stored_df.withColumn(
        "row_no", (F.monotonically_increasing_id() + 1).cast("int")
    )
