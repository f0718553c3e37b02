"""Helpers for building document keys and joining results back to the source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.operators.skew import join_lookup

WORD = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def whole_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def document_key() -> Column:
    """Build the ``key`` struct from the id and text hash. It is never null, so it always joins."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(whole_text()).alias("content")).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each row."""
    return docs.select(document_key(), whole_text().alias("text"))


def attach(
    docs: DataFrame, lookup: DataFrame, join_keys: Sequence[Column], how: str
) -> DataFrame:
    """Join ``lookup`` to the documents on the named expressions in ``join_keys``.

    The original document columns are packed into the ``row`` struct to avoid name collisions.
    """
    packed_df = docs.select(F.struct("*").alias("row"), *join_keys)
    return join_lookup(packed_df, lookup, packed_df.columns[1:], how)


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row``, replacing its text and updating ``n_chars`` if that column exists.

    Rows whose text is null or unchanged are returned as is.
    """
    row = F.col("row")
    schema = packed_df.schema["row"].dataType
    updated = row.withField("text", F.col("text"))
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", F.length("text").cast(schema["n_chars"].dataType)
        )
    result = F.when(row["text"] != F.col("text"), updated).otherwise(row)
    return (
        packed_df.select("row", text.alias("text"))
        .select(result.alias("row"))
        .select("row.*")
    )
