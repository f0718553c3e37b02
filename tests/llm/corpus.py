"""Builders for small test corpora. All texts, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
SYLLABLES = "ba ke di lo mu na re si to vu xa ze".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key group size copies content digest own site lines kept spans matches cut count id "
    "start path value probability _salt _key _range odd.name"
).split()

EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\r\n ", None),
    (None, None, None),
    (None, "a text without an id", "b"),
    (9004, "ünï code \U0001f600 İ x\x1cy", "b"),
    (9005, "a row that is repeated", "b"),
    (9005, "a row that is repeated", "b"),
    (9005, "another text under a used id", "b"),
]


def prose(seed, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministically for a given ``seed``."""
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def replace_random_words(text: str, seed, n_words: int) -> str:
    """Replace ``n_words`` randomly chosen words in ``text``."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_words):
        words[pos] = rng.choice(VOCABULARY)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (id, text[, source]) with ``n_chars`` and `CONFLICTING_COLUMN_NAMES`."""
    records = [dict(zip(SCHEMA.names, (*row, "a"))) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select(
        "*", F.length("text").cast("long").alias("n_chars"), *extra_columns
    )


def check_passthrough_and_collect(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Check the schema, ``n_chars`` and passthrough columns, then return (id, text) pairs."""
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    for row in rows:
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert list(row[-len(CONFLICTING_COLUMN_NAMES) :]) == CONFLICTING_COLUMN_NAMES
    return [(row.doc_id, row.text) for row in rows]
