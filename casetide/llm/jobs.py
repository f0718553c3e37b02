"""Predefined jobs that run the corpus operators on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars). Some jobs also need
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) or ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.columns import any_of
from casetide.llm import toxicity
from casetide.llm.decontamination import find_contamination
from casetide.llm.html_extraction import extract_main_text
from casetide.llm.jaccard_join import similar_groups
from casetide.llm.line_dedup import report_boilerplate
from casetide.llm.mixing import plan_mix, rotating_weights
from casetide.llm.personal_data import PATTERNS, find_personal_data
from casetide.llm.spans import let
from casetide.llm.substring_dedup import report_repeats
from casetide.sources.tables import input_path

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(input_path(data_dir, name))


def train_toxicity_chain(
    docs: DataFrame, labels: DataFrame
) -> dict[str, toxicity.CategoryModel]:
    """Train a classifier chain on labelled documents: abuse categories, then overall toxicity."""
    return toxicity.train_chain(docs, labels, ["toxic"], toxicity.ABUSE_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix the same size as the corpus and report the words sampled per document."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, rotating_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the removed lines."""
    return report_boilerplate(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled documents, then score all documents for toxicity and abuse categories."""
    docs = read_table(spark, data_dir, "documents")
    chain = train_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, chain)


def _normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Most texts skip the slower regex."""

    def collapse_whitespace(line: Column) -> Column:
        needs_regex = any_of(
            line.contains(whitespace) for whitespace in ("  ", *"\t\v\f\r")
        )
        return F.when(
            needs_regex, F.regexp_replace(line, r"\s\s+|[\t-\r]", " ")
        ).otherwise(line)

    return F.trim(let(F.replace(text, F.lit("\n"), F.lit(" ")), collapse_whitespace))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier text and hash the remaining text."""
    report = report_repeats(read_table(spark, data_dir, "documents"))
    digest = F.sha2(_normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return report.select("doc_id", "n_words", "n_removed", digest)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    return similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts and the spans of its PII and disclosing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and near-exact matches of benchmark items in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)
