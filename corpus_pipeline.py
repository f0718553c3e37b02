"""From raw documents to a training mix, in five stages.

Each stage takes the previous stage's output and returns a DataFrame with the same columns. Every
result is written to the shared directory and read back, so losing an executor requires recomputing
at most the current stage.

All stages process long texts without truncation, pass through extra columns regardless of name,
accept nulls in any column, and return empty output for empty input. Duplicate rows are treated
identically until the third stage deduplicates them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casetide.llm.decontamination import drop_contaminated
from casetide.llm.jaccard_join import drop_similar
from casetide.llm.jobs import SOURCE_WEIGHTS, read_table, train_toxicity_chain
from casetide.llm.line_dedup import drop_boilerplate
from casetide.llm.mixing import mix_sources, rotating_weights
from casetide.llm.toxicity import drop_toxic
from casetide.session import build_session
from casetide.sources import folders
from casetide.sources.tables import write_table
from casetide.workspace import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on ``sf_dir``. Keep all if it has no labels."""
    return drop_toxic(
        docs, train_toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source. All rows are kept, and null texts stay null."""
    return drop_boilerplate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, plus all rows with no words."""
    return drop_similar(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Rows with no words are dropped."""
    return mix_sources(docs, rotating_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Empty input produces empty output.

    Each stage's table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_folder(spark, "corpus")
    previous_stage = ""
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
        if previous_stage:
            folders.remove(spark, f"{work_dir}/{previous_stage}")
        previous_stage = name
    return docs


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the new Parquet table for the mix")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
