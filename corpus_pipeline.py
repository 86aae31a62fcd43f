"""Build a training mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage filters the output of the previous one. All stages process the full text, preserve the
schema and values of retained rows (including extra columns), and return empty output on empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sheetmill.execution import materialize, repartition_if_small
from sheetmill.llm.corpus import read_corpus_table
from sheetmill.llm.decontamination import drop_contaminated
from sheetmill.llm.exact_dedup import drop_exact_duplicates
from sheetmill.llm.jaccard_join import drop_near_duplicates
from sheetmill.llm.jobs import TOXICITY_THRESHOLD, learn_toxicity
from sheetmill.llm.mixing import sample_documents
from sheetmill.llm.toxicity import drop_toxic
from sheetmill.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``sf_dir``. No-op without labels."""
    return drop_toxic(
        repartition_if_small(docs), learn_toxicity(docs, sf_dir), TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Rows with no words or no id are retained."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance source, language and topic, treating null as its own category.

    Texts are weighted by word count (zero if null). Rows with the same id, including a null id,
    get the same random draw.
    """
    return sample_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
