"""Helpers for building small test corpora in a synthetic language."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "zé", "ña", "dü"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "kept",
    "row",
    "no",
    "normal",
    "doc",
    "leaf",
    "tokens",
    "set",
    "size",
    "digest",
    "node",
    "label",
    "draw",
    "cell",
    "weight",
    "probability",
    "topic",
    "n_tokens",
    "sentences",
    "text_hash",
    "key_hash",
    "listed_id",
    "found_id",
    "bitmap_row",
    "fingerprint",
    "item_id",
)


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def make_corpus_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (``doc_id``, ``text``) rows, plus a column for each conflicting name."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    docs = spark.createDataFrame(table).repartition(n_partitions)
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int").coalesce(1)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
