"""Fold assignment and training data sampling for the text classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from sheetmill.execution import materialize
from sheetmill.llm.corpus import configure_arrow_batch_size, sanitize_text


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``text`` and ``label``, with at most ``max_bytes`` of text.

    Each class gets up to half of the rows, sampled by a hash of ``doc_id``. Texts are never
    truncated. Rows with a null id or a label other than 0 or 1 are dropped. Rows are deduplicated
    by id, keeping the maximum label and text, and then by text within each class.
    """
    configure_arrow_batch_size(docs.sparkSession)
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    negatives, positives = (
        valid_labels.filter(f"label = {label}").sort("draw").limit(max_rows // 2)
        for label in (0, 1)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )
    within_budget = (
        examples.groupBy(
            xxhash64("text"), "label", octet_length("text").alias("n_bytes")
        )
        .agg(F.min("draw").alias("draw"))
        .filter(col("n_bytes") <= max_bytes // 2)
        .withColumn(
            "so_far", F.sum("n_bytes").over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("so_far") <= max_bytes // 2)
    )
    return examples.join(broadcast(within_budget.select("draw")), "draw").select(
        "text", "label"
    )
