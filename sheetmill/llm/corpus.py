"""Corpus table schemas, and helpers for reading tables and filtering documents by id."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from sheetmill.execution import bitmap_prefilter
from sheetmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Each task holds several copies of a batch off-heap, which makes Spark's 64 MB default costly.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 << 20)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def iter_item_batches(
    items: DataFrame, max_chars: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield distinct non-empty items in batches of up to ``max_chars``, or of one longer item."""
    sanitized = items.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    batch, n_chars = [], 0
    for item_id, text in sanitized.filter("text != ''").distinct().toLocalIterator():
        if batch and n_chars + len(text) > max_chars:
            yield batch
            batch, n_chars = [], 0
        batch.append((item_id, text))
        n_chars += len(text)
    if batch:
        yield batch


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, using a null-safe semi join."""
    return _join_ids(bitmap_prefilter(docs, ids, "doc_id"), ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``: the complement of ``filter_by_ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = ids.select(col("doc_id").alias("listed_id"))
    return docs.join(join_keys, col("doc_id").eqNullSafe(join_keys["listed_id"]), how)
