"""Benchmark decontamination: fuzzy matching of benchmark items against documents.

Both sides are normalized to case-folded letters and digits, with one space between words. A
document matches an item if some substring is within ``error_percent`` edits per 100 characters of
the whole item. Null texts and items, and those without letters or digits, match nothing. Texts are
never truncated, other columns are ignored, and an empty table yields no matches.

Documents are searched within their partitions. Items are broadcast in blocks of bounded size, with
one pass over the documents per block.
"""

import sys
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    sort_array,
    struct,
    xxhash64,
)

from sheetmill import storage
from sheetmill.execution import repartition_if_small
from sheetmill.llm.arrays import to_code_points, slice_by_size
from sheetmill.llm.corpus import (
    iter_item_batches,
    configure_arrow_batch_size,
    sanitize_text,
)
from sheetmill.llm.edit_search import PatternIndex

BLOCK_CHARS = 1 << 21
SLAB_BYTES = 1 << 20
# An item matching at least this fraction and number of rows is likely a common phrase, not a leak.
SUSPECT_SHARE, SUSPECT_ROWS = 0.1, 100
_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, distance bigint"


def find_item_matches(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and edit ``distance`` for each row-item match.

    ``text_hash`` distinguishes rows with duplicate or null ids. Duplicate items count once. An
    item that matches a large fraction of the rows is still reported, but triggers a warning.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be between 0 and 99")
    spark = docs.sparkSession
    scratch_dir = storage.create_scratch_folder(docs.sparkSession)
    configure_arrow_batch_size(spark)
    texts = repartition_if_small(_with_text_hash(docs))
    for block in iter_item_batches(items, block_chars):
        broadcast_block = spark.sparkContext.broadcast(block)
        _search_item_block(texts, broadcast_block, error_percent).write.parquet(
            scratch_dir, mode="append"
        )
        broadcast_block.destroy()
    matches = spark.read.schema(_MATCH_SCHEMA).parquet(scratch_dir)
    top_item = count_hits_per_item(matches).sort(desc("n_rows")).first()
    if (
        top_item
        and top_item.n_rows >= SUSPECT_ROWS
        and top_item.n_rows >= SUSPECT_SHARE * docs.count()
    ):
        warnings.warn(
            f"item {top_item.item_id} is in {top_item.n_rows} rows; it may be too short"
        )
    return matches


def count_hits_per_item(matches: DataFrame) -> DataFrame:
    """Aggregate ``find_item_matches`` output into ``n_rows`` and ``least_distance`` per item."""
    aggregates = count("*").alias("n_rows"), F.min("distance").alias("least_distance")
    return matches.groupBy("item_id").agg(*aggregates)


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``least_distance`` for every row."""
    matches_per_row = (
        find_item_matches(docs, items, error_percent, block_chars)
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("least_distance"),
        )
    )
    row_keys = _with_text_hash(docs).select(struct("doc_id", "text_hash").alias("row"))
    return row_keys.join(matches_per_row, "row", "left").selectExpr(
        "row.doc_id",
        "least_distance IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "least_distance",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows that match no item, unchanged. Each row is evaluated on its text alone."""
    matches = find_item_matches(docs, items, error_percent, block_chars)
    match_keys = matches.selectExpr("doc_id AS found_id", "text_hash")
    is_same_id = col("doc_id").eqNullSafe(match_keys["found_id"])
    return docs.join(
        match_keys,
        is_same_id & (xxhash64("text") == match_keys["text_hash"]),
        "left_anti",
    )


class _Normalizer:
    def __init__(self) -> None:
        all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._is_kept = np.char.isalnum(all_chars)

    def __call__(self, text: str) -> str:
        code_points = to_code_points(text.casefold())
        keep_mask = self._is_kept.take(code_points)
        with_spaces = np.where(keep_mask, code_points, np.uint32(ord(" ")))
        keep_mask[1:] |= keep_mask[:-1].copy()
        return with_spaces[keep_mask].tobytes().decode("utf-32-le").rstrip(" ")


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
    )


def _search_item_block(
    texts: DataFrame, block: Broadcast, error_percent: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = _Normalizer()
        valid_items = [
            (item_id, pattern)
            for item_id, text in block.value
            if (pattern := normalize(text))
        ]
        if not valid_items:
            return
        item_ids = pa.array([item_id for item_id, _ in valid_items], pa.int64())
        index = PatternIndex([pattern for _, pattern in valid_items], error_percent)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLAB_BYTES
            ):
                hits = index.search(
                    [normalize(text) for text in batch["text"][row_slice].to_pylist()]
                )
                row_indices, pattern_indices, distances = np.fromiter(
                    hits, (np.int64, 3)
                ).T
                keys = batch[row_slice].drop_columns("text").take(row_indices)
                matches = keys.append_column("item_id", item_ids.take(pattern_indices))
                yield matches.append_column("distance", pa.array(distances))

    return texts.mapInArrow(search_partition, _MATCH_SCHEMA)
