"""Exact deduplication using counting quotient filters.

Each partition counts short fingerprints of its texts, with one filter per fingerprint shard. The
filters are merged per shard, and full texts are compared only for documents whose fingerprint
occurs more than once. A text with a million duplicates takes just one entry in each filter.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
Null text is treated as empty. Among duplicates, the row with the smallest ``doc_id`` is kept; null
ids sort last, and only one row is kept when ids tie. An empty table gives an empty result.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from sheetmill.execution import join_skewed, materialize, repartition_if_small
from sheetmill.llm.arrays import find_run_starts
from sheetmill.llm.corpus import filter_by_ids, exclude_by_ids
from sheetmill.llm.quotient_filter import CountingQuotientFilter

SHARD_ROWS = 1 << 20
BATCHES_PER_FILTER = 256
_DIGEST_BITS = 60


def mark_exact_duplicates(docs: DataFrame, remainder_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    About one unique text in ``2 ** remainder_bits`` is a false positive, which costs a comparison
    but does not affect the result. Texts of any length are hashed and compared in full.
    """
    texts = docs.select("doc_id", "text")
    digests = _compute_digests(texts)
    candidate_ids = _find_candidate_ids(digests, remainder_bits)
    unique_rows = exclude_by_ids(digests, candidate_ids).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    candidate_rows = _group_by_normalized_text(
        filter_by_ids(texts, candidate_ids)
    ).select(
        "row.doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2("normal", 256).alias("text_sha256"),
    )
    return unique_rows.unionByName(candidate_rows)


def drop_exact_duplicates(docs: DataFrame, remainder_bits: int = 10) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    candidate_ids = _find_candidate_ids(_compute_digests(docs), remainder_bits)
    deduplicated = (
        _group_by_normalized_text(filter_by_ids(docs, candidate_ids))
        .filter("kept")
        .select("row.*")
    )
    return exclude_by_ids(docs, candidate_ids).union(deduplicated)


def normalize_text(column: str) -> Column:
    # Skip single spaces: they make up nearly all whitespace and need no replacement.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(coalesce(col(column), lit("")), whitespace_pattern, " ")


def find_duplicate_fingerprints(
    fingerprints: DataFrame, n_bits: int, shard_bits: int
) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once, sharding by their high bits."""
    low_bits = n_bits - shard_bits

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while values := [
            batch[0].to_numpy() for batch in islice(batches, BATCHES_PER_FILTER)
        ]:
            unique_values, counts = np.unique(
                np.concatenate(values), return_counts=True
            )
            shards, suffixes = np.divmod(unique_values, 1 << low_bits)
            starts = find_run_starts(shards)
            filters = [
                CountingQuotientFilter.build(*shard, low_bits).to_bytes()
                for shard in zip(
                    np.split(suffixes, starts)[1:], np.split(counts, starts)[1:]
                )
            ]
            yield pa.record_batch(
                {"shard": shards[starts], "packed": pa.array(filters, "binary")}
            )

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = map(CountingQuotientFilter.from_bytes, shard["packed"].to_pylist())
        suffixes, counts = CountingQuotientFilter.merge(filters, low_bits).items()
        return pa.table(
            {
                "fingerprint": shard["shard"][0].as_py() << low_bits
                | suffixes[counts > 1]
            }
        )

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(build_filters, "shard bigint, packed binary")
        .groupBy("shard")
        .applyInArrow(merge_filters, "fingerprint bigint")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = sha2(normalize_text("text"), 256).alias("text_sha256")
    return materialize(
        repartition_if_small(docs.select("doc_id", "text")).select("doc_id", digest)
    )


def _find_candidate_ids(digests: DataFrame, remainder_bits: int) -> DataFrame:
    """Return the ids of rows that share a fingerprint with another row."""
    n_rows = digests.count()
    n_bits = min(max(n_rows.bit_length() + remainder_bits, 1), _DIGEST_BITS)
    n_shards = max(
        n_rows // SHARD_ROWS, digests.sparkSession.sparkContext.defaultParallelism
    )
    digest_prefix = conv(substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10).cast(
        "bigint"
    )
    rows = digests.withColumn(
        "fingerprint", shiftright(digest_prefix, _DIGEST_BITS - n_bits)
    )
    duplicates = find_duplicate_fingerprints(
        rows, n_bits, min(n_shards.bit_length(), n_bits - 1)
    )
    return materialize(
        rows.join(duplicates, "fingerprint", "left_semi").select("doc_id").distinct()
    )


def _group_by_normalized_text(docs: DataFrame) -> DataFrame:
    """Group rows bytewise by normalized text (``normal``), keeping each input row as ``row``."""
    numbered = docs.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("no")
    )
    rows = materialize(numbered).withColumn("normal", normalize_text("row.text"))
    rank = struct(isnull("row.doc_id"), col("row.doc_id").alias("doc_id"), "no")
    groups = rows.groupBy("normal").agg(
        F.min(rank).alias("first"), count("*").alias("size")
    )
    return join_skewed(rows, groups, ["normal"]).selectExpr(
        "row",
        "normal",
        "first.doc_id AS keep_id",
        "size AS group_size",
        "no = first.no AS kept",
    )
