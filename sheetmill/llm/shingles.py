"""Word shingle sets, and per-document counts of the shingles shared with other documents.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields
one shingle, and a text without words yields none. Each shingle is represented by a 64-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from sheetmill.execution import source_bytes, repartition_if_small
from sheetmill.llm.arrays import (
    distinct,
    find,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix_hash64,
    slice_by_size,
    to_list_array,
)
from sheetmill.llm.corpus import configure_arrow_batch_size, sanitize_text

SLAB_BYTES = 5 << 20
BUCKET_BYTES = 8 << 20
_UNKNOWN_BYTES = 1 << 62

_COUNTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "n_shared": pa.int64()}
)
_KEY_BATCH_SCHEMA = pa.schema(
    {
        "keys": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int64()),
        "n_keys": pa.list_(pa.int32()),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    [("bucket", pa.int64()), *_KEY_BATCH_SCHEMA, *_COUNTS_SCHEMA]
)
_SHARD_COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int64(), **dict.fromkeys(_COUNTS_SCHEMA.names, pa.list_(pa.int64()))}
)


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct shingle hashes of a non-null text as a sorted array."""

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        sets = [hash_shingles(texts[chunk], width) for chunk in _chunk_texts(texts)]
        return pa.concat_arrays(
            [to_list_array(values, lengths_to_offsets(sizes)) for values, sizes in sets]
        )

    return shingles(text)


def count_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return ``n_shingles`` and ``n_shared`` for each ``doc_id``.

    ``n_shared`` is an upper bound on the number of shingles that also occur in another row.

    This is the only step that shuffles every shingle, so they are truncated to 32-bit keys and
    packed into one row per text chunk and hash bucket. Collisions can only increase ``n_shared``.
    A shingle that repeats within a chunk is counted map-side and emitted once, so frequent shingles
    do not skew a bucket. Each bucket's results are also packed, into one row per document shard.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    n_bytes = source_bytes(texts)
    if n_bytes >= _UNKNOWN_BYTES:
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // BUCKET_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_texts(batch["text"]):
                shingles, sizes = hash_shingles(batch["text"][chunk], width)
                yield from _build_messages(
                    batch["doc_id"][chunk].to_numpy(), shingles, sizes, n_buckets
                )

    def reduce_bucket(messages: pa.Table) -> pa.Table:
        return _pack_by_shard(_count_shared_in_bucket(messages), n_buckets)

    return (
        repartition_if_small(texts.where("doc_id IS NOT NULL"))
        # A retried task must produce the same chunks, as reducers may read from either attempt.
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_messages, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, from_arrow_schema(_SHARD_COUNTS_SCHEMA))
        .groupBy("shard")
        .applyInArrow(_sum_shard_counts, from_arrow_schema(_COUNTS_SCHEMA))
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    word_hashes, n_words = _hash_words(texts)
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes

    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = mix_hash64(hashes + padded[shift : shift + len(hashes)])
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    shingles = hashes[concat_ranges(offsets[:-1], n_shingles)].view(np.int64)

    for doc_shingles in np.split(shingles, np.cumsum(n_shingles)):
        doc_shingles.sort()
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    run_starts = find_run_starts(doc_indices, shingles)
    return shingles[run_starts], np.bincount(
        doc_indices[run_starts], minlength=len(texts)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    unique_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    n_words = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return hashes[encoded.indices.to_numpy()[is_word]], n_words


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLAB_BYTES)


def _build_messages(
    ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's partial counts, then its keys packed by bucket.

    Keys that were already counted within the chunk have a null owner.
    """
    n_docs = len(ids)
    doc_indices = np.repeat(np.arange(n_docs), sizes)
    sorted_shingles = np.sort(shingles)
    duplicates = distinct(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    )
    is_unique = find(duplicates, shingles) < 0
    n_shared = np.bincount(doc_indices[~is_unique], minlength=n_docs)
    yield _build_message(
        bucket=ids % n_buckets, doc_id=ids, n_shingles=sizes, n_shared=n_shared
    )

    hashes = np.concatenate([shingles[is_unique], duplicates])
    doc_indices = np.concatenate(
        [doc_indices[is_unique], np.full(len(duplicates), n_docs)]
    )
    buckets = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    hashes = hashes[order]
    doc_indices = doc_indices[order]
    buckets = buckets[order]
    run_offsets = np.append(find_run_starts(buckets, doc_indices), len(hashes))
    bucket_offsets = np.append(
        find_run_starts(buckets[run_offsets[:-1]]), len(run_offsets) - 1
    )
    owner_ids = pa.array([*ids, None], pa.int64()).take(doc_indices[run_offsets[:-1]])
    yield _build_message(
        bucket=buckets[run_offsets[bucket_offsets[:-1]]].astype(np.int64),
        keys=to_list_array(hashes.astype(np.int32), run_offsets[bucket_offsets]),
        owners=to_list_array(owner_ids, bucket_offsets),
        n_keys=to_list_array(np.diff(run_offsets).astype(np.int32), bucket_offsets),
    )


def _build_message(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["bucket"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_MESSAGE_SCHEMA)


def _count_shared_in_bucket(messages: pa.Table) -> pa.Table:
    """Count each document's keys that repeat in the bucket, and pass through map-side counts."""
    keys, owners, n_keys = (
        pc.list_flatten(messages[name]) for name in _KEY_BATCH_SCHEMA.names
    )
    entries = keys.to_numpy().astype(np.int64) << 32
    entries |= np.repeat(np.arange(len(owners), dtype=np.int32), n_keys.to_numpy())
    entries.sort()
    matches_next = np.diff(entries >> 32) == 0
    is_shared = np.zeros(len(entries), bool)
    is_shared[1:] |= matches_next
    is_shared[:-1] |= matches_next
    n_shared = np.bincount(entries[is_shared].astype(np.int32), minlength=len(owners))
    bucket_counts = pa.table(
        [owners, pa.nulls(len(owners), pa.int64()), n_shared], schema=_COUNTS_SCHEMA
    )
    counts = pa.concat_tables(
        [bucket_counts.filter(n_shared > 0), messages.select(_COUNTS_SCHEMA.names)]
    )
    return counts.filter(pc.is_valid(counts["doc_id"]))


def _pack_by_shard(counts: pa.Table, n_shards: int) -> pa.Table:
    hashes = mix_hash64(counts["doc_id"].to_numpy().view(np.uint64))
    sharded = counts.append_column(
        "shard", pa.array((hashes % n_shards).astype(np.int64))
    )
    packed = sharded.group_by("shard", use_threads=False).aggregate(
        [(name, "list") for name in _COUNTS_SCHEMA.names]
    )
    return packed.rename_columns(_SHARD_COUNTS_SCHEMA.names)


def _sum_shard_counts(replies: pa.Table) -> pa.Table:
    counts = pa.table(
        {name: pc.list_flatten(replies[name]) for name in _COUNTS_SCHEMA.names}
    )
    totals = counts.group_by("doc_id", use_threads=False).aggregate(
        [("n_shingles", "max"), ("n_shared", "sum")]
    )
    return totals.rename_columns(_COUNTS_SCHEMA.names)
