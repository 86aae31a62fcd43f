"""A persistent inverted index for ``lexical_search``, so that searches need not scan the texts.

Each task splits its documents into blocks of a few megabytes and stores one posting list per block
and term: the positions in the block of the documents containing the term, and its frequency in
each. Even a term that appears in every document therefore takes only one short row per block.
Entries are sharded by term hash into ``shelf`` partitions, and a search reads only the shards of
its query terms.

Weights and corpus statistics are computed at query time rather than stored, so documents can be
appended at any time and the results exactly match those of a full scan.
"""

import uuid
import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit
from pyspark.sql.pandas.types import from_arrow_schema

from sheetmill import storage
from sheetmill.execution import materialize
from sheetmill.llm.arrays import find_run_starts, slice_by_size, to_list_array
from sheetmill.llm.lexical_search import (
    POSTINGS_SCHEMA,
    rank_postings,
    get_searchable_texts,
    tokenize_texts,
)
from sheetmill.sinks.tables import Table, Write

BLOCK_BYTES = 4 << 20
N_SHELVES = 64
# A block's header row has a null term. It stores the ``doc_ids``, and their lengths in ``counts``.
_HEADER_SHARD = -1
_ENTRY_SCHEMA = pa.schema(
    {
        "block": pa.binary(),
        "term": pa.string(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def add_to_index(docs: DataFrame, folder: str) -> None:
    """Atomically append documents to the index in ``folder``, creating it if needed.

    Input is handled as in ``search``: texts are not truncated, null texts are treated as empty,
    extra columns are ignored, and rows without an id are dropped. Rows are not deduplicated, so a
    repeated or re-added row counts twice. An empty table adds nothing.
    """
    index = Table(docs.sparkSession, str(folder), partition_by=["shelf"])
    shard = coalesce(crc32(col("term").cast("binary")) % N_SHELVES, lit(_HEADER_SHARD))
    with storage.short_lived_scratch(docs.sparkSession):
        # A retried task generates new block ids, so materialize the entries before the shuffle.
        entries_df = materialize(
            get_searchable_texts(docs).mapInArrow(
                _build_inverted_index, from_arrow_schema(_ENTRY_SCHEMA)
            )
        )
        sharded_df = entries_df.withColumn("shelf", shard).hint("rebalance", "shelf")
        index.append(sharded_df.sortWithinPartitions("shelf", "term"))


def search_index(folder: str, items: DataFrame, **options) -> DataFrame:
    """Search the current snapshot of the index, with the same options and results as ``search``."""
    index = Table(items.sparkSession, str(folder))
    return rank_postings(
        partial(_read_postings, index, index.current()), items, **options
    )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            tokens, doc_lengths = tokenize_texts(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].to_numpy()
            block_id = uuid.uuid4().bytes
            header = {
                "block": block_id,
                "counts": doc_lengths.astype(np.int32),
                "doc_ids": doc_ids,
            }
            yield pa.RecordBatch.from_pylist([header], _ENTRY_SCHEMA)
            if len(tokens):
                yield _build_index_entries(
                    block_id, tokens.dictionary_encode(), doc_lengths
                )


def _build_index_entries(
    block: bytes, terms: pa.DictionaryArray, doc_lengths: np.ndarray
) -> pa.RecordBatch:
    n_terms = len(terms.dictionary)
    doc_positions = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    keys = np.sort(terms.indices.to_numpy().astype(np.int64) << 32 | doc_positions)
    run_starts = find_run_starts(keys)
    offsets = np.searchsorted(keys[run_starts], np.arange(n_terms + 1) << 32)
    posting_columns = keys[run_starts], np.diff(run_starts, append=len(keys))
    list_columns = (
        to_list_array(column.astype(np.int32), offsets) for column in posting_columns
    )
    key_columns = pa.repeat(block, n_terms), terms.dictionary
    return pa.record_batch(
        [*key_columns, *list_columns, pa.nulls(n_terms)], schema=_ENTRY_SCHEMA
    )


def _read_postings(index: Table, write: Write, vocabulary: Broadcast) -> DataFrame:
    """Read the postings for ``vocabulary``, whose size is bounded by one batch of query items."""
    terms = vocabulary.value.cast(pa.string())
    term_lookup = pa.table(
        {"term": terms, "term_no": np.arange(len(terms), dtype=np.int32)}
    )
    shards = {zlib.crc32(term.encode()) % N_SHELVES for term in terms.to_pylist()}
    query_terms_df = broadcast(index.spark.createDataFrame(term_lookup))
    entries_df = _read_shards(index, write, shards).join(query_terms_df, "term")
    entries_by_block = entries_df.select(
        "block", "term_no", "places", "counts"
    ).groupBy("block")
    headers_df = _read_shards(index, write, {_HEADER_SHARD}).select(
        "block", "doc_ids", "counts"
    )
    return (
        headers_df.groupBy("block")
        .cogroup(entries_by_block)
        .applyInArrow(_group_postings_by_document, POSTINGS_SCHEMA)
    )


def _read_shards(index: Table, write: Write, shards: set[int]) -> DataFrame:
    segment_dfs = (
        index.read(write._replace(folders=[folder])) for folder in write.folders
    )
    return reduce(DataFrame.union, segment_dfs).where(col("shelf").isin(shards))


def _group_postings_by_document(head: pa.Table, entries: pa.Table) -> pa.Table:
    doc_ids, doc_lengths = (
        pc.list_flatten(head[name]) for name in ("doc_ids", "counts")
    )
    doc_positions, term_freqs = (
        pc.list_flatten(entries[name]).to_numpy() for name in ("places", "counts")
    )
    term_ids = (
        entries["term_no"].take(pc.list_parent_indices(entries["places"])).to_numpy()
    )
    order = np.argsort(doc_positions)
    offsets = np.searchsorted(doc_positions[order], np.arange(len(doc_ids) + 1))
    list_columns = (
        to_list_array(column[order], offsets) for column in (term_ids, term_freqs)
    )
    column_names = ["doc_id", "n_terms", "terms", "counts"]
    return pa.table(
        [doc_ids, doc_lengths.cast(pa.int64()), *list_columns], column_names
    )
