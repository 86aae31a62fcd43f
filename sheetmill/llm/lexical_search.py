"""Exact BM25 top-k search over all documents for a set of query items, with integer scores.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be the
number of documents with at least one term, L their total term count, n a document's term count, df
a term's document frequency, and tf its frequency in that document. Using floor division,

    weight = floor(1000 * ln((2N + 2) / (2df + 1)))
    norm   = 100 - b + b * n * N / L
    impact = 1,000,000,000 * tf / (1000 * tf + k1 * norm)

and the score is the sum of weight * impact over the query's terms, including repeats.

Queries are broadcast in batches of bounded size. For each batch, one pass over the documents
materializes the frequencies of the batch's terms. Each task then searches its partition of those
postings using presence bitmasks, and only the top-k documents per task and query are shuffled, so
frequent terms do not become hot keys.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, spark_partition_id

from sheetmill import storage
from sheetmill.execution import materialize, repartition_if_small
from sheetmill.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    slice_by_size,
    to_list_array,
)
from sheetmill.llm.corpus import (
    iter_item_batches,
    configure_arrow_batch_size,
    sanitize_text,
)
from sheetmill.llm.presence_masks import WORD_BITS, PostingsBlock, TopK, Query

BATCH_CHARS = 1 << 22
SLAB_BYTES = 4 << 20
BLOCK_BITS = 1 << 27
TASKS_PER_MERGE = 1024
POSTINGS_SCHEMA = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        code if code > 127 or chr(code).isalnum() else ord(" ")
        for code in bytes(range(256)).lower()
    ],
    np.uint8,
)


class _Scorer(NamedTuple):
    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def impacts(
        self, doc_lengths: np.ndarray, places: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute BM25 impacts from term frequencies (``counts``) and document indices (``places``)."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.n_docs) // self.n_terms
        )
        norms = 100 - self.b_percent + relative_lengths.astype(np.int64)
        return (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms[places])
        )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    batch_chars: int = BATCH_CHARS,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Ties are broken by ascending ``doc_id``, and documents scoring 0 are omitted. Documents and items
    are never truncated; those that are null or have no terms match nothing. Duplicate rows count
    toward the corpus statistics, but each ``doc_id`` appears once per item, with its highest score.
    Likewise, items with the same id, or with a null id, share one ranking. Documents with a null id
    are dropped and extra columns are ignored. The result is empty if either input is empty.
    """

    def build_postings(vocabulary: Broadcast) -> DataFrame:
        return get_searchable_texts(docs).mapInArrow(
            partial(_build_postings, vocabulary), POSTINGS_SCHEMA
        )

    return rank_postings(build_postings, items, k, k1_tenths, b_percent, batch_chars)


def get_searchable_texts(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return repartition_if_small(texts.filter("doc_id IS NOT NULL"))


def rank_postings(
    get_postings: Callable[[Broadcast], DataFrame],
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    batch_chars: int = BATCH_CHARS,
) -> DataFrame:
    """Rank documents like ``search``, using the postings supplied by ``get_postings``.

    ``get_postings`` takes a broadcast array of terms and returns a ``POSTINGS_SCHEMA`` row for
    every document.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("needs k >= 1, k1_tenths >= 0 and b_percent from 0 to 100")
    spark = items.sparkSession
    scratch_dir = storage.create_scratch_folder(items.sparkSession)
    configure_arrow_batch_size(spark)

    for batch in iter_item_batches(items, batch_chars):
        item_ids, item_texts = zip(*batch)
        item_texts = pa.array(item_texts, pa.string())
        vocabulary = spark.sparkContext.broadcast(
            pc.unique(tokenize_texts(item_texts)[0])
        )
        postings = materialize(get_postings(vocabulary))
        corpus_stats = postings.selectExpr(
            "count_if(n_terms > 0)", "sum(n_terms)"
        ).first()
        scorer = _Scorer(*corpus_stats, k1_tenths, b_percent)
        weights = _compute_term_weights(postings, len(vocabulary.value), scorer.n_docs)
        # Broadcast plain tuples: executors without this library cannot unpickle its classes.
        query_tuples = list(
            map(tuple, _build_queries(item_texts, vocabulary.value, weights))
        )
        queries = spark.sparkContext.broadcast((item_ids, query_tuples))
        hits = repartition_if_small(postings).mapInArrow(
            partial(_find_partition_top_k, queries, scorer, k), _HITS_SCHEMA
        )
        merge_group = floor(spark_partition_id() / TASKS_PER_MERGE)
        merged_hits = _rank_hits(
            hits.withColumn("merge_no", merge_group), k, "merge_no"
        )
        merged_hits.drop("rank").write.parquet(scratch_dir, mode="append")
        vocabulary.destroy()
        queries.destroy()
    return _rank_hits(spark.read.schema(_HITS_SCHEMA).parquet(scratch_dir), k)


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in order, and the term count of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    normalized_buffer = pa.py_buffer(
        _BYTE_NORMALIZATION_TABLE.take(np.frombuffer(data_buffer or b"", np.uint8))
    )
    normalized_texts = pa.LargeStringArray.from_buffers(
        len(texts), offsets, normalized_buffer, offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(normalized_texts)
    is_term = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_term), np.diff(
        lengths_to_offsets(is_term)[tokens.offsets.to_numpy()]
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's total term count, its in-vocabulary term ids and their frequencies."""
    terms, lengths = tokenize_texts(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys = (np.repeat(np.arange(len(texts)) << 32, lengths) | term_ids)[term_ids >= 0]
    keys.sort()
    run_starts = find_run_starts(keys)
    offsets = np.searchsorted(keys[run_starts], np.arange(len(texts) + 1) << 32)
    columns = keys[run_starts], np.diff(run_starts, append=len(keys))
    return lengths, *(
        to_list_array(column.astype(np.int32), offsets) for column in columns
    )


def _build_postings(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLAB_BYTES
        ):
            columns = [
                batch["doc_id"][row_slice],
                *_count_terms(batch["text"][row_slice], vocabulary.value),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_terms", "terms", "counts"])


def _compute_term_weights(
    postings: DataFrame, vocabulary_size: int, n_docs: int
) -> np.ndarray:
    """Compute each vocabulary term's IDF weight. The query batch size bounds the rows collected."""
    weights = np.zeros(vocabulary_size, np.int64)
    for term_id, doc_freq in (
        postings.selectExpr("explode(terms) AS term").groupBy("term").count().collect()
    ):
        weights[term_id] = math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )
    return weights


def _build_queries(
    texts: pa.Array, vocabulary: pa.Array, weights: np.ndarray
) -> Iterator[Query]:
    for terms, term_freqs in zip(*_count_terms(texts, vocabulary)[1:]):
        term_ids = terms.values.to_numpy()
        yield Query(term_ids, weights[term_ids] * term_freqs.values.to_numpy())


def _find_partition_top_k(
    queries: Broadcast, scoring: _Scorer, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``k`` documents for each query.

    Hits from earlier blocks raise the score threshold used to prune later blocks.
    """
    item_ids, query_tuples = queries.value
    query_list = list(map(Query._make, query_tuples))
    top_k_per_query = [TopK(k) for _ in query_list]
    for batch in batches:
        for block in _iter_posting_blocks(batch, scoring):
            for query, top_k in zip(query_list, top_k_per_query):
                block.search(query, top_k)
    query_indices = np.repeat(
        np.arange(len(query_list)), [len(top_k.ids) for top_k in top_k_per_query]
    )
    hit_columns = map(
        np.concatenate, zip(*((top_k.ids, top_k.scores) for top_k in top_k_per_query))
    )
    columns = [pa.array(item_ids, pa.int64()).take(query_indices), *hit_columns]
    yield pa.record_batch(columns, ["item_id", "doc_id", "score"])


def _iter_posting_blocks(
    postings: pa.RecordBatch, scoring: _Scorer
) -> Iterator[PostingsBlock]:
    """Split postings into document blocks sized so that all term bitmaps fit in ``BLOCK_BITS``."""
    n_distinct_terms = len(pc.unique(postings["terms"].flatten()))
    docs_per_block = max(BLOCK_BITS // max(n_distinct_terms, 1), WORD_BITS)
    for start in range(0, len(postings), docs_per_block):
        doc_ids, doc_lengths, terms, counts = postings.slice(
            start, docs_per_block
        ).columns
        doc_indices = np.repeat(
            np.arange(len(doc_ids)), terms.value_lengths().to_numpy()
        )
        if len(doc_indices):
            counts = counts.flatten().to_numpy().astype(np.int64)
            impacts = scoring.impacts(doc_lengths.to_numpy(), doc_indices, counts)
            yield PostingsBlock(
                doc_ids.to_numpy(), doc_indices, terms.flatten().to_numpy(), impacts
            )


def _rank_hits(hits: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    partition_keys = ["item_id", *extra_keys]
    max_scores = (
        hits.repartition(*partition_keys)
        .groupBy(*partition_keys, "doc_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(desc("score"), "doc_id")
    )
    return max_scores.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )
