"""Tests for ranked search with presence masks against a brute-force BM25 reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sheetmill.llm import lexical_search, search_index
from sheetmill.llm.jobs import (
    index_documents,
    search_benchmark_items,
    search_indexed_documents,
)
from sheetmill.llm.lexical_search import search
from sheetmill.llm.presence_masks import PostingsBlock, TopK, Query
from tests.llm.support import make_corpus_df, sort_rows, random_text, words
from tests.support import collect_sorted_rows


def make_items_df(spark, rows):
    return (
        make_corpus_df(spark, rows, 1)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_ranking(
    rows: list, items: list, k: int, k1: int, b: int
) -> list[tuple]:
    docs = [
        (doc_id, terms)
        for doc_id, text in rows
        if doc_id is not None and (terms := count_terms(text))
    ]
    n_terms = sum(terms.total() for _, terms in docs)
    doc_freq = Counter(term for _, terms in docs for term in terms)
    scores_by_item = {}
    for item_id, text in items:
        query_tf, scores = count_terms(text), scores_by_item.setdefault(item_id, {})
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // n_terms
            score = sum(
                query_tf[term]
                * math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
                )
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_tf.keys() & tf.keys()
            )
            scores[doc_id] = max(score, scores.get(doc_id, 0))
    return sort_rows(
        (item_id, rank, doc_id, scores[doc_id])
        for item_id, scores in scores_by_item.items()
        for rank, doc_id in enumerate(
            sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k], 1
        )
        if scores[doc_id]
    )


@pytest.mark.parametrize(
    ("k", "k1", "b", "batch_chars"), [(10, 8, 75, 10**6), (3, 0, 100, 9000)]
)
def test_search_matches_bm25_reference(spark, monkeypatch, k, k1, b, batch_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_BITS", 100_000)
    monkeypatch.setattr(lexical_search, "SLAB_BYTES", 9000)
    monkeypatch.setattr(lexical_search, "TASKS_PER_MERGE", 3)
    rng = random.Random(21)
    vocabulary = words(rng, 300)

    def make_zipf_text(n_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=n_words)
        )

    duplicate_text = make_zipf_text(12)
    texts = [make_zipf_text(rng.randint(1, 150)) for _ in range(900)] + [
        duplicate_text
    ] * 40
    texts += [
        None,
        "",
        " .,\0_",
        "Éa ÉA éa x_Y\x7fz 4²\xa0b",
        f"{make_zipf_text(100_000)} needle",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, duplicate_text),
        (2000, "x"),
        *[(2000, "x y")] * 2,
    ]
    items = [
        *enumerate(make_zipf_text(rng.randint(1, 30)) for _ in range(12)),
        *[(20, duplicate_text)] * 2,
        (21, "NEEDLE needle"),
        (22, "Éa 4²\xa0B"),
        (23, "y"),
        (23, "x x"),
        (None, "z"),
        (24, None),
        (25, "..."),
        (26, "unheard"),
        (27, make_zipf_text(2000) + " " + random_text(rng, 500)),
    ]
    hits_df = search(
        make_corpus_df(spark, rows), make_items_df(spark, items), k, k1, b, batch_chars
    )
    assert collect_sorted_rows(hits_df) == reference_bm25_ranking(rows, items, k, k1, b)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "a")], [(1, "!")])],
)
def test_empty_corpus_or_query_returns_no_hits(spark, rows, items):
    hits_df = search(make_corpus_df(spark, rows), make_items_df(spark, items))
    assert (hits_df.columns, hits_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


@pytest.fixture(scope="module")
def impacts() -> np.ndarray:
    rng = np.random.default_rng(22)
    has_term = rng.random((5000, 12)) < np.geomspace(0.01, 0.9, 12)
    return has_term * rng.integers(80, 100, has_term.shape)


def make_block(impacts: np.ndarray) -> PostingsBlock:
    return PostingsBlock(
        np.arange(len(impacts)), *impacts.nonzero(), impacts[impacts > 0]
    )


def test_groups_documents_by_mask_with_score_upper_bounds(impacts):
    term_bounds = 1 << np.arange(12)
    masks = (impacts > 0) @ term_bounds
    groups = make_block(impacts).group_by_mask(np.arange(12), term_bounds, 1000)
    assert np.all(np.diff(groups.bounds) <= 0)
    assert len(set(groups.mask_nos)) == len(set(masks[masks >= 1000]))
    for mask_id in set(groups.mask_nos):
        group = groups.take(groups.mask_nos == mask_id)
        assert (
            group.places().tolist() == np.flatnonzero(masks == group.bounds[0]).tolist()
        )


def test_top_k_search_terminates_early(impacts):
    weights, top_k = np.arange(12, 0, -1), TopK(10)
    assert make_block(impacts).search(Query(np.arange(12), weights), top_k) < 250
    assert (
        top_k.ids.tolist()
        == np.argsort(-(impacts @ weights), kind="stable")[:10].tolist()
    )


def test_incremental_index_matches_bm25_reference(spark, out, monkeypatch):
    monkeypatch.setattr(search_index, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(search_index, "N_SHELVES", 5)
    rng = random.Random(23)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(300)] + [
        "same text"
    ] * 15
    texts += [None, "", "...", "Éa ÉA x_Y", f"{random_text(rng, 50_000)} needle"]
    rows = [*enumerate(texts, -5), (None, "needle"), *[(900, "x y")] * 2]
    items = [(item_id, random_text(rng, 12)) for item_id in range(8)]
    items += [
        (10, "NEEDLE"),
        (11, "same"),
        (12, "Éa y"),
        (None, "x"),
        (13, None),
        (14, "unheard"),
    ]

    search_index.add_to_index(make_corpus_df(spark, []), out)
    assert search_index.search_index(out, make_items_df(spark, items)).isEmpty()
    for batch in (rows[::2], rows[1::2]):
        search_index.add_to_index(make_corpus_df(spark, batch), out)
    hits_df = search_index.search_index(out, make_items_df(spark, items))
    assert collect_sorted_rows(hits_df) == reference_bm25_ranking(
        rows, items, 10, 8, 75
    )
    assert search_index.search_index(out, make_items_df(spark, [(1, "!")])).isEmpty()


def test_search_reads_only_partitions_for_query_terms(spark, out):
    with pytest.raises(FileNotFoundError):
        search_index.search_index(out, make_items_df(spark, []))
    search_index.add_to_index(make_corpus_df(spark, [(1, "needle")]), out)
    query_partitions = {partition.name for partition in out.glob("*/shelf=*")}
    search_index.add_to_index(make_corpus_df(spark, [(2, "hay and straw")]), out)
    # Corrupt the other partitions so that the search fails unless they are pruned.
    other_files = [
        path
        for path in out.glob("*/*/*.parquet")
        if path.parent.name not in query_partitions
    ]
    for path in other_files:
        path.write_text("spoilt")
    hits_df = search_index.search_index(out, make_items_df(spark, [(7, "needle")]))
    assert other_files and collect_sorted_rows(hits_df, "item_id", "doc_id") == [(7, 1)]


def test_indexed_search_matches_direct_search_on_sample_data(spark, sample_dir, out):
    index_documents(spark, sample_dir, index_dir=out)
    hits = collect_sorted_rows(
        search_indexed_documents(spark, sample_dir, index_dir=out)
    )
    assert hits and hits == collect_sorted_rows(
        search_benchmark_items(spark, sample_dir)
    )
