"""Tests for counting quotient filters, and for exact deduplication against a group-by reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from sheetmill.llm.quotient_filter import CountingQuotientFilter
from tests.llm.support import make_corpus_df, sort_rows, random_text
from tests.support import collect_sorted_rows


def build_quotient_filter(
    counts: dict[int, int], n_bits: int
) -> CountingQuotientFilter:
    fingerprints, frequencies = (
        np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
    )
    return CountingQuotientFilter.build(fingerprints, frequencies, n_bits)


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 3, 6, 12, 60]))
def test_serialized_filters_of_any_size_merge_losslessly(data, n_bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**n_bits - 1), st.integers(1, 10**12), max_size=40
    )
    partitions = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    serialized = [
        build_quotient_filter(counts, n_bits).to_bytes() for counts in partitions
    ]
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized), n_bits
    )
    assert list(zip(*merged.items())) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


def test_filter_stores_remainders_instead_of_full_fingerprints():
    fingerprints = dict.fromkeys(random.Random(1).sample(range(2**24), 15_000), 1)
    assert 8 * len(build_quotient_filter(fingerprints, 24).to_bytes()) < 15 * len(
        fingerprints
    )


def test_returns_only_duplicate_fingerprints(spark):
    ids_df = spark.range(3000, numPartitions=5)
    fingerprints_df = ids_df.selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 ELSE id % 2994 END AS fingerprint"
    )
    assert collect_sorted_rows(find_duplicate_fingerprints(fingerprints_df, 12, 3)) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (5,),
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    long_text = random_text(rng, 150_000)
    edge_cases = [
        "a b",
        "a \t\r\n b",
        "a\x0b\x0cb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        None,
        "",
        " ",
        "\n\n",
        long_text,
        long_text.replace(" ", "\n"),
        long_text + ".",
    ]
    texts = edge_cases + ["hot"] * 150 + [random_text(rng, 1) for _ in range(300)]
    return [
        *enumerate(texts),
        *[(900, "twice")] * 2,
        *[(None, "no id")] * 2,
        (None, "a b"),
        (None, "alone"),
        (1, "another text with a taken id"),
        (-5, "hot"),
    ]


def reference_mark_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    marked_rows = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        marked_rows += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    return sort_rows(marked_rows)


@pytest.mark.parametrize(
    "remainder_bits", [10, -2], ids=["rare collisions", "all collide"]
)
def test_mark_duplicates_matches_reference(spark, rows, remainder_bits):
    assert collect_sorted_rows(
        mark_exact_duplicates(make_corpus_df(spark, rows), remainder_bits)
    ) == reference_mark_duplicates(rows)


def test_drop_duplicates_keeps_canonical_rows_with_all_columns(spark, rows):
    docs_df = make_corpus_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    actual = collect_sorted_rows(deduped_df, "doc_id", "text", "row")
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[0] for row in actual) == Counter(
        marked_row[0] for marked_row in reference_mark_duplicates(rows) if marked_row[3]
    )
    assert set(actual) <= {(*row, "mine") for row in rows}


def test_mark_duplicates_handles_empty_input(spark):
    assert mark_exact_duplicates(make_corpus_df(spark, [])).isEmpty()
