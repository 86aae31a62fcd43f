"""Tests for token counting against the Hugging Face ``tokenizers`` library."""

import os
import random
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetmill.llm import token_counts
from sheetmill.llm.corpus import read_corpus_table
from sheetmill.llm.jobs import DEFAULT_VOCABULARY, count_document_tokens
from sheetmill.llm.token_counts import (
    TokenCounter,
    count_merged,
    count_tokens,
    load_vocabulary,
)
from tests.llm.support import make_corpus_df, sort_rows, random_text
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "the",
    "12",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabulary(folder):
    return load_vocabulary(folder / DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary, {})


@pytest.fixture(scope="module")
def count_plainly(folder):
    tokenizer = Tokenizer.from_file(str(folder / DEFAULT_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6)).map("".join))
def test_counts_match_reference_tokenizer(counter, count_plainly, text):
    assert counter.count(text) == count_plainly(text)


def test_counts_match_reference_tokenizer_across_unicode_planes(
    counter, count_plainly, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED", 5000)
    for code_points in (range(0, 0xD800, 5), range(0xE000, sys.maxunicode, 53)):
        text = "".join(
            f"a{chr(code_point)}'s 1{chr(code_point)}  " for code_point in code_points
        )
        assert counter.count(text) == count_plainly(text)


def test_vocabulary_entry_can_encode_as_multiple_tokens():
    ranks = {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"ab", b"c"): 2}
    assert (count_merged(b"ab", ranks), count_merged(b"abc", ranks)) == (1, 2)


def test_single_token_words_skip_bpe_merging(vocabulary, monkeypatch):
    merged_words = []
    monkeypatch.setattr(
        token_counts, "count_merged", lambda word, _: merged_words.append(word) or 3
    )
    assert (
        TokenCounter(vocabulary, {}).count("The quick zébralo and the zébralo.") == 11
    )
    assert merged_words == [" zébralo".encode()]


def test_rejects_non_byte_level_vocabulary(folder):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(folder / "word_bpe_49k.json")


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, count_plainly):
    long_text = random_text(random.Random(10), 100_000)
    texts = [None, "", "<|endoftext|>", "ab" * 50_000, long_text, "\0 \U0001f30a"]
    rows = [*enumerate(texts), *[(None, "twice")] * 2]
    expected = [
        (doc_id, len((text or "").encode()), count_plainly(text))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(make_corpus_df(spark, rows), vocabulary)
    ) == sort_rows(expected)
    assert count_tokens(make_corpus_df(spark, []), vocabulary).collect() == []


def test_counts_sample_tokens_and_flags_documents_over_limit(
    spark, sample_dir, count_plainly
):
    texts = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, n_tokens := count_plainly(text), n_tokens > 512)
        for doc_id, text in texts
    ]
    counts_df = count_document_tokens(spark, sample_dir)
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "over_limit"
    ) == sort_rows(expected)
