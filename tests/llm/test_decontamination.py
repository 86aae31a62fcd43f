"""Tests for pigeonhole edit-distance matching against a dynamic programming reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm import edit_search
from sheetmill.llm.decontamination import (
    drop_contaminated,
    find_item_matches,
    count_hits_per_item,
    mark_contaminated,
)
from sheetmill.llm.edit_search import PatternIndex, least_distance
from tests.llm.support import make_corpus_df, sort_rows, random_text
from tests.support import collect_sorted_rows


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (char != pattern_char),
                )
            )
    return min(row)


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert least_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_percent", [0, 1, 4, 10, 25, 60])
def test_finds_all_matches_within_edit_distance_threshold(monkeypatch, error_percent):
    monkeypatch.setattr(edit_search, "HITS_PER_STEP", 500)
    # The first and last characters have the same code point modulo 128.
    rng = random.Random(error_percent)
    alphabet = "abcd\xe1"

    def random_string(n_chars: int) -> str:
        return "".join(rng.choices(alphabet, k=n_chars))

    patterns = [random_string(n_chars) for n_chars in (1, 9, 10, 21, 40, 64, 65, 130)]
    patterns += [patterns[4], "ab" * 20]
    texts = [""] + [
        random_string(rng.choice([0, 15]))
        + apply_random_edits(
            rng,
            pattern,
            len(pattern) * error_percent // 100 + rng.randint(0, 3),
            alphabet,
        )
        + random_string(rng.choice([0, 15]))
        for pattern in patterns * 4
    ]
    expected = [
        (text_idx, pattern_idx, distance)
        for text_idx, text in enumerate(texts)
        for pattern_idx, pattern in enumerate(patterns)
        if 100 * (distance := reference_edit_distance(pattern, text))
        <= len(pattern) * error_percent
    ]
    assert sorted(PatternIndex(patterns, error_percent).search(texts)) == expected


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(9)
    first_item = random_text(rng, 30)[:99] + "x"
    second_item = random_text(rng, 25)
    item_rows = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    item_rows.append((None, "an item without id"))
    items = spark.createDataFrame(item_rows, "item_id long, text string")
    doc_rows = [
        (1, f"{random_text(rng, 150_000)} {first_item}"),
        (
            2,
            f"{second_item.upper().replace(' ', ',  ')}! {first_item[:40]}qq{first_item[40:]}",
        ),
        (3, first_item[:50] + "q" * 10 + first_item[50:]),
        (4, first_item[:50] + "q" * 11 + first_item[50:]),
        (5, first_item[:50]),
        (6, first_item[50:]),
        (7, None),
        (8, ""),
        *[(9, "An item without ID?!")] * 2,
        (None, second_item),
        (None, "clean"),
    ]
    return make_corpus_df(spark, doc_rows), items.coalesce(1)


def test_marks_documents_with_matched_items(case):
    assert collect_sorted_rows(mark_contaminated(*case)) == sort_rows(
        [
            (1, True, [1], 0),
            (2, True, [1, 2], 0),
            (3, True, [1], 10),
            *[(9, True, [], 0)] * 2,
            (None, True, [2], 0),
            *((doc_id, False, [], None) for doc_id in (4, 5, 6, 7, 8, None)),
        ]
    )


def test_drop_contaminated_preserves_clean_rows(case):
    clean_docs = drop_contaminated(*case)
    assert clean_docs.columns == case[0].columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text_hash") == [
        (doc_id, "mine") for doc_id in (4, 5, 6, 7, 8, None)
    ]


def test_finds_matches_across_multiple_item_blocks(case):
    assert collect_sorted_rows(
        find_item_matches(*case, block_chars=1), "doc_id", "item_id", "distance"
    ) == [
        (1, 1, 0),
        (2, 1, 2),
        (2, 2, 0),
        (3, 1, 10),
        (9, None, 0),
        (9, None, 0),
        (None, 2, 0),
    ]


def test_empty_inputs_return_no_matches(spark, case):
    docs, items = case
    assert find_item_matches(docs, items.limit(0)).isEmpty()
    assert mark_contaminated(make_corpus_df(spark, []), items).isEmpty()


def test_counts_hits_and_warns_when_item_matches_most_documents(spark):
    docs = make_corpus_df(spark, [(doc_id, f"a {doc_id}") for doc_id in range(150)])
    items = spark.createDataFrame([(1, "A"), (2, "a 149")], "item_id long, text string")
    with pytest.warns(UserWarning, match="item 1 is in 150 rows"):
        assert collect_sorted_rows(
            count_hits_per_item(find_item_matches(docs, items))
        ) == [(1, 150, 0), (2, 1, 0)]
