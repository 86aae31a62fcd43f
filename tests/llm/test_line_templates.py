"""Tests for dropping recurring line templates, using examples and a pure-Python reference tree."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sheetmill.llm import line_templates
from sheetmill.llm.corpus import read_corpus_table
from sheetmill.llm.line_templates import drop_recurring_lines, find_recurring_lines
from tests.llm.support import make_corpus_df, sort_rows, random_text
from tests.support import collect_sorted_rows


def test_drops_template_lines_and_preserves_other_text(spark):
    rng = random.Random(11)
    bodies = [
        f"Posted by {random_text(rng, 6)}\r\n\n{i} {i}.5\nIn four only"
        for i in range(4)
    ]
    bodies += ["again\n" * 9, "\n".join(random_text(rng, 8) for _ in range(20_000))]
    rows = [
        (
            doc_id,
            f"Posted by {random_text(rng, 1)} on {['Monday', 'Friday'][doc_id % 2]} in the forum\n{text}\n"
            f" {doc_id}:00\tmail user{doc_id}@example.org \n7 7",
        )
        for doc_id, text in enumerate(bodies)
    ]
    edge_cases = [(10, None), (11, ""), *[(12, "one row many times")] * 6]
    cleaned_df = drop_recurring_lines(
        make_corpus_df(spark, [*rows, *edge_cases, (None, "7 7"), (None, "7 7\nmine")])
    )
    assert collect_sorted_rows(cleaned_df) == sort_rows(
        [
            *((doc_id, text, 3) for doc_id, text in enumerate(bodies)),
            *((*row, 0) for row in edge_cases),
            (None, "", 1),
            (None, "mine", 1),
        ]
    )


def test_distinctive_line_shared_by_two_texts_is_kept_only_in_first(spark):
    rng = random.Random(12)
    paragraph = random_text(rng, 60)
    sentence = random_text(rng, 5)
    duplicate_text = random_text(rng, 60)
    common_lines = "Thanks for reading this\nfrom 1 2 to 3 4 at 5 6 by 7 8 of 9"
    bodies = [f"{random_text(rng, 8)}\n{common_lines}" for _ in range(4)]
    rows = [
        (doc_id, f"{text}\n{paragraph if doc_id < 2 else sentence}")
        for doc_id, text in enumerate(bodies)
    ]
    duplicates = [(4, duplicate_text), (5, duplicate_text)]
    assert collect_sorted_rows(
        drop_recurring_lines(make_corpus_df(spark, [*rows, *duplicates]))
    ) == sort_rows(
        [
            (1, bodies[1], 1),
            (3, bodies[3], 1),
            *((*row, 0) for row in (rows[0], rows[2], *duplicates)),
        ]
    )


def test_drops_boilerplate_but_keeps_text_of_first_duplicate(spark):
    rng = random.Random(13)
    article = "\n".join(random_text(rng, n_words) for n_words in (2, 40, 3, 25))
    exact_duplicate = f"{random_text(rng, 3)}\n{random_text(rng, 20)}"
    short_text = random_text(rng, 4)
    retained_texts = [
        *(random_text(rng, 20) for _ in range(5)),
        article,
        *[exact_duplicate] * 6,
        short_text,
    ]
    near_duplicates = [
        text + " " * n_spaces
        for text in (article, short_text)
        for n_spaces in range(1, 8)
    ]
    rows = enumerate(f"{text}\nShare" for text in (*retained_texts, *near_duplicates))
    cleaned_rows = sorted(
        collect_sorted_rows(
            drop_recurring_lines(make_corpus_df(spark, rows)), "doc_id", "text"
        )
    )
    assert [text for _, text in cleaned_rows] == retained_texts + [""] * len(
        near_duplicates
    )


def reference_line_templates(
    rows: list[tuple], min_docs: int, n_leading: int, percent: int
) -> list[tuple]:
    tree = defaultdict(list)
    for doc_id, text in rows:
        for line_no, line in enumerate(text.split("\n")):
            if tokens := re.findall(r"\S+", line, re.ASCII):
                masked = [
                    "<*>" if re.search("[0-9@]|://", token) else token
                    for token in tokens
                ]
                pattern = tokens if set(masked) == {"<*>"} else masked
                tree[len(tokens), *masked[:n_leading]].append(
                    (doc_id, line_no, tuple(pattern))
                )
    lines_by_template = defaultdict(list)
    texts = dict(rows)
    for (n_tokens, *_), lines in tree.items():
        distinct = {(texts[doc_id], pattern) for doc_id, _, pattern in lines}
        support = Counter(
            field for _, pattern in distinct for field in enumerate(pattern)
        )
        for doc_id, line_no, pattern in lines:
            counts = [support[field] for field in enumerate(pattern)]
            min_support = 0.9 * sorted(counts)[-math.ceil(n_tokens * percent / 100)]
            template_tokens = (
                token if count >= min_support else "<*>"
                for token, count in zip(pattern, counts)
            )
            lines_by_template[" ".join(template_tokens)].append((doc_id, line_no))

    def is_distinctive_and_shared(template: str, lines: list[tuple]) -> bool:
        is_constant = [token != "<*>" for token in template.split(" ")]
        is_distinctive = sum(is_constant) >= 5 and 100 * sum(
            is_constant
        ) >= percent * len(is_constant)
        return is_distinctive and len({texts[doc_id] for doc_id, _ in lines}) > 1

    return sort_rows(
        (*line, template, n_docs)
        for template, lines in lines_by_template.items()
        if (n_docs := len({texts[doc_id] for doc_id, _ in lines})) >= min_docs
        or is_distinctive_and_shared(template, lines)
        for line in lines
    )


def test_templates_match_reference_on_sample_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    actual = collect_sorted_rows(
        find_recurring_lines(docs_df, 3, 1, 70),
        "doc.doc_id",
        "line_no",
        "template",
        "n_docs",
    )
    assert actual == reference_line_templates(
        collect_sorted_rows(docs_df, "doc_id", "text"), 3, 1, 70
    )
    assert any("<*>" in template for _, _, template, _ in actual)


@pytest.mark.parametrize("n_tokens", [0, 60, 10_000])
def test_templates_match_reference_for_small_and_large_leaves(
    spark, monkeypatch, n_tokens
):
    monkeypatch.setattr(line_templates, "SMALL_LEAF_TOKENS", n_tokens)
    rng = random.Random(14)

    def make_random_line() -> str:
        return " ".join(
            rng.choices(["a", "b", "é", "7"], [6, 2, 1, 1], k=rng.randint(1, 8))
        )

    rows = [
        (doc_id, "\n".join(make_random_line() for _ in range(4)))
        for doc_id in range(80)
    ]
    recurring_df = find_recurring_lines(make_corpus_df(spark, rows), 3, 1, 70)
    expected = reference_line_templates(rows, 3, 1, 70)
    assert (
        collect_sorted_rows(recurring_df, "doc.doc_id", "line_no", "template", "n_docs")
        == expected
    )


def test_drop_recurring_lines_handles_empty_input(spark):
    assert drop_recurring_lines(make_corpus_df(spark, [])).isEmpty()
