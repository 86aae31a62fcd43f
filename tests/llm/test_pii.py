"""Finding personal data. Every address and number here is made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm.boosted_trees import calibrate, fit_forest, find_precision_threshold
from sheetmill.llm.corpus import read_corpus_table
from sheetmill.llm.jobs import find_personal_data, redact_personal_data
from sheetmill.llm.pii import (
    load_detector,
    evaluate_detector,
    detect_pii_spans,
    redact,
    save_detector,
    train_detector,
)
from sheetmill.llm.pii_candidates import PII_KINDS, find_candidate_spans
from sheetmill.llm.pii_examples import inject_pii, generate_synthetic_examples
from tests.llm.support import make_corpus_df, sort_rows, random_text
from tests.support import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
EXPECTED_REDACTIONS = {
    "Write to ada@example.org or bo [at] example [dot] org.": "Write to <EMAIL> or <EMAIL>.",
    "\N{WATER WAVE} josé.luis@example.org": "\N{WATER WAVE} <EMAIL>",
    "Seen from 192.0.2.44 and 2001:db8::8a2e:7334 today": "Seen from <IP> and <IP> today",
    "on +1 (202) 555-0143 4111111111111111 at once": "on <PHONE> <CARD> at once",
    "paid with 4111 1111 1111 1111 203.0.113.9": "paid with <CARD> <IP>",
    "Ring (202) 555-0143, or fax: 2025550188.": "Ring <PHONE>, or fax: <PHONE>.",
    "IBAN GB82 WEST 1234 5698 7654 32 is mine": "IBAN <IBAN> is mine",
    "SSN: 078-05-1120": "SSN: <SSN>",
}
NON_PII_TEXTS = [
    "Order 2025550188 shipped on 2024-03-15 at 12:30:45.",
    "ISBN 978-0-306-40615-7, pages 1234-1250, from 1998-2004",
    "Ask @example.dev about std::vector on build 10.0.19045.3803",
    "It has 1 234 567 people and pi is 3.14159265",
    "tracking 4111111111111112",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, value.split("."))) <= 255,
            "card": lambda: 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    spans = [
        (*match.span(), kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def detector(spark):
    rng = random.Random(31)
    docs = make_corpus_df(
        spark, ((doc_id, random_text(rng, 50)) for doc_id in range(9000))
    )
    return train_detector(generate_synthetic_examples(docs))


TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "/",
    "0",
    "1",
    "255",
    "256",
    "1.2",
    "0001.",
    "4111 1111",
    "000000",
    "+1 (202)",
    "555-0143",
    "\n",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_strict_candidates_match_reference_spans(text):
    assert sorted(
        span[:3] for span in find_candidate_spans(text) if span.is_strict
    ) == sorted(reference_pii_spans(text))


@pytest.mark.parametrize(
    "piece", ["a", "7", "7.", "@", "a@", "+1", "(", ":", "a.", "AB12", "1 "]
)
def test_repetitive_input_does_not_take_quadratic_time(piece):
    start_time = time.process_time()
    assert sum(1 for _ in find_candidate_spans(piece * 100_000 + " x@example.org")) > 0
    assert time.process_time() - start_time < 5


def test_redacts_pii_and_preserves_other_text(spark, detector):
    long_text = random_text(random.Random(32), 200_000)
    cases = {
        **EXPECTED_REDACTIONS,
        **{text: text for text in (*NON_PII_TEXTS, None, "")},
        f"{long_text} ada@example.org": f"{long_text} <EMAIL>",
    }
    docs = make_corpus_df(spark, [*enumerate(cases), *[(None, "ada@example.org")] * 2])
    redacted_df = redact(docs, detector)
    assert redacted_df.columns == docs.columns
    expected = [*enumerate(cases.values()), *[(None, "<EMAIL>")] * 2]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert redact(make_corpus_df(spark, []), detector).collect() == []


def test_detector_meets_target_precision_on_unseen_examples(detector):
    rng = random.Random(33)
    examples = [inject_pii(random_text(rng, 50), rng) for _ in range(1500)]
    true_spans = {
        (i, span["start"], span["end"], span["kind"])
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    detections = detector.find([example["text"] for example in examples])
    scores = {
        (i, *span): score for i, spans in enumerate(detections) for span, score in spans
    }
    non_strict_scores = {key[:4]: score for key, score in scores.items() if not key[4]}
    assert {kind for *_, kind in non_strict_scores} == set(PII_KINDS)
    precision = len(non_strict_scores.keys() & true_spans) / len(non_strict_scores)
    assert (
        0.96
        <= precision
        == pytest.approx(np.mean(list(non_strict_scores.values())), 0.02)
    )
    assert len({key[:4] for key in scores} & true_spans) >= 0.95 * len(true_spans)
    assert len({key[:4] for key in scores if key[4]} & true_spans) < 0.5 * len(
        true_spans
    )


def test_evaluates_detector_against_hand_labelled_spans(spark, detector):
    # The addresses are synthetic, and some labels are deliberately wrong.
    rows = [
        *[("Mail ada@example.org", [("email", 5, 20), ("email", 5, 20), None])] * 2,
        ("Mail bo@example.org", [("email", 5, 15)]),
        ("Mail cy@example.org", None),
        ("Call five five five", [("phone", 5, 19)]),
        (None, None),
        ("", []),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    examples_df = spark.createDataFrame(rows, schema).selectExpr("*", "'mine' AS found")
    assert sorted(map(tuple, evaluate_detector(examples_df, detector).collect())) == [
        ("email", 4, 3, 2, 0.5, 2 / 3),
        ("phone", 0, 1, 0, None, 0.0),
    ]
    assert evaluate_detector(examples_df.limit(0), detector).isEmpty()


def test_empty_training_set_selects_only_strict_matches(spark):
    examples_df = generate_synthetic_examples(make_corpus_df(spark, []), 3)
    assert examples_df.count() == 3
    span_kinds = detect_pii_spans(train_detector(examples_df.limit(0)))["kind"]
    docs = make_corpus_df(spark, [(1, "phone (202) 555-0143 or +1 202 555 0143")])
    assert collect_sorted_rows(docs.select(span_kinds)) == [(["phone"],)]


def test_sample_documents_keep_strict_spans_and_clean_documents_have_none(
    spark, sample_dir
):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    results = find_personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        text = texts[row.doc_id] or ""
        expected_spans = reference_pii_spans(text)
        serialized_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in expected_spans
        ]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in expected_spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search(r"@|\+[0-9]|[0-9]{16}|(\.[0-9]+){3}", text) or not row.spans


def test_boosted_trees_learn_interaction_and_stay_calibrated_on_held_out_rows():
    rng = np.random.default_rng(34)
    features = rng.integers(0, 20, (30_000, 3)).astype(np.uint8)
    true_probabilities = np.where(
        (features[:, 0] > 6) ^ (features[:, 1] > 12), 0.9, 0.2
    )
    labels = rng.random(len(features)) < true_probabilities
    forest = fit_forest(features[:10_000], labels[:10_000], n_trees=15, depth=2)
    calibration = calibrate(
        forest.margins(features[10_000:20_000]), labels[10_000:20_000]
    )
    predicted = calibration.probabilities(forest.margins(features[20_000:]))
    assert np.abs(predicted - true_probabilities[20_000:]).mean() < 0.02


def test_selects_lowest_threshold_that_meets_target_precision():
    scores = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 0, 1, 1, 0])
    thresholds = [
        find_precision_threshold(scores, labels, precision)
        for precision in (0.5, 0.6, 0.9)
    ]
    assert thresholds == [0.5, 0.7, np.inf]


def test_pseudonyms_are_consistent_across_value_formats(spark, detector):
    def collect_pseudonyms(key: bytes) -> list[str | None]:
        rows = sorted(
            collect_sorted_rows(redact(docs, detector, key), "doc_id", "text")
        )
        return [
            text and re.fullmatch(r"\w+: <([A-Z]+:[0-9a-f]{16})>", text)[1]
            for _, text in rows
        ]

    equivalent_pairs = [
        ("mail: Ada@Example.org", "mail: ada [at] example [dot] org"),
        ("mail: bo@example.org", "mail: bo@example.org"),
        ("card: 4111 1111 1111 1111", "card: 4111-1111-1111-1111"),
        ("host: 2001:db8::8a2e:7334", "host: 2001:DB8::8A2E:7334"),
        (None, None),
        ("", ""),
    ]
    docs = make_corpus_df(
        spark, enumerate(text for pair in equivalent_pairs for text in pair)
    )
    # These are dummy keys for the test.
    first = collect_pseudonyms(b"one key")
    second = collect_pseudonyms(b"another key")
    assert first[::2] == first[1::2] and len(set(first)) == len(equivalent_pairs)
    assert set(first) & set(second) == {None, ""}
    with pytest.raises(ValueError):
        redact(docs, detector, b"")


def test_saved_detector_round_trips(spark, detector, tmp_path):
    save_detector(spark, detector, path := tmp_path / "detector.json")
    texts = [*EXPECTED_REDACTIONS, *NON_PII_TEXTS]
    assert load_detector(spark, path).find(texts) == detector.find(texts)

    save_detector(
        spark, detector._replace(thresholds=dict.fromkeys(PII_KINDS, np.inf)), path
    )
    docs = make_corpus_df(spark, [(1, "ada@example.org, SSN: 078-05-1120")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "key").write_text("made up for the test\n")
    [(text,)] = collect_sorted_rows(
        redact_personal_data(spark, tmp_path, path, tmp_path / "key"), "text"
    )
    assert re.fullmatch("<EMAIL:[0-9a-f]{16}>, SSN: 078-05-1120", text)

    (tmp_path / "other.json").write_text("{}")
    with pytest.raises(ValueError):
        load_detector(spark, tmp_path / "other.json")
