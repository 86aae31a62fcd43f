"""Tests for the toxicity and quality classifiers on synthetic and held-out sample documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from sheetmill.llm import byte_cnn, toxicity
from sheetmill.llm.byte_cnn import ByteCnn, split_into_chunks
from sheetmill.llm.corpus import read_corpus_table
from sheetmill.llm.jobs import score_quality, score_toxicity
from sheetmill.llm.labelled import sample_training_data
from sheetmill.llm.quality import quality_score, train_quality
from sheetmill.llm.toxicity import ngram_features, toxicity_score, train_toxicity
from tests.llm.support import make_corpus_df, make_labels_df, random_text
from tests.support import collect_sorted_rows

# Synthetic placeholders for toxic and low-quality text.
INSULT, JUNK = " you grumpwort ", "buy$$$ now### " * 30


def collect_scores(docs, score_col) -> list[float]:
    return [
        row[1] for row in sorted(docs.fillna(99).select("doc_id", score_col).collect())
    ]


@pytest.mark.parametrize(
    ("train", "score", "flaw", "flawed_label"),
    [
        (train_toxicity, toxicity_score, INSULT, 1),
        (train_quality, quality_score, JUNK, 0),
    ],
    ids=["toxicity", "quality"],
)
def test_detects_bad_content_at_any_offset_and_scores_edge_cases(
    spark, train, score, flaw, flawed_label
):
    rng = random.Random(6)
    texts = [
        random_text(rng, rng.randint(5, 400)) + flaw * (i % 4 == 0) for i in range(240)
    ]
    labels = [(i, flawed_label if i % 4 == 0 else 1 - flawed_label) for i in range(240)]
    model = train(
        make_corpus_df(
            spark, [*enumerate(texts), (None, flaw), (300, None), (1, texts[1])]
        ),
        make_labels_df(
            spark, [*labels, *labels[:9], (None, 1), (2, None), (3, 7), (999, 1)]
        ),
    )
    long_text = random_text(rng, 200_000)
    test_texts = [
        random_text(rng, 50),
        long_text,
        random_text(rng, 50) + flaw,
        long_text + flaw,
        None,
        "",
    ]
    scores = collect_scores(
        make_corpus_df(spark, [*enumerate(test_texts), *[(None, test_texts[2])] * 2]),
        score(model),
    )
    assert [round(value) == flawed_label for value in scores[:4]] == [
        False,
        False,
        True,
        True,
    ]
    assert 0 <= scores[4] == pytest.approx(scores[5]) and scores[4] <= 1
    assert scores[6:] == pytest.approx([scores[2]] * 2)


@pytest.mark.parametrize(
    ("train", "score", "of_null"),
    [(train_toxicity, toxicity_score, 0.5), (train_quality, quality_score, 0)],
)
def test_single_class_or_empty_training_set_gives_default_scores(
    spark, train, score, of_null
):
    docs = make_corpus_df(spark, [(1, "some words"), (2, None)])
    for train_docs in (docs, make_corpus_df(spark, [])):
        model = train(train_docs, make_labels_df(spark, [(1, 1)]))
        assert collect_scores(docs, score(model)) == [0.5, of_null]
    assert collect_scores(make_corpus_df(spark, []), score(model)) == []


def test_toxicity_scores_match_reference_ngram_model(spark):
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in range(3, 7)
            for start in range(len(padded) - n + 1)
        }

    rng = random.Random(18)
    texts = [random_text(rng, 12) + INSULT.title() * (i % 3 == 0) for i in range(150)]
    toxic_counts, clean_counts = (
        Counter(
            gram
            for text in texts
            for gram in extract_ngrams(text)
            if ("Grump" in text) == is_toxic
        )
        for is_toxic in (True, False)
    )
    prior = 20 / (toxic_counts.total() + clean_counts.total())
    log_ratios = {
        gram: math.log(
            (n / toxic_counts.total() + prior)
            / (clean_counts[gram] / clean_counts.total() + prior)
        )
        for gram, n in toxic_counts.items()
    }
    selected_ratios = {
        gram: ratio for gram, ratio in log_ratios.items() if ratio >= 0.9
    }
    indicators = np.array(
        [
            [gram in grams for gram in selected_ratios]
            for grams in map(extract_ngrams, texts)
        ]
    )
    features = np.column_stack(
        [indicators * list(selected_ratios.values()), np.ones(150)]
    )
    labels = np.arange(150) % 3 == 0
    weights = np.zeros(len(selected_ratios) + 1)
    sample_weights = np.where(labels, 0.5 / 50, 0.5 / 100)
    l2_penalty = np.append([2 / 150] * len(selected_ratios), 0)
    for _ in range(50):
        reference_scores = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (sample_weights * (reference_scores - labels))
            + l2_penalty * weights
        )
        hessian = (
            features.T * sample_weights * reference_scores * (1 - reference_scores)
        ) @ features + np.diag(l2_penalty)
        weights -= np.linalg.solve(hessian, gradient)

    docs = make_corpus_df(spark, enumerate(texts))
    model = train_toxicity(docs, make_labels_df(spark, enumerate(map(int, labels))))
    assert len(model.features) == len(selected_ratios)
    scores = sorted(docs.select("doc_id", toxicity_score(model)).collect())
    assert [score for _, score in scores] == pytest.approx(reference_scores, abs=0.002)


def test_quality_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(19)
    network = ByteCnn(
        *(rng.normal(0, 0.3, layer.shape) for layer in ByteCnn.untrained(rng))
    )

    def forward(text: bytes) -> float:
        last_start, states = max(len(text) - 128, 0), []
        for start in [*range(0, last_start, 120), last_start]:
            chunk = text[start : start + 128]
            windows = [list(chunk[i : i + 4]) for i in range(len(chunk) - 3)]
            max_pooled = np.max(
                [network.filters[range(4), window].sum(axis=0) for window in windows],
                axis=0,
            )
            states.append(np.tanh(max_pooled @ network.hidden + network.hidden_bias))
        pooled_states = np.append(np.mean(states, axis=0), np.max(states, axis=0))
        return 1 / (
            1 + math.exp(-pooled_states @ network.output - network.output_bias[0])
        )

    texts = [
        random_text(random.Random(n_words), n_words) for n_words in (1, 5, 17, 18, 400)
    ]
    degenerate_texts = ["", " ", "a", "404", "- 1 -\n" * 50]
    scores = collect_scores(
        make_corpus_df(spark, enumerate(texts + degenerate_texts)),
        quality_score(network),
    )
    assert scores == pytest.approx(
        [forward(text.encode()) for text in texts] + [0] * len(degenerate_texts)
    )


def test_learns_insult_made_of_common_substrings_without_length_bias(spark):
    rng = random.Random(9)
    # Every five-letter substring of this synthetic insult also occurs in a harmless word.
    insult = "grumpw "
    harmless = "grumpy trumpw grumpy"
    texts = [
        f"{random_text(rng, 40)} {insult * (i % 4 == 0)}{harmless}" for i in range(240)
    ]
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(200)])
    model = train_toxicity(make_corpus_df(spark, enumerate(texts)), labels)

    long_cjk_text = "".join(map(chr, rng.choices(range(0x4E00, 0x9FFF), k=1_000_000)))
    scores = collect_scores(
        make_corpus_df(spark, enumerate([*texts[200:], long_cjk_text])),
        toxicity_score(model),
    )
    assert [score >= 0.7 for score in scores] == [
        *(i % 4 == 0 for i in range(40)),
        False,
    ]


def test_training_sample_is_bounded_deduplicated_and_untruncated(spark):
    texts = ["x" * 5000, *["copy"] * 30, *(f"{i:0100d}" for i in range(60))]
    docs = make_corpus_df(spark, enumerate(texts))
    labels = make_labels_df(
        spark, [(i, int(i % 2 and i > 30)) for i in range(len(texts))]
    )
    assert sample_training_data(docs, labels, 10, 10**6).count() <= 10
    sampled = [
        text
        for (text,) in collect_sorted_rows(
            sample_training_data(docs, labels, 1000, 2000), "text"
        )
    ]
    assert 1800 < sum(map(len, sampled)) <= 2000
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(texts)


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold", "threshold"),
    [(score_toxicity, "toxic", 3, 1, 0.7), (score_quality, "quality", 5, 0, 0.3)],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, data_dir, job, label, n_folds, fold, threshold
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    true_labels = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "labels"), "doc_id", label
        )
    )
    corrupted_labels = [
        (doc_id, true_label ^ is_held_out(doc_id))
        for doc_id, true_label in true_labels.items()
    ]
    make_labels_df(spark, corrupted_labels).toDF("doc_id", label).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        f"{data_dir}/documents.parquet"
    )

    scored = job(spark, str(data_dir)).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert all(row.predicted == (row.score >= threshold) for row in scored)
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.93
    )


def test_extracts_ngrams_across_chunk_boundaries(monkeypatch):
    text = random_text(random.Random(7), 200)
    expected = ngram_features(text.upper())
    monkeypatch.setattr(toxicity, "CHARS_PER_STEP", 7)
    assert ngram_features(text).tolist() == expected.tolist()


@pytest.mark.parametrize("n_bytes", [4, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_convolution_window(n_bytes):
    def extract_windows(content: bytes) -> set[bytes]:
        width = byte_cnn.WIDTH
        return {
            content[start : start + width] for start in range(len(content) - width + 1)
        }

    text = random.Random(n_bytes).randbytes(n_bytes)
    chunks, n_chunks = split_into_chunks([b"before", text, b""])
    assert (n_chunks[0], n_chunks[2]) == (1, 1)
    assert extract_windows(text) <= set().union(
        *(extract_windows(chunk.tobytes()) for chunk in chunks[1:-1])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(8)
    network = ByteCnn(
        *(rng.normal(0, 0.3, layer.shape) for layer in ByteCnn.untrained(rng))
    )
    texts = [rng.bytes(n_bytes) for n_bytes in (0, 30, 700)]
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = network._replace(**{name: getattr(network, name) + delta}).predict(
            texts
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-3)
