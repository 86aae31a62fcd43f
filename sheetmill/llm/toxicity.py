"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

This is the model of Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss.
Features are binary n-gram indicators, so an insult has the same weight in a long document as in a
short one. Only n-grams associated with toxicity are kept, so that benign text cannot offset an
insult. N-grams are hashed to 32 bits: with fewer, hash collisions would give very long texts the
weights of n-grams that they do not contain.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log

from sheetmill.execution import cached
from sheetmill.llm.arrays import (
    to_code_points,
    distinct,
    find,
    lengths_to_offsets,
    slice_by_size,
    to_list_array,
)
from sheetmill.llm.corpus import sanitize_text
from sheetmill.llm.labelled import sample_training_data

NGRAM_SIZES = range(3, 7)
CHARS_PER_STEP = 1 << 20
FIT_STEPS = 800
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class ToxicityModel(NamedTuple):
    """Sorted n-gram hashes, their weights (coefficient times log-count ratio) and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 256 << 20,
    smoothing: float = 20.0,
    min_ratio: float = 0.9,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Fit a model on a sample of the documents that appear in ``labels`` (``doc_id``, ``label``).

    ``max_rows`` and ``max_bytes`` limit the sample size, and therefore the model size.
    ``smoothing`` is the pseudocount of texts containing each n-gram. N-grams with a log-count ratio
    below ``min_ratio`` are dropped. ``penalty`` is the L2 regularization strength, whose effect
    shrinks with more examples. Classes are weighted equally. If either class has no examples, the
    model is empty and every text scores 0.5.

    N-grams are counted in Spark. Only each example's selected features are collected for fitting.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    sample = sample_training_data(docs, labels, max_rows, max_bytes).repartition(
        parallelism
    )
    with cached(sample) as examples:
        features, ratios = _log_count_ratios(examples, smoothing, min_ratio)
        if not len(features):
            return ToxicityModel(features, ratios, 0.0)
        vectors = _vectorize_examples(examples, features).toArrow()
    coefficients, intercept = _fit_logistic_regression(vectors, ratios, penalty)
    return ToxicityModel(features, ratios * coefficients, intercept)


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Return the probability that a text is toxic, without truncating it. Null scores as empty.

    The score depends only on the text, so duplicate rows, other columns and empty input need no
    special handling.
    """

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        weight_sums = [
            model.weights[_find_feature_indices(model.features, text.as_py())].sum()
            for text in texts
        ]
        return pa.array(_sigmoid(model.intercept + np.array(weight_sums)))

    return toxicity(sanitize_text(column))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Each is scored on its text alone."""
    return docs.filter(toxicity_score(model) < threshold)


def ngram_features(text: str) -> np.ndarray:
    """Return the distinct n-gram hashes of the lowercased text, treating control codes as spaces."""
    code_points = to_code_points(f" {text.lower()} ")
    features = np.empty(0, np.uint32)
    for start in range(0, len(code_points), CHARS_PER_STEP):
        chunk = np.maximum(
            code_points[start : start + CHARS_PER_STEP + NGRAM_SIZES[-1]], ord(" ")
        )
        hashes = chunk * _HASH_MULTIPLIER
        hash_arrays = [features]
        for size in range(2, NGRAM_SIZES.stop):
            hashes = (hashes[:-1] ^ chunk[size - 1 :]) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                hash_arrays.append(hashes)
        features = distinct(np.concatenate(hash_arrays))
    return features


def _find_feature_indices(features: np.ndarray, text: str) -> np.ndarray:
    """Return the indices of the ``features`` that occur in ``text``."""
    indices = find(features, ngram_features(text))
    return indices[indices >= 0].astype(np.int32)


def _log_count_ratios(
    examples: DataFrame, smoothing: float, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that meet ``min_ratio`` and their toxic/clean log-count ratios."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch.filter(pc.equal(batch["label"], label))[
                    "text"
                ].to_pylist()
                for chunk in slice_by_size(
                    [len(text) for text in texts], CHARS_PER_STEP
                ):
                    hashes = np.concatenate(
                        [ngram_features(text) for text in texts[chunk]]
                    )
                    features, n_texts = np.unique(hashes, return_counts=True)
                    columns = [
                        features.astype(np.int64),
                        n_texts * (1 - label),
                        n_texts * label,
                    ]
                    yield pa.record_batch(columns, ["feature", "clean", "toxic"])

    counts = examples.mapInArrow(
        count_ngrams, "feature bigint, clean bigint, toxic bigint"
    )
    clean, toxic = F.sum("clean"), F.sum("toxic")
    total_clean, total_toxic = counts.agg(clean, toxic).first()
    if not total_clean or not total_toxic:
        return np.empty(0, np.uint32), np.empty(0)
    prior = smoothing / (total_clean + total_toxic)
    ratio = log((toxic / total_toxic + prior) / (clean / total_clean + prior))
    selected = (
        counts.groupBy("feature")
        .agg(ratio.alias("ratio"))
        .filter(col("ratio") >= min_ratio)
    )
    features, ratios = selected.toArrow().sort_by("feature").columns
    return features.to_numpy().astype(np.uint32), ratios.to_numpy()


def _vectorize_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Return each example's ``label`` and its feature indices, in the ``places`` column."""

    @arrow_udf("array<int>")
    def feature_indices(texts: pa.Array) -> pa.Array:
        rows = [_find_feature_indices(features, text.as_py()) for text in texts]
        return to_list_array(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )

    return examples.select("label", feature_indices("text").alias("places"))


def _fit_logistic_regression(
    vectors: pa.Table, ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and intercept with Nesterov's accelerated gradient descent.

    Runs on the driver: overlapping n-grams take hundreds of iterations to converge, too many to
    launch a Spark job for each.
    """
    labels = vectors["label"].to_numpy()
    columns = pc.list_flatten(vectors["places"]).to_numpy()
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(vectors["places"]).to_numpy()
    )
    sample_weights = 0.5 / np.bincount(labels)[labels]
    weight_decay = penalty / len(labels)

    def matvec(per_feature: np.ndarray) -> np.ndarray:
        return np.bincount(rows, (ratios * per_feature)[columns], len(labels))

    def weighted_rmatvec(per_example: np.ndarray) -> np.ndarray:
        return ratios * np.bincount(
            columns, (sample_weights * per_example)[rows], len(ratios)
        )

    # The loss curvature is bounded by a quarter of these row sums, so no step overshoots.
    row_sums = matvec(np.sign(ratios)) + 1
    step_sizes = 1 / (np.abs(weighted_rmatvec(row_sums)) / 4 + weight_decay)
    intercept_step = 4 / (sample_weights @ row_sums)
    params = lookahead = np.zeros(len(ratios) + 1)
    for i in range(FIT_STEPS):
        errors = _sigmoid(matvec(lookahead[:-1]) + lookahead[-1]) - labels
        gradient = weighted_rmatvec(errors) + weight_decay * lookahead[:-1]
        updated = lookahead - np.append(
            step_sizes * gradient, intercept_step * (sample_weights @ errors)
        )
        params, lookahead = updated, updated + i / (i + 3) * (updated - params)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
