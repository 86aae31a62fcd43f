"""PII detection and redaction: email and IP addresses, phone and card numbers, IBANs and SSNs.

Candidate generators (``pii_candidates``) produce overlapping spans. A gradient-boosted tree model
scores each span on its format and context, and the scores are calibrated on a holdout set. Each PII
kind gets the threshold at which its holdout precision reaches a target. Strict matches are always
selected. Other candidates that meet their threshold are then selected in descending score order,
unless they overlap each other or are already fully covered by strict matches.

Each text is scanned in full within its partition, so only the training sample is shuffled.
"""

import hmac
import json
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    isnotnull,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sheetmill import storage
from sheetmill.llm.boosted_trees import (
    N_BINS,
    Calibration,
    Forest,
    calibrate,
    fit_forest,
    find_precision_threshold,
)
from sheetmill.llm.corpus import configure_arrow_batch_size, sanitize_text
from sheetmill.llm.pii_candidates import (
    PII_KINDS,
    Span,
    canonicalize_value,
    extract_span_features,
    find_candidate_spans,
)

CANDIDATES_PER_STEP = 4096
ALIAS_BYTES = 8
_N_FEATURES = len(extract_span_features("0", Span(0, 1, "card")))
_CALIBRATION_FOLDS = 3
_DETECTOR_COMPONENTS = {"forest": Forest, "calibration": Calibration}
_CANDIDATE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "is_strict": pa.bool_(),
        "label": pa.bool_(),
        "features": pa.list_(pa.int32()),
    }
)
_DETECTED_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "is_strict": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)


class Detector(NamedTuple):
    forest: Forest
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, texts: list[str]) -> list[list[tuple[Span, float]]]:
        """Return each text's selected spans and their probabilities, sorted by start, then kind."""
        candidates = (
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        accepted = [[] for _ in texts]
        while chunk := list(islice(candidates, CANDIDATES_PER_STEP)):
            margins = self.forest.margins(
                _to_feature_matrix(
                    [
                        extract_span_features(texts[text_idx], span)
                        for text_idx, span in chunk
                    ]
                )
            )
            probabilities = self.calibration.probabilities(margins).tolist()
            for (text_idx, span), margin, probability in zip(
                chunk, margins.tolist(), probabilities
            ):
                if span.is_strict or probability >= self.thresholds[span.kind]:
                    accepted[text_idx].append(
                        (not span.is_strict, -margin, span, probability)
                    )
        return [
            _select_spans(sorted(scored_spans), len(text))
            for scored_spans, text in zip(accepted, texts)
        ]


def train_detector(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 200_000
) -> Detector:
    """Train a detector on rows with a ``text`` and all its ``spans`` (``kind``, ``start``, ``end``).

    Candidate generation and feature extraction run on Spark, and at most ``max_candidates`` are
    collected to the driver for training. Candidates from a third of the texts are held out for
    calibration. Null ``spans`` are treated as empty. A kind that never reaches the target
    ``precision``, e.g. because it has no examples, falls back to strict matches only.
    """
    configure_arrow_batch_size(examples.sparkSession)
    hashed_df = examples.select(
        xxhash64("text").alias("draw"), sanitize_text().alias("text"), "spans"
    )
    candidates_df = hashed_df.mapInArrow(
        _label_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    sample = candidates_df.sort("draw", "features").limit(max_candidates).toArrow()
    text_hashes, kinds, is_strict, labels = (
        column.to_numpy() for column in sample.columns[:4]
    )
    features = _to_feature_matrix(pc.list_flatten(sample["features"]).to_numpy())

    is_holdout = text_hashes % _CALIBRATION_FOLDS == 0
    forest = fit_forest(features[~is_holdout], labels[~is_holdout])
    calibration_mask = is_holdout & ~is_strict
    margins, kinds, labels = (
        forest.margins(features[calibration_mask]),
        kinds[calibration_mask],
        labels[calibration_mask],
    )
    calibration = calibrate(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        kind: find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return Detector(forest, calibration, thresholds)


def save_detector(spark: SparkSession, detector: Detector, path: str) -> None:
    """Save a detector as JSON, so that all parts of a corpus can be redacted consistently."""
    components = {
        name: [array.tolist() for array in component]
        for name, component in zip(_DETECTOR_COMPONENTS, detector)
    }
    reachable_thresholds = {
        kind: threshold
        for kind, threshold in detector.thresholds.items()
        if threshold <= 1
    }
    payload = components | {
        "thresholds": reachable_thresholds,
        "n_features": _N_FEATURES,
    }
    storage.write_text(spark, str(path), json.dumps(payload))


def load_detector(spark: SparkSession, path: str) -> Detector:
    """Load a saved detector, rejecting one that was trained on a different number of features."""
    if not storage.exists(spark, str(path)):
        raise FileNotFoundError(path)
    payload = json.loads(storage.read_text(spark, str(path)))
    if payload.get("n_features") != _N_FEATURES:
        raise ValueError(f"{path} is no detector of this version; train it again")
    components = (
        component_cls._make(map(np.array, payload[name]))
        for name, component_cls in _DETECTOR_COMPONENTS.items()
    )
    return Detector(
        *components, dict.fromkeys(PII_KINDS, np.inf) | payload["thresholds"]
    )


def detect_pii_spans(detector: Detector, column: str = "text") -> Column:
    """Return sorted PII spans with ``start``, ``end``, ``kind``, ``is_strict`` and ``probability``.

    Null or empty texts yield no spans, and long texts are not truncated. The result depends only on
    each row's text, so duplicate rows, extra columns and empty tables have no effect. Ties between
    overlapping candidates are broken by earliest start, then shortest length.
    """

    @arrow_udf(from_arrow_type(_DETECTED_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        detections = detector.find(texts.to_pylist())
        return pa.array(
            [
                [(*span, probability) for span, probability in spans]
                for spans in detections
            ],
            _DETECTED_SPANS_TYPE,
        )

    return find_spans(sanitize_text(column))


def redact(
    docs: DataFrame, detector: Detector, alias_key: bytes | None = None
) -> DataFrame:
    """Replace each span that ``detect_pii_spans`` finds in ``text`` with a tag like ``<CARD>``.

    Overlapping spans are merged into one tag. Null texts stay null, and other columns are unchanged.

    With a secret ``alias_key``, values are pseudonymized with tags like ``<CARD:9f86d081884c7d65>``.
    A value gets the same alias across texts and runs, regardless of case and separators, so
    different people remain distinguishable. Anyone with the key can brute-force an alias, so do not
    publish it.
    """
    if alias_key is not None and not alias_key:
        raise ValueError("an empty key would let anyone work out the aliases")
    redact_text = partial(_replace_spans_with_tags, alias_key=alias_key)

    @arrow_udf("string")
    def replace_spans(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        return pa.array(
            map(redact_text, text_list, detector.find(text_list)), pa.string()
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), replace_spans(sanitize_text()))
    )


def evaluate_detector(examples: DataFrame, detector: Detector) -> DataFrame:
    """Compute ``precision`` and ``recall`` per ``kind`` over all examples, in the training schema.

    ``n_found`` counts detected spans, ``n_labelled`` counts ground-truth spans, and ``n_right``
    counts exact matches on kind, start and end. Duplicate rows each count, but spans are
    deduplicated within a row. Null ``spans`` are treated as empty. A metric with a zero denominator
    is null, and a kind that is neither detected nor labelled is omitted.
    """

    def normalize_spans_expr(column: str) -> str:
        struct_expr = (
            "struct(span.kind, bigint(span.start) AS start, bigint(span.end) AS end)"
        )
        distinct_expr = (
            f"array_distinct(transform(array_compact({column}), span -> {struct_expr}))"
        )
        return f"coalesce({distinct_expr}, array()) AS {column}"

    configure_arrow_batch_size(examples.sparkSession)
    predictions_df = examples.select("spans", detect_pii_spans(detector).alias("found"))
    stacked_df = predictions_df.selectExpr(
        normalize_spans_expr("found"), normalize_spans_expr("spans")
    ).selectExpr(
        """stack(3, 'n_found', found.kind, 'n_labelled', spans.kind,
                    'n_right', array_intersect(found, spans).kind) AS (figure, kinds)"""
    )
    exploded_df = stacked_df.select("figure", explode("kinds").alias("kind"))
    metric_names = ("n_found", "n_labelled", "n_right")
    counts = (count_if(col("figure") == name).alias(name) for name in metric_names)
    return (
        exploded_df.groupBy("kind")
        .agg(*counts)
        .selectExpr(
            "*",
            "try_divide(n_right, n_found) AS precision",
            "try_divide(n_right, n_labelled) AS recall",
        )
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_example(
        draw: int, text: str, spans: list[dict] | None
    ) -> Iterator[tuple]:
        true_spans = {
            (span["start"], span["end"], span["kind"]) for span in spans or () if span
        }
        for span in find_candidate_spans(text):
            features = list(map(int, extract_span_features(text, span)))
            yield draw, span.kind, span.is_strict, span[:3] in true_spans, features

    rows = (
        row
        for batch in batches
        for example in batch.to_pylist()
        for row in label_example(**example)
    )
    while chunk := list(islice(rows, CANDIDATES_PER_STEP)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_CANDIDATE_SCHEMA)


def _to_feature_matrix(features: list | np.ndarray) -> np.ndarray:
    return np.minimum(np.reshape(features, (-1, _N_FEATURES)), N_BINS - 1).astype(
        np.uint8
    )


def _select_spans(ranked_spans: list[tuple], n_chars: int) -> list[tuple[Span, float]]:
    """Greedily select spans in the given order, which must list strict matches first."""
    strict_mask = bytearray(n_chars)
    loose_mask = bytearray(n_chars)
    selected = []
    for *_, span, probability in ranked_spans:
        start, end = span[:2]
        if span.is_strict or (
            strict_mask.find(0, start, end) >= 0 and loose_mask.find(1, start, end) < 0
        ):
            (strict_mask if span.is_strict else loose_mask)[start:end] = b"\1" * (
                end - start
            )
            selected.append((span, probability))
    return sorted(
        selected,
        key=lambda pair: (pair[0].start, PII_KINDS.index(pair[0].kind), pair[0].end),
    )


def _replace_spans_with_tags(
    text: str, spans: list[tuple[Span, float]], alias_key: bytes | None
) -> str:
    parts, prev_end = [], 0
    for start, end, kind, _ in _merge_overlapping_spans([span for span, _ in spans]):
        tag = kind.upper()
        if alias_key:
            value = f"{kind}:{canonicalize_value(kind, text[start:end])}".encode()
            tag += ":" + hmac.digest(alias_key, value, "sha256")[:ALIAS_BYTES].hex()
        parts += [text[prev_end:start], f"<{tag}>"]
        prev_end = end
    return "".join(parts) + text[prev_end:]


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans in a sorted list, keeping the kind of the first in each overlap."""
    merged = []
    for span in spans:
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged
