"""Tests for raking to target shares against reference iterative proportional fitting (IPF)."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheetmill.llm import mixing
from sheetmill.llm.mixing import (
    mix_sources,
    compute_tempered_targets,
    with_topic_and_tokens,
)
from tests.llm.support import make_corpus_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    """Build three sources with uneven language and topic mixes; the first has half the rows."""
    return spark.range(60_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "string(if(id % 2 = 0, 0, 1 + int(id % 3 = 0))) AS source",
        "string(int(id % 7 < 2 + id % 2)) AS lang",
        "string(int(id % 11 < 3 + id % 3)) AS topic",
        "10 + id % 13 AS n_tokens",
        "'mine' AS probability",
        "'mine' AS cell",
    )


def shares(mixed_pdf, group_column: str, weight_column: str) -> list[float]:
    tokens = (
        (mixed_pdf["n_tokens"] * mixed_pdf[weight_column])
        .groupby(mixed_pdf[group_column])
        .sum()
    )
    return (tokens / tokens.sum()).tolist()


@pytest.mark.parametrize("few_cells_bytes", [0, mixing.FEW_CELLS_BYTES])
def test_probabilities_match_reference_ipf_and_sample_meets_targets(
    docs, capsys, monkeypatch, few_cells_bytes
):
    monkeypatch.setattr(mixing, "FEW_CELLS_BYTES", few_cells_bytes)
    marginals = {"source": [0.4, 0.4, 0.2], "lang": [0.5, 0.5], "topic": [0.6, 0.4]}
    targets = {
        column: {str(i): 5 * w for i, w in enumerate(marginal)}
        for column, marginal in marginals.items()
    }
    mixed_df = mix_sources(docs, targets, token_share=0.3, tolerance=1e-9)
    mixed_pdf = mixed_df.toPandas()

    token_counts = (
        mixed_pdf.groupby(list(marginals))["n_tokens"].sum().to_numpy().reshape(3, 2, 2)
    )
    fitted = token_counts.astype(float)
    for axis, marginal in [*enumerate(marginals.values())] * 100:
        axis_view = np.moveaxis(fitted, axis, -1)
        axis_view *= (
            0.3 * token_counts.sum() * np.array(marginal) / axis_view.sum(axis=(0, 1))
        )
    probabilities = mixed_pdf.groupby(list(marginals))["probability"].max()
    assert probabilities.tolist() == pytest.approx(
        (fitted / token_counts).ravel().tolist()
    )
    for column, marginal in marginals.items():
        assert shares(mixed_pdf, column, "kept") == pytest.approx(marginal, abs=0.015)

    mixed_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|hashpartitioning", capsys.readouterr().out
    )


def test_scarce_value_is_fully_sampled_and_unlisted_value_is_excluded(docs):
    mixed_pdf = mix_sources(
        docs, {"source": {"0": 1, "2": 9}}, token_share=0.5
    ).toPandas()
    probabilities = mixed_pdf.groupby("source")["probability"].max().tolist()
    assert probabilities == pytest.approx([1 / 3, 0, 1], abs=0.01)


def test_warns_on_conflicting_targets(docs):
    correlated_df = docs.withColumn("topic", col("lang"))
    with pytest.warns(UserWarning, match="misses a target by 30"):
        mixed_df = mix_sources(
            correlated_df,
            {"lang": {"0": 1, "1": 1}, "topic": {"0": 4, "1": 1}},
            0.2,
            max_sweeps=8,
        )
    assert shares(mixed_df.toPandas(), "topic", "probability") == pytest.approx(
        [0.8, 0.2]
    )


def test_tempered_targets_cover_every_value_including_null(spark):
    docs = spark.range(300).selectExpr(
        "string(nullif(id, 0)) AS source", "id + 1 AS n_tokens"
    )
    weights = dict(compute_tempered_targets(docs, ["source"])["source"].collect())
    assert weights == pytest.approx(
        {str(i) if i else None: (i + 1) ** 0.7 for i in range(300)}
    )


def test_rebalances_high_cardinality_sources(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id",
        "string(id) AS source",
        "'en' AS lang",
        "'general' AS topic",
        "if(id = 0, 4995, 10) AS n_tokens",
    )
    token_counts = np.array([4995, *[10] * 999])
    target_tokens = (
        0.6 * token_counts.sum() * token_counts**0.7 / (token_counts**0.7).sum()
    )
    mixed_pdf = mix_sources(docs).toPandas().sort_values("doc_id")
    assert mixed_pdf["probability"].tolist() == pytest.approx(
        (target_tokens / token_counts).tolist()
    )


def test_values_missing_from_explicit_targets_are_pooled_with_null(docs):
    mixed_df = mix_sources(
        docs.replace("2", None, "source"), {"source": {"0": 1, None: 3}}, 0.4
    )
    probabilities = dict(mixed_df.select("source", "probability").distinct().collect())
    assert probabilities == pytest.approx({"0": 0.2, "1": 0.6, None: 0.6}, abs=0.001)


def test_full_token_share_keeps_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 200_000 + "See WWW.example.org"),
        *[(4, "Copyright, phone")] * 2,
        (None, "a\tb\nc"),
    ]
    docs = make_corpus_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "string(doc_id) AS source"
    )
    mixed_df = mix_sources(with_topic_and_tokens(docs), token_share=1)
    assert collect_sorted_rows(
        mixed_df.where("kept"), "doc_id", "topic", "n_tokens"
    ) == [
        (1, "general", 0),
        (2, "general", 0),
        (3, "web", 200_002),
        (4, "legal", 2),
        (4, "legal", 2),
        (None, "general", 3),
    ]


def test_uses_caller_supplied_topic_and_token_columns(spark):
    docs = make_corpus_df(spark, [(7, "Copyright")])
    enriched_df = with_topic_and_tokens(
        docs, topic_column="label", tokens_column="doc_id"
    )
    assert collect_sorted_rows(enriched_df, "topic", "n_tokens") == [("mine", 7)]
