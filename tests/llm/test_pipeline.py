"""Tests that run the pipeline stages in order on a synthetic corpus with a case for each stage."""

import random

import pytest
from pyspark.sql.functions import col, expr, length, lit

import corpus_pipeline
from sheetmill.execution import materialize
from tests.llm.support import make_corpus_df, make_labels_df, random_text

# An invented insult that stands in for toxic content.
TOXIC_SUFFIX = " you grumpwort"


def write_tables(spark, data_dir, docs, labels, benchmark_text: str) -> str:
    enriched_df = docs.withColumns(
        {
            "lang": expr("nullif(string(doc_id % 3), '0')"),
            "source": expr("if(doc_id % 5 = 1, 'rare', 'hot')"),
            "n_chars": length("text").cast("bigint"),
        }
    )
    enriched_df.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, labels).toDF("doc_id", "toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.range(1).select(
        col("id").alias("item_id"), lit(benchmark_text).alias("text")
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def collect_doc_ids(docs) -> list:
    return sorted(row.doc_id for row in docs.select("doc_id").fillna(-1).collect())


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    rng = random.Random(13)
    texts = [random_text(rng, 60) + TOXIC_SUFFIX * (i % 4 == 0) for i in range(200)]
    benchmark_text = random_text(rng, 20)
    long_text = random_text(rng, 50_000)
    injected_rows = [
        (300, random_text(rng, 60) + TOXIC_SUFFIX),
        (301, texts[1].replace(" ", "\n")),
        (302, None),
        (303, ""),
        (304, texts[2] + " more"),
        (305, long_text),
        (306, f"{random_text(rng, 60)} {benchmark_text[:50]}x{benchmark_text[51:]}"),
        (None, random_text(rng, 60)),
    ]
    docs = make_corpus_df(spark, [*enumerate(texts), *injected_rows, (305, long_text)])
    input_dir = write_tables(
        spark,
        data_dir,
        docs,
        [(i, int(i % 4 == 0)) for i in range(200)],
        benchmark_text,
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    columns = docs.columns
    expected_ids = collect_doc_ids(docs)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    removed_ids_by_stage = [[*range(0, 200, 4), 300], [301, 303, 305], [304], [306]]
    for (_, stage), removed_ids in zip(
        filter_stages, removed_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, input_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert (docs.columns, collect_doc_ids(docs)) == (columns, expected_ids)

    sampled_df = mix_stage(spark, docs, input_dir)
    assert (
        sampled_df.columns == columns
        and sampled_df.exceptAll(docs).isEmpty()
        and not sampled_df.isEmpty()
    )
    sampled_ids = collect_doc_ids(
        mix_stage(spark, docs.filter("doc_id IS DISTINCT FROM 305"), input_dir)
    )
    assert set(sampled_ids) < set(expected_ids)
    assert len(sampled_ids) == pytest.approx(0.6 * len(expected_ids), rel=0.25)


def test_empty_corpus_produces_empty_output(spark, data_dir):
    input_dir = write_tables(spark, data_dir, make_corpus_df(spark, []), [], "an item")
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
