"""Tests for learned topics against the ground-truth topics of a synthetic corpus."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from sheetmill import execution
from sheetmill.llm.jobs import plan_source_mix
from sheetmill.llm.topics import with_learned_topics
from tests.llm.support import make_corpus_df, words
from tests.support import collect_sorted_rows

TOPIC_SIZES = (300, 150, 60)


def generate_topic_docs() -> list[tuple[int, str]]:
    """Generate documents in two languages, each half common words and half topic words.

    The last digit of a document ID is its ground-truth topic.
    """
    rng, rows = random.Random(5), []
    for lang in range(2):
        common_words = words(rng, 200)
        for topic, size in enumerate(TOPIC_SIZES):
            topic_words = words(rng, 150)
            for _ in range(size):
                text = " ".join(
                    rng.choices(common_words, k=40) + rng.choices(topic_words, k=40)
                )
                rows.append((100 * len(rows) + 10 * lang + topic, text))
    return rows


def test_recovers_topics_per_language_regardless_of_partitioning_or_broadcast(
    spark, monkeypatch, capsys
):
    def learn_topics(n_partitions: int):
        docs = make_corpus_df(spark, rows, n_partitions).selectExpr(
            "*", "doc_id DIV 10 % 10 AS lang"
        )
        return with_learned_topics(docs, ["doc_id", "lang"])

    rows = generate_topic_docs()
    topics_df = learn_topics(3)
    assignments = collect_sorted_rows(topics_df)
    true_topic_counts = {}
    for doc_id, lang, topic in assignments:
        true_topic_counts.setdefault((lang, topic), Counter())[doc_id % 10] += 1
    assert sum(
        max(counts.values()) for counts in true_topic_counts.values()
    ) >= 0.95 * len(rows)
    assert [true_topic_counts[lang, 1].most_common(1)[0][0] for lang in range(2)] == [
        0,
        0,
    ]

    topics_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 0)
    assert collect_sorted_rows(learn_topics(7)) == assignments


def test_mixing_by_learned_topics_downsamples_common_topics(spark, data_dir):
    docs = make_corpus_df(spark, generate_topic_docs())
    enriched_df = docs.selectExpr(
        "*", "string(doc_id DIV 10 % 10) AS lang", "'web' AS source"
    )
    enriched_df.write.parquet(f"{data_dir}/documents.parquet")
    mixed_pdf = plan_source_mix(spark, data_dir, n_topics=8).toPandas()
    common_rate, medium_rate, rare_rate = mixed_pdf.groupby(mixed_pdf["doc_id"] % 10)[
        "probability"
    ].mean()
    assert common_rate + 0.1 < medium_rate + 0.05 < rare_rate


def test_assigns_one_topic_to_each_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "404 !"),
        (4, "1 " * 200_000 + "end"),
        *[(None, "A b")] * 2,
    ]
    docs = make_corpus_df(spark, rows).selectExpr("*", "string(NULL) AS lang")
    topics_df = with_learned_topics(docs, ["doc_id", "draw"], n_topics=1, n_folds=1)
    assert collect_sorted_rows(topics_df) == [
        (1, "mine", 0),
        (2, "mine", 0),
        (3, "mine", 0),
        (4, "mine", 1),
        *[(None, "mine", 1)] * 2,
    ]
    assert with_learned_topics(docs.where(lit(False)), ["doc_id"]).isEmpty()
