"""Unsupervised topic clustering in Spark expressions, for mixing a corpus without topic labels.

Each document is a set of words, hashed into a fixed number of terms per language. A term's weight
for a topic is its Pearson residual, which measures how overrepresented it is in that topic compared
with the language overall. A document is assigned to the topic with the highest total weight, so
neither the language itself nor its common words form a topic.

Fitting is incremental, like mini-batch k-means. It starts from a random assignment and processes
the corpus in a few folds. Each fold is assigned using the current counts and then added to them, so
every document is counted once. Texts are read once and never shuffled, and all sums are integers,
so the result does not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from sheetmill.execution import broadcast_if_small, join_skewed, materialize
from sheetmill.llm.corpus import sanitize_text

TERM_BITS = 13


def with_learned_topics(
    docs: DataFrame,
    columns: Sequence[Column | str],
    n_topics: int = 8,
    n_folds: int = 3,
) -> DataFrame:
    """Return ``columns`` for every row, plus a ``topic`` learned from ``text`` per ``lang``.

    Topics are numbered from 1 by descending size within each language, so the same number denotes
    topics of similar prevalence across languages. Ties go to the larger topic. Texts are never
    truncated; null texts and texts without letters get topic 0. A null language forms its own
    group. Duplicate rows are each counted and get the same topic. Empty input gives an empty result.
    """
    if n_topics < 1 or n_folds < 1:
        raise ValueError("n_topics and n_folds must be at least 1")
    words = regexp_extract_all(lower(sanitize_text()), lit(r"[\p{L}\p{M}]+"), 0)
    terms = transform(words, lambda word: pmod(F.hash(word), 1 << TERM_BITS))
    featurized = docs.select(
        struct(*columns).alias("row"),
        monotonically_increasing_id().alias("row_no"),
        shiftleft(xxhash64("lang"), TERM_BITS).alias("language"),
        pmod(xxhash64("text"), n_folds * n_topics).cast("int").alias("draw"),
        array_distinct(terms).alias("terms"),
    )
    materialized = materialize(
        featurized.withColumn("fold", col("draw") % n_folds), ["fold"]
    )
    folds = [materialized.filter(col("fold") == i) for i in range(n_folds)]

    random_init = folds[-1].withColumn("topic", expr(f"draw DIV {n_folds}"))
    counts = _count_terms(random_init, n_topics)
    previous_counts = None
    for fold in folds:
        assigned = fold.join(_assign_topics(fold, counts, n_topics), "row_no")
        counts = previous_counts = _count_terms(assigned, n_topics, previous_counts)

    assignments = _assign_topics(
        materialized, _sort_topics_by_size(counts, n_topics), n_topics
    )
    topic = coalesce(col("topic") + 1, lit(0)).alias("topic")
    return materialized.join(assignments, "row_no", "left").select("row.*", topic)


def _build_postings(docs: DataFrame, *columns: str) -> DataFrame:
    exploded = docs.select(*columns, "language", explode("terms").alias("term"))
    return exploded.selectExpr(*columns, "language | term AS term")


def _count_terms(
    assigned: DataFrame, n_topics: int, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Return each ``term``'s document ``counts`` by topic, added to any ``previous_counts``."""
    counts = array(*(count_if(col("topic") == i) for i in range(n_topics)))
    term_counts = (
        _build_postings(assigned, "topic").groupBy("term").agg(counts.alias("counts"))
    )
    if previous_counts is not None:
        term_counts = (
            term_counts.union(previous_counts)
            .groupBy("term")
            .agg(_sum_elementwise("counts", n_topics).alias("counts"))
        )
    return materialize(term_counts)


def _with_topic_sizes(counts: DataFrame, n_topics: int) -> DataFrame:
    """Add ``sizes``: the per-topic sums of ``counts`` over all terms in the same language."""
    with_language = counts.withColumn("language", shiftright("term", TERM_BITS))
    sizes = with_language.groupBy("language").agg(
        _sum_elementwise("counts", n_topics).alias("sizes")
    )
    return with_language.join(broadcast_if_small(sizes), "language")


def _sort_topics_by_size(counts: DataFrame, n_topics: int) -> DataFrame:
    """Reorder each ``counts`` array by descending topic size within its language."""
    sort_expr = "array_sort(transform(sizes, (size, no) -> struct(-size, no, counts[no] AS count)))"
    return _with_topic_sizes(counts, n_topics).selectExpr(
        "term", f"{sort_expr}.count AS counts"
    )


def _assign_topics(docs: DataFrame, counts: DataFrame, n_topics: int) -> DataFrame:
    """Return the highest-scoring ``topic`` for each ``row_no`` that has at least one term."""
    totals = (
        sum(col(name)[i] for i in range(n_topics)) for name in ("counts", "sizes")
    )
    base_rate = try_divide(*totals)

    def scaled_residual(topic_index: int) -> Column:
        expected = base_rate * col("sizes")[topic_index]
        residual = try_divide(col("counts")[topic_index] - expected, sqrt(expected))
        return zeroifnull(1000 * residual).cast("bigint")

    weights = array(*map(scaled_residual, range(n_topics))).alias("votes")
    term_weights = broadcast_if_small(
        _with_topic_sizes(counts, n_topics).select("term", weights)
    )
    weighted_postings = join_skewed(
        _build_postings(docs, "row_no"), term_weights, ["term"], "left"
    )
    scores = weighted_postings.groupBy("row_no").agg(
        _sum_elementwise("votes", n_topics).alias("scores")
    )
    best_topic = array_position("scores", array_max("scores")).cast("int") - 1
    return scores.select("row_no", best_topic.alias("topic"))


def _sum_elementwise(column: str, n_topics: int) -> Column:
    return array(*(zeroifnull(F.sum(col(column)[i])) for i in range(n_topics)))
