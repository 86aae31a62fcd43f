"""A classifier over lists of string features (``clues``), shared by the learning jobs.

Uses naive Bayes, which trains in a single counting pass, gives the same result for any
partitioning, and tolerates some label noise. Features are hashed into buckets, which bounds the
model size without dropping any feature.
"""

import uuid
from datetime import UTC, date, datetime, time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    ln,
    lower,
    regexp_extract_all,
    struct,
    transform,
)

from sheetmill.execution import run_concurrently
from sheetmill.sinks.tables import Output

HELD_OUT_FROM = date(2025, 7, 1)
N_BUCKETS = 1 << 20
SMOOTHING = 0.3


def is_recent(timestamp_col: str, held_out_from: date) -> Column:
    """Return whether the timestamp is on or after ``held_out_from`` in UTC."""
    return col(timestamp_col) >= lit(datetime.combine(held_out_from, time(), UTC))


def make_feature(prefix: str, *values: Column | str) -> Column:
    """Build one feature as a single-element array, so it can be concatenated with others."""
    parts = (coalesce(concat(value).cast("string"), lit("none")) for value in values)
    return array(concat_ws(":", lit(prefix), *parts))


def make_word_features(prefix: str, text: Column | str) -> Column:
    """Build one feature per distinct word of ``text``, in any script. Null text yields none."""
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)
    return transform(
        array_distinct(words), lambda word: concat(lit(f"{prefix}:"), word)
    )


def log_scale_bucket(value: Column, resolution: int = 4) -> Column:
    """Bucket a positive number on a coarse log scale, so that similar values share a feature."""
    return F.round(ln(value) * resolution).cast("int")


def train(examples: DataFrame, n_buckets: int = N_BUCKETS) -> PipelineModel | None:
    """Fit a model that predicts ``label`` from ``clues``, or return None if no row is labelled.

    Features that hash to the same one of the ``n_buckets`` buckets share their weights.
    """
    examples = examples.select("clues", "label").filter("label IS NOT NULL")
    if examples.isEmpty():
        return None
    buckets_sql = f"transform(clues, clue -> string(pmod(xxhash64(clue), {n_buckets})))"
    stages = [
        SQLTransformer(statement=f"SELECT *, {buckets_sql} AS buckets FROM __THIS__"),
        # Vectorize only non-empty buckets: smoothing over the empty ones would dilute the signal.
        CountVectorizer(inputCol="buckets", outputCol="features", vocabSize=n_buckets),
        StringIndexer(
            inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
        ),
        NaiveBayes(labelCol="label_no", smoothing=SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace ``clues`` with ``predicted`` and ``confidence``, both null if there is no model."""
    passthrough_cols = [column for column in df.columns if column != "clues"]
    if model is None:
        return df.selectExpr(
            *passthrough_cols, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    # Expose only the features to the model to prevent label leakage.
    scored = model.transform(
        df.select(struct(*passthrough_cols).alias("item"), "clues")
    )
    labels = lit(model.stages[-2].labels)
    return scored.select(
        "item.*",
        labels[col("prediction").cast("int")].alias("predicted"),
        F.round(array_max(vector_to_array(col("probability"))), 6).alias("confidence"),
    )


def compute_held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Return the held-out row count, correct prediction count and accuracy for each label."""
    return (
        scored.filter("is_held_out")
        .groupBy("label")
        .agg(
            expr("count(*) AS n_held_out"),
            expr("count_if(predicted = label) AS n_correct"),
            expr("count_if(predicted = label) / count(*) AS accuracy"),
        )
    )


def train_and_score(df: DataFrame, output: Output) -> DataFrame:
    """Train on the rows where ``is_recent`` is false, save the model, and score all rows.

    Overwrites the ``accuracy`` table and the ``model`` table, which points to the current model
    under ``models``.
    """
    model = train(df.filter("NOT is_recent"))
    flagged = df.withColumn("is_held_out", expr("is_recent AND label IS NOT NULL"))
    scored = predict(model, flagged)
    run_concurrently(
        output.spark,
        lambda: _save_model(model, output),
        lambda: output.publish(accuracy=compute_held_out_accuracy(scored)),
    )
    return scored


def load_model(output: Output) -> PipelineModel:
    """Load the latest model that a learning job saved to its output directory."""
    return PipelineModel.load(output.path(output.read("model").first().path))


def _save_model(model: PipelineModel | None, output: Output) -> None:
    if model is not None:
        path = f"models/{uuid.uuid4().hex}"
        model.save(output.path(path))
        output.publish(
            model=output.spark.range(1, numPartitions=1).select(lit(path).alias("path"))
        )
