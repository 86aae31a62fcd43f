"""Train and apply a classifier that routes each roster to a form."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, get, when, year

from sheetmill.execution import broadcast_if_small, materialize
from sheetmill.functions.dates import birth_date, utc_month
from sheetmill.functions.text import normalize_cell
from sheetmill.learning.classifier import (
    HELD_OUT_FROM,
    make_feature,
    is_recent,
    load_model,
    predict,
    log_scale_bucket,
    train_and_score,
    make_word_features,
)
from sheetmill.operators.candidates import deduplicate_candidates
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables

_PLAUSIBLE_AGE_RANGE = (3, 90)


def learn_roster_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Train a form classifier on past rosters, so that exports that specify no form can be routed.

    The ``label`` is the primary form that a roster requested. Trains on rosters exported before
    ``held_out_from``, and saves the model and its per-form ``accuracy`` on later rosters.
    """
    tables = Tables(spark, data_dir)
    known_forms = broadcast_if_small(tables.forms.selectExpr("form_id AS label"))
    labelled = tables.rosters.join(
        known_forms, get("form_ids", 0) == col("label"), "left"
    ).select(
        "roster_id", "label", is_recent("exported_at", held_out_from).alias("is_recent")
    )
    examples = materialize(
        labelled.join(extract_roster_features(tables.roster_rows), "roster_id")
    )
    scored = train_and_score(examples, Output(spark, output_dir))
    return scored.select("roster_id", "label", "is_held_out", "predicted", "confidence")


def route_rosters(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Predict a form for every roster using the model saved by ``learn_roster_form``."""
    features = extract_roster_features(Tables(spark, data_dir).roster_rows)
    return predict(load_model(Output(spark, model_dir)), features)


def extract_roster_features(roster_rows: DataFrame) -> DataFrame:
    """Return each roster's ``clues``: the words of its most common course title, and mean age."""
    candidates = deduplicate_candidates(
        roster_rows,
        title=normalize_cell("calendar_name"),
        age=year(utc_month("loaded_at")) - year(birth_date("date_of_birth")),
    )
    age = when(col("age").between(*_PLAUSIBLE_AGE_RANGE), col("age"))
    title_stats = candidates.groupBy("roster_id", "title").agg(
        count("*").alias("n_lines"),
        F.sum(age).alias("years"),
        count(age).alias("n_ages"),
    )
    rosters = title_stats.groupBy("roster_id").agg(
        expr("max(struct(title != '', n_lines, title)).title AS title"),
        expr("try_divide(sum(years), sum(n_ages)) AS mean_age"),
    )
    features = concat(
        make_word_features("title", "title"),
        make_feature("age", log_scale_bucket(col("mean_age"), 5)),
    )
    return rosters.select("roster_id", features.alias("clues"))
