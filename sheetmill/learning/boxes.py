"""Train and apply a classifier that predicts the attribute each template box should hold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    try_divide,
)

from sheetmill.execution import materialize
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
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import box_nodes, decode_all_templates, read_templates

BOX_KEY = ["template_id", "node_no"]
_HIGH_REPEAT_COUNT = 4
_BAND_HEIGHT = 100


def learn_box_attributes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Train a box classifier on hand-labelled proofs, to avoid mapping new forms manually.

    Trains on templates published before ``held_out_from`` and predicts a label for every box.
    Saves the model and its per-label ``accuracy`` on the held-out templates.
    """
    tables = Tables(spark, data_dir)
    examples_df = with_labels(
        extract_box_features(tables.templates), tables.field_labels
    ).select(
        *BOX_KEY,
        "field_name",
        "clues",
        "label",
        is_recent("published_at", held_out_from).alias("is_recent"),
    )
    scored_df = train_and_score(materialize(examples_df), Output(spark, output_dir))
    return scored_df.select(
        *BOX_KEY, "field_name", "is_held_out", "predicted", "confidence"
    )


def score_templates(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    template_dir: str | None = None
) -> DataFrame:
    """Predict a label for each template box with the model saved by ``learn_box_attributes``."""
    features_df = extract_box_features(
        read_templates(Tables(spark, data_dir), template_dir)
    )
    return predict(
        load_model(Output(spark, model_dir)),
        features_df.select(*BOX_KEY, "field_name", "clues"),
    )


def with_labels(boxes_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join ``labels`` to the boxes on ``BOX_KEY``."""
    # Force a sort-merge join: labels compress so well that Spark would broadcast millions of rows.
    return boxes_df.join(labels.hint("merge"), BOX_KEY, "left")


def extract_box_features(templates: DataFrame) -> DataFrame:
    """Return one row per box, with its position and its features in the ``clues`` column.

    Names and captions are often missing or uninformative, so the features also cover the box's
    width (absolute and relative to its neighbours), its position, and how often it repeats vertically.
    """
    boxes_df = (
        decode_all_templates(templates)
        .select("template_id", "published_at", inline(box_nodes()))
        .selectExpr(
            "*", "get(rect, 0) AS x", "get(rect, 1) AS y", "get(rect, 2) AS width"
        )
    )
    line_window = Window.partitionBy("template_id", "page_no", "y").orderBy(
        "x", "node_no"
    )
    repeat_count = count("*").over(Window.partitionBy("template_id", "x", "width"))
    width = col("width")
    neighbour_widths = (lag(width).over(line_window), lead(width).over(line_window))
    features = concat(
        make_word_features("name", "field_name"),
        make_word_features("tip", "tip"),
        make_feature("kind", "type", "max_len"),
        make_feature("width", log_scale_bucket(width), row_number().over(line_window)),
        make_feature(
            "between",
            *(log_scale_bucket(try_divide(width, other)) for other in neighbour_widths),
        ),
        make_feature("repeats", least(repeat_count, lit(_HIGH_REPEAT_COUNT))),
        make_feature("band", floor(col("y") / _BAND_HEIGHT)),
    )
    return boxes_df.select(
        *BOX_KEY,
        "published_at",
        "field_name",
        "tip",
        "page_no",
        "x",
        "y",
        features.alias("clues"),
    )
