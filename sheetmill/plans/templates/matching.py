"""Jobs that match collected templates to known layouts and report field mismatches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    replace,
    row_number,
    size,
    struct,
)

from sheetmill.execution import broadcast_if_small, materialize
from sheetmill.functions.text import ascii_lower
from sheetmill.operators.layouts import get_form_fields, get_active_entries
from sheetmill.operators.similarity import fuzzy_join, choose_segment_count
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import (
    box_names,
    box_nodes,
    decode_all_templates,
    read_templates,
)


def match_templates_to_forms(
    spark: SparkSession, data_dir: str, template_dir: str | None = None, n_best: int = 3
) -> DataFrame:
    """Return the ``n_best`` most similar layouts for each template, so that one can be reused.

    ``similarity`` is the Jaccard similarity of the template's box names and the form's field
    names. Only pairs that share at least one name are generated.
    """
    tables = Tables(spark, data_dir)
    overlaps = compute_name_overlaps(
        _extract_box_names(read_templates(tables, template_dir)),
        get_form_fields(tables),
    )
    rank_window = Window.partitionBy("template_id").orderBy(
        desc("similarity"), "form_id"
    )
    return (
        overlaps.selectExpr(
            "*", "n_shared / (n_names + n_fields - n_shared) AS similarity"
        )
        .select(
            "template_id",
            row_number().over(rank_window).alias("match_rank"),
            "form_id",
            "n_shared",
            expr("n_fields - n_shared AS n_missing"),
            "similarity",
        )
        .filter(col("match_rank") <= n_best)
    )


def suggest_field_names(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Suggest overrides where a template misspells a field that its layout expects.

    A template matches the form with which it shares the most names, provided they cover more than
    half of the form's fields. For each missing field, the ``suggestion`` is the closest unmatched
    box name within edit distance 2, ignoring spaces and case, or null if there is none.
    """
    tables = Tables(spark, data_dir)
    fields = get_form_fields(tables)
    templates = materialize(_extract_box_names(read_templates(tables, template_dir)))
    partial_matches = _find_best_matching_forms(templates, fields).filter(
        "n_shared < n_fields"
    )
    expected_fields = fields.groupBy("form_id").agg(
        collect_list("field_name").alias("expected")
    )
    field_diffs = materialize(
        partial_matches.select("template_id", "form_id")
        .join(templates, "template_id")
        .join(broadcast_if_small(expected_fields), "form_id")
        .select(
            "template_id",
            "form_id",
            array_except("expected", "names").alias("lacking"),
            array_except("names", "expected").alias("spare"),
            choose_segment_count(size("names")).alias("n_segments"),
        )
    )
    fuzzy_matches = fuzzy_join(
        _normalize_field_names(field_diffs, "lacking"),
        _normalize_field_names(field_diffs, "spare"),
        ["template_id"],
    )
    nearest_matches = fuzzy_matches.groupBy(
        "template_id", col("left.name").alias("field_name")
    ).agg(F.min(struct("distance", "right.name")).alias("nearest"))
    return (
        field_diffs.select(
            "template_id", explode("lacking").alias("field_name"), "form_id"
        )
        .join(nearest_matches, ["template_id", "field_name"], "left")
        .selectExpr(
            "* EXCEPT (nearest)", "nearest.name AS suggestion", "nearest.distance"
        )
    )


def check_layouts_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each layout entry against the manual labels from proof sheets.

    A guessed layout may fill a box that exists but is meant for something else. Each entry is
    compared with every labeled box of that name on all templates matched to the form, as in
    ``suggest_field_names``. ``is_doubted`` is true if most labels give a different attr or slot.
    """
    tables = Tables(spark, data_dir)
    labeled_ids = tables.field_labels.select("template_id").distinct()
    decoded_templates = decode_all_templates(
        tables.templates.join(labeled_ids, "template_id", "left_semi")
    )
    templates = materialize(
        decoded_templates.select(
            "template_id", box_names().alias("names"), box_nodes().alias("boxes")
        )
    )
    label_counts = (
        templates.select("template_id", inline("boxes"))
        .join(tables.field_labels, ["template_id", "node_no"])
        .join(
            _find_best_matching_forms(templates, get_form_fields(tables)), "template_id"
        )
        .groupBy("form_id", "field_name", "label", col("slot").alias("labelled_slot"))
        .agg(count("*").alias("n"))
    )
    return (
        get_active_entries(tables)
        .join(label_counts, ["form_id", "field_name"])
        .groupBy("form_id", "slot", "attr", "field_name")
        .agg(
            expr("sum(n) AS n_labels"),
            expr("sum(if(label = attr AND labelled_slot = slot, n, 0)) AS n_agreeing"),
        )
        .withColumn("is_doubted", expr("n_agreeing * 2 < n_labels"))
    )


def _find_best_matching_forms(templates: DataFrame, fields: DataFrame) -> DataFrame:
    """Return each template's top form by shared names, if they cover over half of its fields."""
    rank_window = Window.partitionBy("template_id").orderBy(desc("n_shared"), "form_id")
    ranked = compute_name_overlaps(templates, fields).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter("place = 1 AND n_shared * 2 > n_fields")


def _extract_box_names(templates: DataFrame) -> DataFrame:
    return decode_all_templates(templates).select(
        "template_id", box_names().alias("names")
    )


def compute_name_overlaps(templates: DataFrame, fields: DataFrame) -> DataFrame:
    """Count ``n_shared`` names per template (of size ``n_names``) and form (size ``n_fields``)."""
    fields_with_counts = fields.withColumn(
        "n_fields", count("*").over(Window.partitionBy("form_id"))
    )
    template_fields = templates.selectExpr(
        "template_id", "names", "size(names) AS n_names"
    ).select("template_id", "n_names", explode_outer("names").alias("field_name"))
    shared_fields = template_fields.join(
        broadcast_if_small(fields_with_counts), "field_name"
    )
    grouped_by_pair = shared_fields.groupBy(
        "template_id", "n_names", "form_id", "n_fields"
    )
    return grouped_by_pair.agg(count("*").alias("n_shared"))


def _normalize_field_names(field_diffs: DataFrame, names_col: str) -> DataFrame:
    exploded = field_diffs.select(
        "template_id", "n_segments", explode(names_col).alias("name")
    )
    return exploded.withColumn("text", ascii_lower(replace("name", lit(" "))))
