"""Layout audits that find overwritten, unmatched, truncated or changed field values.

Audits that target specific fields filter the write plan first, so no other values are computed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from sheetmill.execution import broadcast_if_small
from sheetmill.operators.fields import resolve_field_values, compute_field_writes
from sheetmill.operators.layouts import build_write_plan
from sheetmill.operators.placement import (
    SHEET_KEY,
    prefilter_by_rosters,
    place_printed_candidates,
    with_roster_totals,
)
from sheetmill.operators.requests import get_ready_requests
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import (
    explode_form_boxes,
    explode_form_nodes,
    load_form_templates,
)

_FIELD_KEY = ["form_id", "field_name"]


def field_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields written more than once on a sheet, with their first and final values.

    ``is_lossy`` indicates whether a different value was overwritten.
    """
    tables = Tables(spark, data_dir)
    collision_plan = build_write_plan(tables).filter(
        "write_no > 1 OR replaced_at IS NOT NULL"
    )
    requests = get_ready_requests(tables).join(
        broadcast_if_small(collision_plan), "form_id", "left_semi"
    )
    placements = place_printed_candidates(
        prefilter_by_rosters(tables.roster_rows, requests), requests
    )
    write_struct = expr(
        "struct(write_no, value, if(attr_no IS NULL, NULL, slot) AS slot)"
    )
    writes_by_field = (
        compute_field_writes(placements, tables, collision_plan)
        .groupBy(*SHEET_KEY, "field_name")
        .agg(collect_list(write_struct).alias("writes"))
    )
    return writes_by_field.filter("size(writes) > 1").selectExpr(
        *SHEET_KEY,
        "field_name",
        "bigint(size(writes)) AS n_writes",
        "array_min(writes).value AS first_value",
        "array_min(writes).slot AS first_slot",
        "array_max(writes).value AS kept_value",
        "array_max(writes).slot AS kept_slot",
        "size(array_distinct(writes.value)) > 1 AS is_lossy",
    )


def unmatched_fields(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Return the fields that are written but not rendered because the document has no matching box.

    ``reason`` is ``dropped_page`` if continuation sheets omit the box's page, ``group`` if the
    name only groups other fields, and ``absent`` otherwise.
    """
    tables = Tables(spark, data_dir)
    templates = load_form_templates(tables, template_dir)
    template_fields = (
        explode_form_nodes(templates)
        .groupBy(*_FIELD_KEY)
        .agg(coalesce(F.max("page_no"), lit(0)).alias("last_page"))
    )
    reason_sql = """CASE WHEN last_page IS NULL THEN 'absent' WHEN last_page = 0 THEN 'group'
                     WHEN last_page = 1 THEN 'dropped_page' END"""
    readable_forms = templates.filter("template_status = 'readable'").select("form_id")
    flagged_plan = (
        build_write_plan(tables)
        .join(
            tables.forms.select("form_id", "drop_front_page").join(
                readable_forms, "form_id"
            ),
            "form_id",
        )
        .join(template_fields, _FIELD_KEY, "left")
        .withColumn("reason", expr(reason_sql))
        .filter(
            "reason != 'dropped_page' OR (reason = 'dropped_page' AND drop_front_page)"
        )
        .drop("last_page", "drop_front_page")
    )
    values = resolve_field_values(_place_ready_requests(tables), tables, flagged_plan)
    unmatched = values.filter("reason != 'dropped_page' OR is_continuation")
    return unmatched.groupBy(*_FIELD_KEY, "reason").agg(
        count("*").alias("n_sheets"),
        count_distinct("roster_id").alias("n_rosters"),
        count_if(col("value") != "").alias("n_nonempty"),
    )


def overflowing_values(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Return the values that exceed their box's maximum length, with the truncated text."""
    tables = Tables(spark, data_dir)
    boxes = explode_form_boxes(load_form_templates(tables, template_dir))
    length_limited_plan = build_write_plan(tables).join(
        boxes.filter("max_len IS NOT NULL"), _FIELD_KEY
    )
    values = resolve_field_values(
        _place_ready_requests(tables), tables, length_limited_plan
    )
    visible_values = values.filter("page_no > 1 OR NOT is_continuation")
    return visible_values.filter("length(value) > max_len").selectExpr(
        *SHEET_KEY,
        "node_no",
        "field_name",
        "value",
        "length(value) AS n_chars",
        "max_len",
        "substr(value, max_len + 1) AS cut_text",
    )


def box_fill_rates(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Count how often each box of each form is populated, blank or not written."""
    tables = Tables(spark, data_dir)
    values = resolve_field_values(_place_ready_requests(tables), tables)
    value_counts = values.groupBy(*_FIELD_KEY, "is_continuation").agg(
        count_if(col("value") != "").alias("n_text"),
        count_if(col("value") == "").alias("n_blank"),
    )
    document_counts = (
        with_roster_totals(get_ready_requests(tables), tables.roster_rows)
        .groupBy("form_id")
        .agg(
            expr("sum(n_sheets) AS n_sheets"),
            expr(
                "sum(if(drop_front_page, least(n_sheets, 1), n_sheets)) AS n_front_pages"
            ),
        )
    )
    boxes = (
        explode_form_boxes(load_form_templates(tables, template_dir))
        .join(document_counts, "form_id", "left")
        .selectExpr(
            "*", "coalesce(if(page_no = 1, n_front_pages, n_sheets), 0) AS n_documents"
        )
    )
    has_box = "page_no > 1 OR NOT is_continuation"
    return (
        boxes.join(value_counts, _FIELD_KEY, "left")
        .groupBy("form_id", "node_no", "field_name", "n_documents")
        .agg(
            expr(f"coalesce(sum(n_text) FILTER (WHERE {has_box}), 0) AS n_text"),
            expr(f"coalesce(sum(n_blank) FILTER (WHERE {has_box}), 0) AS n_blank"),
        )
        .selectExpr("*", "n_documents - n_text - n_blank AS n_unwritten")
    )


def layout_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_form: str = "bronze_cross_draft",
    new_form: str = "bronze_cross",
) -> DataFrame:
    """Return a field-level diff of existing sheets for a migration from one form to another.

    Covers the rosters that request ``old_form`` and whose host is ready for both forms.
    """
    tables = Tables(spark, data_dir)
    affected_rosters = tables.rosters.filter(array_contains("form_ids", old_form))
    comparison_tables = tables.replace(
        rosters=affected_rosters.withColumn("form_ids", lit([old_form, new_form]))
    )
    n_ready = count("*").over(Window.partitionBy("roster_id"))
    requests = (
        get_ready_requests(comparison_tables)
        .withColumn("n_ready", n_ready)
        .filter("n_ready = 2")
    )
    values = resolve_field_values(
        place_printed_candidates(
            prefilter_by_rosters(tables.roster_rows, affected_rosters), requests
        ),
        tables,
    )
    value_pairs = values.groupBy("roster_id", "sheet_no", "field_name").agg(
        F.max(when(col("form_id") == old_form, col("value"))).alias("old_value"),
        F.max(when(col("form_id") == new_form, col("value"))).alias("new_value"),
    )
    return value_pairs.filter("old_value IS DISTINCT FROM new_value").selectExpr(
        "roster_id",
        "sheet_no",
        "field_name",
        """CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
           ELSE 'changed' END AS change""",
        "old_value",
        "new_value",
    )


def _place_ready_requests(tables: Tables) -> DataFrame:
    return place_printed_candidates(tables.roster_rows, get_ready_requests(tables))
