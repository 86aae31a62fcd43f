"""Infer a draft layout from a blank template alone."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    first,
    format_string,
    inline,
    lag,
    lit,
    ltrim,
    mode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from sheetmill.execution import broadcast_if_small, materialize, exclude_matching_keys
from sheetmill.learning.boxes import BOX_KEY, extract_box_features, with_labels
from sheetmill.learning.classifier import (
    HELD_OUT_FROM,
    make_feature,
    is_recent,
    predict,
    train,
)
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables, table_path
from sheetmill.sources.templates import box_names, decode_templates

FORM_TABLES = ("form_stems", "field_overrides", "host_fields", "forms")
LOW_CONFIDENCE_THRESHOLD = 0.9

_READING_ORDER = ("page_no", "y", "x", "node_no")
_OVERRIDES_SQL = """flatten(transform(slots, (affixes, place) -> filter(
    transform(stems, stem -> named_struct(
        'slot', place + 1,
        'attr', stem.attr,
        'targets', filter(entries, e -> e.slot = place + 1 AND e.attr = stem.attr).field_name)),
    (override, no) -> override.slot >= stems[no].first_slot
        AND override.targets != array(affixes.prefix || stems[no].stem || affixes.suffix))))"""


def draft_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Draft a complete layout for manual approval for every template that no form uses.

    Learns each box's label, and each host box's setting, from the manual labels of templates
    published before ``held_out_from``. Detects slots from how boxes repeat down the pages, and
    decomposes field names into prefixes, stems, suffixes and overrides. Returns one row per field
    name that a draft assigns, either to a slot and attr or to a ``host_key``.

    Overwrites ``drafts``, where ``n_doubtful`` counts the low-confidence boxes to review first; the
    four form tables, for ``adopt_draft``; ``undrafted``, the remaining unmapped templates with a
    skip reason; and ``recovery``, the recall of the drafts on the held-out labels.
    """
    tables = Tables(spark, data_dir)
    boxes = extract_box_features(tables.templates)
    boxes = with_labels(with_labels(boxes, tables.field_labels), tables.host_labels)
    is_held_out = is_recent("published_at", held_out_from)
    labelled = materialize(boxes.withColumn("is_held_out", is_held_out))
    mapped_ids = broadcast_if_small(tables.forms.select("template_id"))
    unlabelled = labelled.drop("label", "slot", "host_key").join(
        mapped_ids, "template_id", "left_anti"
    )
    drafts = materialize(
        build_draft_layouts(
            _predict_box_labels(unlabelled, labelled.filter("NOT is_held_out"))
        )
    )
    fields = _get_assigned_fields(drafts)

    unmapped = tables.templates.join(mapped_ids, "template_id", "left_anti")
    Output(spark, output_dir).publish(
        drafts=drafts,
        undrafted=_with_skip_reason(
            decode_templates(exclude_matching_keys(unmapped, drafts, "template_id"))
        ),
        recovery=_compute_field_recall(labelled.filter("is_held_out"), fields),
        **to_form_tables(drafts),
    )
    return fields


def adopt_draft(
    spark: SparkSession, data_dir: str, *, drafts_dir: str, template_id: int
) -> DataFrame:
    """Append an approved draft from ``draft_layouts`` to the form tables, and return its form.

    The form can then be filled as ``draft_<template id>``. This operation is idempotent.
    """
    drafts = Output(spark, drafts_dir)
    is_target_form = col("form_id") == f"draft_{template_id}"
    form = drafts.read("forms").filter(is_target_form)
    if form.isEmpty():
        raise ValueError(f"template {template_id} has no draft")
    for name in FORM_TABLES:
        if Tables(spark, data_dir).read(name).filter(is_target_form).isEmpty():
            rows = drafts.read(name).filter(is_target_form).repartition(1)
            rows.write.parquet(table_path(data_dir, name), "append")
    return form


def build_draft_layouts(boxes: DataFrame) -> DataFrame:
    """Build one draft per template from boxes with ``predicted``, ``confidence`` and ``host_key``.

    Boxes are deduplicated by field name, keeping the first in reading order.
    """
    name_window = Window.partitionBy("template_id", "field_name").orderBy(
        *_READING_ORDER
    )
    assigned = boxes.filter(
        "predicted NOT IN ('host', 'other') OR host_key IS NOT NULL"
    )
    ranked = assigned.repartition("template_id").withColumn(
        "turn", row_number().over(name_window)
    )
    boxes = ranked.filter("turn = 1")
    entries = boxes.withColumnRenamed("predicted", "attr").filter("attr != 'host'")
    decomposed = _with_stems(_with_affixes(_with_slots(entries)))
    layouts = decomposed.groupBy("template_id").agg(
        F.max("slot").alias("capacity"),
        _collect_sorted_set("slot", "prefix", "suffix").alias("affixes"),
        _collect_sorted_set("first_place", "attr", "stem", "first_slot").alias("attrs"),
        _collect_sorted_set("slot", "attr", "field_name").alias("entries"),
    )
    host_field = when(col("predicted") == "host", struct("field_name", "host_key"))
    summaries = boxes.groupBy("template_id").agg(
        sort_array(collect_set(host_field)).alias("host_fields"),
        count_if(col("confidence") < LOW_CONFIDENCE_THRESHOLD).alias("n_doubtful"),
    )
    array_defaults = {
        name: coalesce(name, array()) for name in ("affixes", "attrs", "entries")
    }
    joined = (
        summaries.join(layouts, "template_id", "left")
        .withColumns(array_defaults)
        .selectExpr(
            "*",
            "transform(affixes, a -> named_struct('prefix', a.prefix, 'suffix', a.suffix)) AS slots",
            """transform(attrs, (a, no) -> named_struct(
            'attr', a.attr, 'stem', a.stem, 'first_slot', a.first_slot, 'seq', no + 1)) AS stems""",
        )
    )
    return joined.selectExpr(
        "template_id",
        "coalesce(capacity, 0) AS capacity",
        "slots",
        "stems",
        "entries",
        f"{_OVERRIDES_SQL} AS overrides",
        "host_fields",
        "n_doubtful",
    )


def to_form_tables(drafts: DataFrame) -> dict[str, DataFrame]:
    """Convert drafts to rows of the four form tables, with form ids ``draft_<template id>``."""
    with_form_id = drafts.withColumn(
        "form_id", format_string("draft_%d", "template_id")
    )
    forms = with_form_id.selectExpr(
        "form_id",
        "template_id",
        "greatest(capacity, 1) AS first_capacity",
        "greatest(capacity, 1) AS next_capacity",
        "1 AS next_first_slot",
        "'Sheet_{n}.pdf' AS file_pattern",
        "string(NULL) AS total_field",
        "false AS drop_front_page",
        "true AS need_appearances",
        "true AS keep_layers",
        "slots",
    )
    return {
        "forms": forms,
        "form_stems": with_form_id.select("form_id", inline("stems")),
        "field_overrides": with_form_id.select("form_id", inline("overrides")),
        "host_fields": with_form_id.select("form_id", inline("host_fields")),
    }


def _predict_box_labels(boxes: DataFrame, examples: DataFrame) -> DataFrame:
    """Add each box's ``predicted`` label and ``confidence``, and each host box's ``host_key``."""
    # Host boxes do not repeat, so even a generic name such as Text19 identifies one.
    host_features = concat("clues", make_feature("full_name", "field_name"))
    scored = materialize(
        predict(train(examples), boxes.withColumn("host_clues", host_features))
    )
    host_keys = predict(
        train(
            examples.select(
                host_features.alias("clues"), col("host_key").alias("label")
            )
        ),
        scored.filter("predicted = 'host'").selectExpr(*BOX_KEY, "host_clues AS clues"),
    )
    return with_labels(scored, host_keys.selectExpr(*BOX_KEY, "predicted AS host_key"))


def _get_assigned_fields(drafts: DataFrame) -> DataFrame:
    entries = drafts.selectExpr("*", "inline(entries)").selectExpr(
        "template_id",
        "field_name",
        "capacity",
        "slot",
        "attr",
        "slots[slot - 1].prefix AS prefix",
        "stems[int(array_position(stems.attr, attr)) - 1].stem AS stem",
        "slots[slot - 1].suffix AS suffix",
        "prefix || stem || suffix != field_name AS is_override",
    )
    host_fields = drafts.select("template_id", "capacity", inline("host_fields"))
    return entries.unionByName(host_fields, allowMissingColumns=True)


def _with_skip_reason(undrafted: DataFrame) -> DataFrame:
    reason = when(~col("is_readable"), "corrupt").when(
        size(box_names()) == 0, "no_fields"
    )
    return undrafted.select(
        "template_id", reason.otherwise("nothing_recognised").alias("reason")
    )


def _compute_field_recall(labelled: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the label count and the drafts' recall, separately for entries and host fields."""
    entries = labelled.filter("slot IS NOT NULL AND label NOT IN ('host', 'other')")
    labels_by_kind = {
        "entries": entries.selectExpr(
            "template_id", "field_name", "slot", "label AS attr"
        ),
        "host_fields": labelled.select(
            "template_id", "field_name", "host_key"
        ).dropna(),
    }
    # Force a sort-merge join: Spark's size estimate ignores the number of fields per draft, so it
    # might broadcast them all.
    counts = (
        labels.distinct()
        .join(fields.hint("merge"), labels.columns, "left")
        .selectExpr(
            f"'{kind}' AS kind",
            "count(*) AS n_labelled",
            "count(capacity) AS n_recovered",
        )
        for kind, labels in labels_by_kind.items()
    )
    return DataFrame.union(*counts).withColumn(
        "share", try_divide("n_recovered", "n_labelled")
    )


def _with_slots(entries: DataFrame) -> DataFrame:
    """Number the slots, starting one at each line that repeats most of the first line's attrs."""
    line_window = Window.partitionBy("template_id", "page_no", "y")
    reading_window = Window.partitionBy("template_id").orderBy(*_READING_ORDER)
    with_line_attrs = entries.withColumns(
        {
            "line_attrs": collect_set("attr").over(line_window),
            "opens_line": row_number().over(line_window.orderBy("x", "node_no")) == 1,
        }
    ).withColumn("first_attrs", first("line_attrs").over(reading_window))
    is_slot_start = expr(
        "opens_line AND 2 * size(array_intersect(line_attrs, first_attrs)) > size(first_attrs)"
    )
    return with_line_attrs.withColumns(
        {
            "slot": count_if(is_slot_start).over(reading_window).cast("int"),
            "place": row_number().over(reading_window),
        }
    )


def _with_affixes(entries: DataFrame) -> DataFrame:
    """Add each slot's affixes: the most frequent prefix and suffix shared by adjacent field names.

    Taking the mode tolerates a misspelt name, whereas comparing all of a slot's names would not.
    Pairs that share neither a prefix nor a suffix are ignored.
    """
    slot_window = Window.partitionBy("template_id", "slot")
    paired = entries.withColumn(
        "neighbour", lag("field_name").over(slot_window.orderBy("place"))
    )

    def common_affix(side: str) -> Column:
        lengths = "sequence(1, greatest(length(field_name), 1))"
        n_common = f"size(filter({lengths}, n -> {side}(field_name, n) = {side}(neighbour, n)))"
        return expr(
            f"if(neighbour != field_name, {side}(field_name, {n_common}), NULL)"
        )

    candidates = paired.withColumns(
        {
            "prefix": regexp_replace(common_affix("left"), "[ ._]+$", ""),
            "suffix": ltrim(common_affix("right")),
        }
    )

    def most_frequent(affix: str) -> Column:
        candidate = expr(f"if(prefix || suffix = '', NULL, {affix})")
        return coalesce(mode(candidate, deterministic=True).over(slot_window), lit(""))

    return candidates.withColumns(
        {affix: most_frequent(affix) for affix in ("prefix", "suffix")}
    )


def _with_stems(entries: DataFrame) -> DataFrame:
    """Add each attr's stem: its most frequent field name after stripping the slot's affixes."""
    attr_window = Window.partitionBy("template_id", "attr")
    stripped_name = expr(
        """if(startswith(field_name, prefix) AND endswith(field_name, suffix),
              substr(field_name, length(prefix) + 1, length(field_name) - length(prefix || suffix)),
              NULL)"""
    )
    return entries.withColumns(
        {
            "stem": coalesce(
                mode(stripped_name, deterministic=True).over(attr_window), "attr"
            ),
            "first_slot": F.min("slot").over(attr_window),
            "first_place": F.min("place").over(attr_window),
        }
    )


def _collect_sorted_set(*columns: str) -> Column:
    return sort_array(collect_set(struct(*columns)))
