"""Build layouts, which map form fields to their values. Reads only the small settings tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    row_number,
    sort_array,
    struct,
)

from sheetmill.operators.candidates import attribute_position
from sheetmill.sources.tables import FormSettings

# Write stages, in the order they are applied to a sheet.
HOST_STAGE, TOTAL_STAGE, CANDIDATE_STAGE = 0, 1, 2


def build_layout_entries(settings: FormSettings) -> DataFrame:
    """Return one row per form, slot, attribute and field name.

    Each row also has ``seq``, ``is_override`` and ``attr_no``. A field name concatenates the slot
    prefix, attribute stem and slot suffix, unless an override lists other names. ``attr_no`` is
    null for attributes that are declared but never written.
    """
    slots = settings.forms.selectExpr(
        "form_id", "posexplode(slots) AS (place, affixes)"
    )
    slot_attrs = (
        settings.form_stems.join(slots.withColumn("slot", col("place") + 1), "form_id")
        .filter("slot >= first_slot")
        .join(settings.field_overrides, ["form_id", "slot", "attr"], "left")
    )
    names_sql = "coalesce(array_distinct(targets), array(affixes.prefix || stem || affixes.suffix))"
    return slot_attrs.select(
        "form_id",
        "slot",
        "attr",
        explode(expr(names_sql)).alias("field_name"),
        "seq",
        isnotnull("targets").alias("is_override"),
        attribute_position("attr").alias("attr_no"),
    )


def get_active_entries(settings: FormSettings) -> DataFrame:
    """Return the layout entries whose attribute is actually written."""
    return build_layout_entries(settings).filter("attr_no IS NOT NULL")


def get_slot_attributes(settings: FormSettings) -> DataFrame:
    """Return the sorted attributes (``printed``) of each form and slot that has an active entry."""
    printed_attrs = sort_array(collect_set(struct("attr", "attr_no")))
    return (
        get_active_entries(settings)
        .groupBy("form_id", "slot")
        .agg(printed_attrs.alias("printed"))
    )


def count_unmapped_slots(settings: FormSettings) -> DataFrame:
    """Count each form's assignable slots that have no active entry, as ``n_unserved_slots``."""
    mapped_slots = (
        get_active_entries(settings)
        .groupBy("form_id")
        .agg(collect_set("slot").alias("served"))
    )
    forms = settings.forms.join(mapped_slots, "form_id", "left").selectExpr(
        "form_id",
        "bigint(next_first_slot) + next_capacity - 1 AS next_last_slot",
        "next_last_slot - greatest(first_capacity, next_first_slot - 1) AS n_only_later",
        "first_capacity + greatest(n_only_later, 0) AS n_in_use",
        """filter(coalesce(served, array()), slot -> slot <= first_capacity
               OR (slot >= next_first_slot AND slot <= next_last_slot)) AS served_in_use""",
    )
    return forms.selectExpr(
        "form_id", "n_in_use - size(served_in_use) AS n_unserved_slots"
    )


def get_field_sources(settings: FormSettings) -> DataFrame:
    """Union all sources of field values: host fields, the total field and active layout entries.

    ``stage`` identifies the source type. ``host_key`` is set only for host fields, and ``slot``
    only for layout entries.
    """
    host_fields = settings.host_fields.selectExpr("*", f"{HOST_STAGE} AS stage")
    total_fields = settings.forms.filter("total_field IS NOT NULL").selectExpr(
        "form_id", "total_field AS field_name", f"{TOTAL_STAGE} AS stage"
    )
    entries = get_active_entries(settings).selectExpr(
        "*", f"{CANDIDATE_STAGE} AS stage"
    )
    constant_fields = host_fields.unionByName(total_fields, allowMissingColumns=True)
    return constant_fields.unionByName(entries, allowMissingColumns=True)


def get_form_fields(settings: FormSettings) -> DataFrame:
    """Return one row per form and written field name, with its number of sources."""
    sources = get_field_sources(settings).join(settings.forms, "form_id", "left_semi")
    return sources.groupBy("form_id", "field_name").agg(count("*").alias("n_sources"))


def build_write_plan(settings: FormSettings) -> DataFrame:
    """List the writes of a full sheet for each form and possible starting slot.

    Conflicts on a field are last-write-wins. Slots fill in order, so the final write depends only
    on how full the sheet is and can be resolved here without shuffling the values. A write applies
    once slot ``due_slot`` is occupied and is overwritten once slot ``replaced_at`` is occupied.
    """
    first_slots = settings.forms.selectExpr(
        "form_id", "explode(array_distinct(array(1, next_first_slot))) AS first_slot"
    )
    writes = (
        get_field_sources(settings)
        .join(first_slots, "form_id")
        .selectExpr("*", "coalesce(slot, first_slot) AS due_slot")
        .filter("due_slot >= first_slot")
    )
    field_window = Window.partitionBy("form_id", "first_slot", "field_name")
    ordered_window = field_window.orderBy("stage", "slot", "seq", "attr")
    return writes.select(
        "form_id",
        "first_slot",
        "due_slot",
        "field_name",
        "host_key",
        "attr_no",
        row_number().over(ordered_window).alias("write_no"),
        lead("due_slot").over(ordered_window).alias("replaced_at"),
    )
