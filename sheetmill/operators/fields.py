"""Map placed candidates to form field values.

``resolve_field_values`` returns one row per value and needs no shuffle. ``field_maps``
returns one array per sheet; it shuffles candidates rather than values, which outnumber them tenfold.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from sheetmill.execution import broadcast_if_small, distribute
from sheetmill.operators.candidates import (
    ATTRIBUTE_SOURCES,
    attribute_value,
    with_birth_text,
)
from sheetmill.operators.layouts import build_write_plan
from sheetmill.operators.placement import SHEET_KEY, with_sheet_metadata
from sheetmill.operators.requests import build_host_value_maps, join_form_settings
from sheetmill.sources.tables import FormSettings


def compute_field_writes(
    placed_df: DataFrame, settings: FormSettings, plan: DataFrame
) -> DataFrame:
    """Return one row per field write on a sheet, with its ``value`` and ``is_kept`` flag.

    ``plan`` is the write plan or a subset of it; its columns are passed through. Host fields and
    the roster total are written with a sheet's first candidate.
    """
    slot_key = ["form_id", "first_slot", "slot"]
    plan = plan.withColumnRenamed("due_slot", "slot")
    write_struct = struct(
        *(column for column in plan.columns if column not in slot_key)
    )
    slot_writes = plan.groupBy(*slot_key).agg(
        collect_list(write_struct).alias("writes")
    )
    joined_df = _with_host_values(placed_df, settings).join(
        broadcast_if_small(slot_writes), slot_key
    )
    writes = with_birth_text(joined_df).selectExpr("*", "explode(writes) AS write")
    return writes.select(
        expr("* EXCEPT (write, writes)"), "write.*", *_write_result_columns()
    )


def resolve_field_values(
    placed_df: DataFrame, settings: FormSettings, plan: DataFrame | None = None
) -> DataFrame:
    """Return one row per sheet and written ``field_name``, with its final ``value``."""
    plan = build_write_plan(settings) if plan is None else plan
    return compute_field_writes(placed_df, settings, plan).filter("is_kept")


def field_maps(
    placed_df: DataFrame,
    settings: FormSettings,
    keep: Sequence[str] = (),
    partition_by: Sequence[str] = SHEET_KEY,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per sheet with its metadata and ``fields`` (final values, sorted by name).

    ``keep`` lists extra columns to retain, which must be constant within a sheet. Sheets with equal
    ``partition_by`` values share a partition, so grouping them needs no further shuffle.
    Alternatively, ``deal`` is a custom function that repartitions the candidates by sheet; any
    columns it adds are retained.
    """
    sheet_cols = ["roster_id", "sheet_no", "form_id", "host_id", "roster_total", *keep]
    candidates = with_birth_text(placed_df).select(
        *sheet_cols, struct(*ATTRIBUTE_SOURCES).alias("occupant")
    )
    sorted_candidates = sort_array(collect_list("occupant")).alias("occupants")
    partitioned_df = deal(candidates) if deal else distribute(candidates, *partition_by)
    sheets = partitioned_df.groupBy(*partitioned_df.drop("occupant").columns).agg(
        sorted_candidates
    )
    write_struct = struct(
        "field_name", "due_slot", "replaced_at", "host_key", "attr_no"
    )
    grouped_plan = build_write_plan(settings).groupBy("form_id", "first_slot")
    sheet_writes = grouped_plan.agg(
        sort_array(collect_list(write_struct)).alias("writes")
    )
    return (
        _with_host_values(
            with_sheet_metadata(join_form_settings(sheets, settings.forms)), settings
        )
        .join(broadcast_if_small(sheet_writes), ["form_id", "first_slot"], "left")
        .select(
            expr("* EXCEPT (occupants, writes, host_values)"), _sheet_field_entries()
        )
    )


def _with_host_values(df: DataFrame, settings: FormSettings) -> DataFrame:
    return df.join(
        broadcast_if_small(build_host_value_maps(settings.host_settings)),
        "host_id",
        "left",
    )


@cache
def _write_result_columns() -> tuple[Column, Column]:
    write = col("write")
    return _resolve_write_value(write, col).alias("value"), _is_kept(write).alias(
        "is_kept"
    )


@cache
def _sheet_field_entries() -> Column:
    def to_field_entry(write: Column) -> Column:
        candidate = col("occupants")[write["due_slot"] - col("first_slot")]
        value = _resolve_write_value(write, candidate.getField)
        return struct(write["field_name"].alias("field_name"), value.alias("value"))

    final_writes = F.filter(
        coalesce("writes", array()),
        lambda write: (write["due_slot"] <= col("last_slot")) & _is_kept(write),
    )
    return transform(final_writes, to_field_entry).alias("fields")


def _resolve_write_value(
    write: Column, get_candidate_col: Callable[[str], Column]
) -> Column:
    """Return the write's candidate attribute or host value, or the roster total if it has neither."""
    return coalesce(
        attribute_value(write["attr_no"], get_candidate_col),
        col("host_values")[write["host_key"]],
        col("roster_total").cast("string"),
    )


def _is_kept(write: Column) -> Column:
    return coalesce(write["replaced_at"] > col("last_slot"), lit(True))
