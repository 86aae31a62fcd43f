"""Jobs that publish the field values of all requested forms as tables for downstream systems."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, count_if, expr, now

from sheetmill.execution import (
    with_columns_no_inline,
    join_skewed,
    materialize,
    run_concurrently,
    small_sorts,
    source_bytes,
    prefiltered_anti_join,
)
from sheetmill.functions.dates import hours_after
from sheetmill.operators.candidates import CANDIDATE_KEY
from sheetmill.operators.fields import field_maps, resolve_field_values
from sheetmill.operators.layouts import count_unmapped_slots
from sheetmill.operators.placement import (
    SHEET_KEY,
    prefilter_by_rosters,
    place_rows,
    with_roster_totals,
)
from sheetmill.operators.reading import ReadingRules
from sheetmill.operators.requests import (
    get_ready_requests,
    build_skip_report,
    get_requested_forms,
    with_skip_reason,
)
from sheetmill.sinks.compression import choose_compression
from sheetmill.sinks.tables import Output
from sheetmill.sources.numbered import with_numbered_lines
from sheetmill.sources.tables import Tables

_BUCKETED_SHEET_KEY = ["key_bucket", *SHEET_KEY]
# Initial size estimate for stored field maps. The bucket count grows if the table exceeds it.
_MAP_BYTES_PER_ROSTER_BYTE = 2


def fill_requested_forms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numbered_dir: str | None = None,
    **rules,
) -> DataFrame:
    """Fill all requested forms in a single run and publish the field values.

    Overwrites the tables ``field_values`` (partitioned by form), ``quarantine`` (requests and
    loaded rosters that cannot be filled, with reasons) and ``overfull_forms`` (forms that accept
    more candidates than they have slots for). See ``fill_form`` for ``numbered_dir``.
    """
    tables = with_numbered_lines(Tables(spark, data_dir), numbered_dir)
    output = Output(spark, output_dir)
    values_table = output.table("field_values", partition_by=["form_id"])
    placements = ReadingRules(**rules).place_rosters(
        tables.roster_rows, get_ready_requests(tables), tables
    )
    values = resolve_field_values(placements, tables)
    unlisted_rosters = (
        tables.roster_rows.select("roster_id")
        .distinct()
        .join(tables.rosters, "roster_id", "left")
        .filter("host_id IS NULL")
        .selectExpr("roster_id", "'unlisted_roster' AS reason")
    )
    skipped_requests = build_skip_report(
        with_skip_reason(get_requested_forms(tables.rosters), tables), "roster_id"
    )
    with small_sorts(tables.roster_rows):
        run_concurrently(
            spark,
            partial(
                values_table.replace, values.select(*SHEET_KEY, "field_name", "value")
            ),
            partial(
                output.publish,
                quarantine=skipped_requests.unionByName(
                    unlisted_rosters, allowMissingColumns=True
                ),
                overfull_forms=count_unmapped_slots(tables).filter(
                    "n_unserved_slots > 0"
                ),
            ),
        )
    return values_table.read()


def sheet_field_maps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numbered_dir: str | None = None,
    compression: str | None = None,
    **rules,
) -> DataFrame:
    """Export one self-contained record per sheet for an external renderer.

    Overwrites ``sheets`` with JSON Lines partitioned by form. Each record has the sheet's file
    name, template, viewer options and full field map. The ``sheets/_CURRENT`` file points to the
    directory of the latest completed export. See ``fill_form`` for ``numbered_dir``.

    ``compression`` is ``none``, or ``gzip`` for ``.json.gz`` files. If it is unset, exports of
    more than 500,000 roster lines use gzip.
    """
    tables = with_numbered_lines(Tables(spark, data_dir), numbered_dir)
    placements = ReadingRules(**rules).place_rosters(
        tables.roster_rows, get_ready_requests(tables), tables
    )
    sheets = field_maps(placements, tables)
    export_table = Output(spark, output_dir).table(
        "sheets",
        partition_by=["form"],
        format="json",
        compression=choose_compression(tables.roster_rows, compression),
    )
    export_table.replace(
        sheets.select(
            *SHEET_KEY,
            "file_name",
            "template_id",
            "need_appearances",
            "keep_layers",
            "n_candidates",
            "fields",
            # Spark omits partition columns from the records, so partition by a copy of form_id.
            col("form_id").alias("form"),
        )
    )
    return export_table.read().drop("form")


def merge_late_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after_hours: int = 24,
    **rules,
) -> DataFrame:
    """Merge late-arriving roster lines into the stored field values, and return sheets to reprint.

    A line is late if it was loaded more than ``late_after_hours`` after its export. It is inserted
    by line number, shifting all later candidates. The ``field_maps`` table holds each sheet's
    values and is bootstrapped from the on-time lines if it does not exist. The ``merged`` table
    checkpoints each request's total and last load time, and only rosters where these have changed
    are recomputed. Changed sheets are upserted, returned and appended to ``reprints``, so the
    merge is idempotent. The reading rules are persisted with the output.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    field_maps_table = output.table("field_maps", key=SHEET_KEY)
    state_table = output.table("merged")
    requests = get_ready_requests(tables)
    current_state = materialize(
        with_roster_totals(requests, tables.roster_rows).select(
            "form_id", "roster_id", "roster_total", "n_sheets", "last_loaded_at"
        )
    )
    reading_rules = ReadingRules(**rules).continuing(output)
    # Field maps are much wider than candidate rows, so repartition by bucket before building them.
    n_buckets = field_maps_table.settle_buckets(
        _MAP_BYTES_PER_ROSTER_BYTE * source_bytes(tables.roster_rows)
    )
    repartition_by_bucket = partial(field_maps_table.deal, n_buckets=n_buckets)
    compute_values = partial(
        _compute_sheet_values, tables, reading_rules, repartition_by_bucket
    )
    is_late = col("loaded_at") > hours_after("exported_at", late_after_hours)
    if field_maps_table.exists():
        previous_state = state_table.read_or_empty(current_state.schema)
        delta = current_state.subtract(previous_state).union(
            previous_state.subtract(current_state)
        )
    else:
        export_times = tables.rosters.select("roster_id", "exported_at")
        rows_with_export_time = join_skewed(
            tables.roster_rows, export_times, ["roster_id"]
        )
        delta = materialize(
            rows_with_export_time.filter(is_late).select(*CANDIDATE_KEY).distinct()
        )
        on_time_rows = prefiltered_anti_join(tables.roster_rows, delta)
        field_maps_table.replace(
            compute_values(on_time_rows, requests).drop("key_bucket"), n_buckets
        )

    affected_rosters = materialize(delta.select("roster_id").distinct())
    rows = prefilter_by_rosters(tables.roster_rows, affected_rosters)
    old_sheets = prefilter_by_rosters(field_maps_table.read(), affected_rosters)
    requests = requests.join(affected_rosters, "roster_id", "left_semi")
    late_counts = (
        place_rows(rows.select(*CANDIDATE_KEY, "loaded_at"), requests)
        .groupBy(*SHEET_KEY)
        .agg(count_if(is_late).alias("n_late"))
    )
    # Two string arrays take fewer shuffle bytes than one array of structs.
    old_field_arrays = old_sheets.selectExpr(
        *SHEET_KEY, "fields.field_name AS names", "fields.value AS old_values"
    )
    changes = _find_changed_sheets(
        repartition_by_bucket(old_field_arrays), compute_values(rows, requests)
    )
    reprints = changes.join(
        repartition_by_bucket(late_counts).hint("shuffle_hash"), _BUCKETED_SHEET_KEY
    ).drop("key_bucket")
    has_changed = not affected_rosters.isEmpty()
    if has_changed:
        keys_with_totals = old_sheets.select(*SHEET_KEY).join(
            current_state, ["form_id", "roster_id"], "left"
        )
        obsolete_sheets = keys_with_totals.filter("sheet_no > coalesce(n_sheets, 0)")
        reprints_table = output.table("reprints")
        reprints_table.append(reprints.withColumn("merged_at", now()))
        latest_version = reprints_table.current()
        reprints = reprints_table.read(
            latest_version._replace(folders=[latest_version.name])
        ).drop("merged_at")
        field_maps_table.upsert(
            reprints.select(*SHEET_KEY, "fields"), clear=obsolete_sheets, is_dealt=True
        )
    else:
        reprints = reprints.limit(0)
    # Write the checkpoint last so that an interrupted job can simply be rerun.
    if has_changed or not state_table.exists():
        state_table.replace(current_state)
    return reprints.drop("fields")


def _compute_sheet_values(
    tables: Tables,
    reading: ReadingRules,
    deal: Callable[[DataFrame], DataFrame],
    roster_rows: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    placements = reading.place_rosters(roster_rows, requests, tables)
    return field_maps(placements, tables, deal=deal).select(
        *_BUCKETED_SHEET_KEY, "fields"
    )


def _find_changed_sheets(old_sheets: DataFrame, new_sheets: DataFrame) -> DataFrame:
    """Return the inserted or updated sheets in ``new_sheets``, joining per sheet, not per value."""
    field_diff_sql = """map_values(map_zip_with(
        map_from_arrays(coalesce(names, array()), coalesce(old_values, array())),
        map_from_entries(fields),
        (name, old, new) ->
            CASE WHEN old IS NULL THEN 'added' WHEN old != new THEN 'changed' END))"""
    joined = new_sheets.join(old_sheets.hint("merge"), _BUCKETED_SHEET_KEY, "left")
    return (
        with_columns_no_inline(joined, outcomes=array_compact(expr(field_diff_sql)))
        .selectExpr(
            *_BUCKETED_SHEET_KEY,
            "fields",
            "if(names IS NULL, 'inserted', 'updated') AS change",
            "bigint(size(array_remove(outcomes, 'changed'))) AS n_added",
            "size(outcomes) - n_added AS n_changed",
        )
        .filter("change = 'inserted' OR n_added + n_changed > 0")
    )
