"""Render uploaded CSV rosters to documents, with one output folder per upload path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, struct

from sheetmill.execution import (
    broadcast_if_small,
    join_skewed,
    materialize,
    run_concurrently,
    repartition_if_small,
)
from sheetmill.functions.paths import build_relative_path
from sheetmill.operators.documents import (
    MANIFEST_COLUMNS,
    document_path,
    fetch_filled_documents,
    render_sheets,
    parse_document_nodes,
)
from sheetmill.operators.fields import field_maps
from sheetmill.operators.placement import SHEET_KEY, list_sheets, sheet_for_candidate
from sheetmill.operators.reading import ReadingRules
from sheetmill.operators.requests import (
    filter_readable_templates,
    build_skip_report,
    with_skip_reason,
)
from sheetmill.operators.upload_requests import get_ready_uploads
from sheetmill.sinks.documents import publish_documents
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import explode_form_boxes, load_form_templates
from sheetmill.sources.uploads import (
    VERSION_ORDER,
    select_file_versions,
    is_valid,
    get_latest_valid_uploads,
    get_quarantined_uploads,
    get_upload_statuses,
    read_uploads_with_form_and_host,
)

# The most common non-standard header names and date formats found in exports.
COMMON_HEADER_NAMES = {
    "Province": "State/Provicne",
    "E-mail": "Email",
    "City": " City",
    "PostalCode": "postal code",
}
COMMON_DATE_FORMATS = ("d/M/y HH:mm", "d/M/yy")


def csv_rosters_to_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    form_id: str | None = None,
    host_id: int | None = None,
    template_dir: str | None = None,
    **rules,
) -> DataFrame:
    """Render the latest valid upload of each path to one named file per sheet.

    Reads ``roster_files``, or treats the files in ``csv_dir`` as uploads by ``host_id`` for
    ``form_id``. Writes ``documents/<path>/<file name>`` and overwrites the tables ``manifest``,
    ``quarantine`` (unreadable uploads) and ``skipped`` (requests that cannot be fulfilled).
    Returns the values of the filled boxes, read back from the written files. A failed run leaves
    the output unchanged.
    """
    reading_rules = ReadingRules(**rules)
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    uploads = read_uploads_with_form_and_host(tables, csv_dir, form_id, host_id)
    templates, upload_statuses = _load_templates_and_validate_uploads(
        tables, template_dir, uploads
    )
    latest_uploads = get_latest_valid_uploads(upload_statuses)

    requests = filter_readable_templates(
        get_ready_uploads(latest_uploads, tables), templates
    )
    sheets = field_maps(
        reading_rules.place_uploads(requests, uploads, tables), tables, ["file_path"]
    )
    rendered = render_sheets(
        sheets.withColumn("path", document_path("file_path")), templates
    )
    manifest = rendered.selectExpr(
        *MANIFEST_COLUMNS,
        "file_path",
        "path",
        "fields.field_name AS field_names",
        "content",
    )
    publish_documents(
        output, manifest, _build_reports(upload_statuses, tables, templates)
    )
    return _get_filled_boxes(
        output.read("manifest"), output.path("documents"), templates
    )


def rerun_reuploaded_rosters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    form_id: str | None = None,
    host_id: int | None = None,
    template_dir: str | None = None,
    **rules,
) -> DataFrame:
    """Incrementally update each upload path's folder and flag its files as current or stale.

    Each printable upload counts as a run. A run overwrites files by name and never deletes, so a
    shorter roster leaves stale files, which ``manifest`` identifies. The ``runs`` table tracks the
    applied uploads. Uploads may arrive out of order or more than once: each file reflects the
    latest run that produces it, and only that version is rendered. Render results are appended to
    ``outcomes``. Files in ``csv_dir`` that were already printed are not reopened. The reading rules
    are persisted with the output.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    manifest = output.table("manifest", key=["file_path"])
    runs_table = output.table("runs")
    opened_table = output.table("opened", key=["file_path"])
    uploads = read_uploads_with_form_and_host(
        tables, csv_dir, form_id, host_id, opened_table
    )
    templates = load_form_templates(tables, template_dir)
    reading_rules = ReadingRules(**rules).continuing(output)

    valid_uploads = get_upload_statuses(uploads).filter(is_valid()).drop("n_bytes")
    runs = filter_readable_templates(
        get_ready_uploads(valid_uploads, tables), templates
    )
    old_runs = runs_table.read_or_empty(runs.schema)
    new_runs = materialize(runs.join(old_runs, list(VERSION_ORDER), "left_anti"))
    if runs_table.exists() and new_runs.isEmpty():
        return manifest.read()
    affected_paths = new_runs.select("file_path").distinct()
    history = join_skewed(old_runs, affected_paths, ["file_path"], "left_semi")
    files = materialize(_resolve_final_files(history, new_runs))

    pending_sheets = files.filter("is_new").select("file_id", "sheet_no")
    requests = new_runs.join(pending_sheets.select("file_id").distinct(), "file_id")
    placements = reading_rules.place_uploads(requests, uploads, tables)
    sheets = field_maps(
        placements.join(pending_sheets, pending_sheets.columns, "left_semi"),
        tables,
        keep=["file_path"],
    )
    sheets_with_path = sheets.withColumn(
        "path", build_relative_path("file_path", "file_name")
    )
    rendered = render_sheets(sheets_with_path, templates, output.path("documents"))
    # Record the runs last, so a job interrupted before that point can simply be rerun.
    output.table("outcomes").append(
        rendered.select(*MANIFEST_COLUMNS, "file_path", "path")
    )
    manifest.upsert(files.drop("is_new"))
    runs_table.append(new_runs)
    if csv_dir is not None:
        opened_table.upsert(
            select_file_versions(uploads.join(new_runs, "file_id", "left_semi"))
        )
    return manifest.read()


def reprint_misparsed_rosters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    form_id: str | None = None,
    host_id: int | None = None,
    template_dir: str | None = None,
    **rules,
) -> DataFrame:
    """Reprint the sheets whose values change under the given reading rules.

    Parses each path's latest valid upload with both the default and the given rules, and returns
    the fields whose ``old_value`` and ``new_value`` differ. With no rules, the result is empty.
    Only changed sheets are written, to the same paths that ``csv_rosters_to_documents`` uses.
    Overwrites the tables ``mended`` (reprint outcomes), ``quarantine`` and ``skipped``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    reading_rules = ReadingRules(**rules)
    uploads = read_uploads_with_form_and_host(tables, csv_dir, form_id, host_id)
    templates, upload_statuses = _load_templates_and_validate_uploads(
        tables, template_dir, uploads
    )
    requests = get_ready_uploads(get_latest_valid_uploads(upload_statuses), tables)

    baseline_sheets = field_maps(
        ReadingRules().place_uploads(requests, uploads, tables), tables
    )
    old_values = baseline_sheets.selectExpr(
        *SHEET_KEY, "fields.value AS old_values"
    ).hint("merge")
    placements = reading_rules.place_uploads(requests, uploads, tables)
    comparison = field_maps(placements, tables, keep=["file_path"]).join(
        old_values, SHEET_KEY
    )
    changed_sheets = materialize(comparison.filter("fields.value != old_values"))

    sheets_with_path = repartition_if_small(changed_sheets, *SHEET_KEY).withColumn(
        "path", document_path("file_path")
    )
    rendered = render_sheets(sheets_with_path, templates)
    reprinted = rendered.select(*MANIFEST_COLUMNS, "file_path", "path", "content")
    publish_documents(
        output,
        reprinted,
        _build_reports(upload_statuses, tables, templates),
        table="mended",
    )
    # Candidates keep their slots, so both field maps have the same names in the same order.
    fields = changed_sheets.selectExpr("*", "posexplode(fields) AS (no, field)")
    return fields.selectExpr(
        "file_path",
        "sheet_no",
        "field.field_name",
        "roster_id AS file_id",
        "form_id",
        "old_values[no] AS old_value",
        "field.value AS new_value",
    ).filter("old_value != new_value")


def reprint_common_parse_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template_dir: str | None = None,
) -> DataFrame:
    """Run ``reprint_misparsed_rosters`` with the most common header aliases and date formats."""
    common_rules = {
        "header_names": COMMON_HEADER_NAMES,
        "date_spellings": COMMON_DATE_FORMATS,
    }
    return reprint_misparsed_rosters(
        spark, data_dir, output_dir, template_dir=template_dir, **common_rules
    )


def _load_templates_and_validate_uploads(
    tables: Tables, template_dir: str | None, uploads: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        tables.spark,
        lambda: load_form_templates(tables, template_dir),
        lambda: materialize(get_upload_statuses(uploads).drop("n_records")),
    )


def _build_reports(
    upload_statuses: DataFrame, tables: Tables, templates: DataFrame
) -> dict[str, DataFrame]:
    checked_uploads = with_skip_reason(
        get_latest_valid_uploads(upload_statuses), tables, templates
    )
    skip_report = build_skip_report(checked_uploads, "file_path", "file_id")
    return {
        "quarantine": get_quarantined_uploads(upload_statuses),
        "skipped": skip_report,
    }


def _resolve_final_files(old_runs: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Return each folder's files after all runs; ``is_new`` marks those a new run writes last."""
    runs = old_runs.selectExpr("*", "false AS is_new").unionByName(
        new_runs.selectExpr("*", "true AS is_new")
    )
    runs_with_total = runs.withColumn("roster_total", col("n_records").cast("bigint"))
    sheets = list_sheets(
        runs_with_total.withColumn("n_sheets", sheet_for_candidate("roster_total"))
    )
    write_metadata = struct(
        *VERSION_ORDER, "sheet_no", "form_id", "n_candidates", "is_new"
    )
    files = sheets.groupBy("file_path", "file_name").agg(
        F.max(write_metadata).alias("last_write"),
        count_distinct(*VERSION_ORDER).alias("n_runs"),
    )
    last_runs = runs.groupBy("file_path").agg(
        F.max(struct(*VERSION_ORDER)).alias("last_run")
    )
    return join_skewed(files, last_runs, ["file_path"]).selectExpr(
        "file_path",
        "file_name",
        "last_write.file_id",
        "last_write.form_id",
        "last_write.sheet_no",
        "last_write.n_candidates",
        "n_runs",
        "last_write.file_id = last_run.file_id AS is_current",
        "last_write.is_new",
    )


def _get_filled_boxes(
    manifest: DataFrame, folder: str, templates: DataFrame
) -> DataFrame:
    written = manifest.filter("status = 'written'").select(
        "form_id", "file_path", "sheet_no", "file_name", "path", "field_names"
    )
    documents = fetch_filled_documents(written, folder).withColumn(
        "nodes", parse_document_nodes()
    )
    return (
        documents.withColumn("field_name", explode("field_names"))
        .join(
            broadcast_if_small(explode_form_boxes(templates)), ["form_id", "field_name"]
        )
        .selectExpr(
            "file_path",
            "sheet_no",
            "node_no",
            "file_name",
            "get(nodes, node_no).page AS page_no",
            "field_name",
            "get(nodes, node_no).value AS value",
        )
        .filter("page_no IS NOT NULL")
    )
