"""Jobs that generate a course's test sheet documents from rosters.

All forms go through ``fill_form``; form-specific behavior is configured in the form tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from sheetmill.execution import materialize, run_concurrently
from sheetmill.operators.documents import MANIFEST_COLUMNS, document_path, render_sheets
from sheetmill.operators.fields import field_maps
from sheetmill.operators.placement import prefilter_by_rosters
from sheetmill.operators.reading import ReadingRules
from sheetmill.operators.requests import (
    get_ready_requests,
    build_skip_report,
    get_requested_forms,
    with_skip_reason,
)
from sheetmill.operators.upload_requests import get_ready_uploads
from sheetmill.sinks.documents import publish_documents
from sheetmill.sinks.tables import Output
from sheetmill.sources.numbered import with_numbered_lines
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import load_form_templates
from sheetmill.sources.uploads import (
    is_valid,
    get_quarantined_uploads,
    get_upload_statuses,
    read_uploads_with_form_and_host,
)


def fill_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    form_id: str,
    csv_dir: str | None = None,
    host_id: int | None = None,
    template_dir: str | None = None,
    numbered_dir: str | None = None,
    as_table: bool = False,
    **rules,
) -> DataFrame:
    """Fill one form for every roster that requests it, and return each sheet's field values.

    If ``csv_dir`` is set, rosters are read from the CSV files there and assigned to ``host_id``.
    If ``template_dir`` is set, templates are loaded from that directory. If ``numbered_dir`` is
    set, roster lines are read from the output that ``store_numbered_rosters`` wrote there.

    Writes ``documents/<form>/<roster>/<file name>``, overwriting existing files, and these tables:
    ``manifest`` (each sheet's candidates, field map and outcome), ``skipped`` (requests that
    produced no documents, with reasons) and, for CSV input, ``quarantine`` (unreadable files).
    With ``as_table``, documents are stored in the manifest's ``content`` column instead of files,
    which suits runs with millions of sheets. A failed run leaves all outputs unchanged. For
    ``resume_stopped_run``, the run's totals are saved in the manifest and its reading rules in
    the output directory.
    """
    reading_rules, reports = ReadingRules(**rules), {}
    tables = with_numbered_lines(Tables(spark, data_dir), numbered_dir)
    tables = tables.replace(forms=tables.forms.filter(col("form_id") == form_id))
    if csv_dir is None:
        requests = get_requested_forms(tables.rosters).filter(col("form_id") == form_id)
        rows = prefilter_by_rosters(tables.roster_rows, requests)
        placements = reading_rules.place_rosters(
            rows, get_ready_requests(tables), tables
        )
        roster_name = col("roster_id").cast("string")
    else:
        uploads = read_uploads_with_form_and_host(tables, csv_dir, form_id, host_id)
        upload_statuses = materialize(get_upload_statuses(uploads))
        reports["quarantine"] = get_quarantined_uploads(upload_statuses)
        requests = upload_statuses.filter(is_valid())
        placements = reading_rules.place_uploads(
            get_ready_uploads(requests, tables), uploads, tables
        )
        roster_name = col("file_path")

    output = Output(spark, output_dir)
    templates, sheets = run_concurrently(
        spark,
        lambda: load_form_templates(tables, template_dir),
        lambda: field_maps(
            placements.withColumn("roster", roster_name), tables, keep=["roster"]
        ),
    )
    sheets_with_paths = sheets.withColumn("path", document_path("form_id", "roster"))
    manifest = render_sheets(sheets_with_paths, templates).select(
        *MANIFEST_COLUMNS, "roster", "path", "fields", "content"
    )
    validated_requests = with_skip_reason(
        requests.withColumn("roster", roster_name), tables, templates
    )
    reports["skipped"] = build_skip_report(validated_requests, "roster")
    reading_rules.record(output)
    publish_documents(
        output, manifest, reports, folder=None if as_table else "documents"
    )
    return output.read("manifest").select(
        "roster_id", "sheet_no", inline("fields"), "file_name"
    )


def fill_standard_first_aid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill standard first aid test sheets: ten candidates each, with a four-digit birth year."""
    return fill_form(spark, data_dir, output_dir, form_id="sfa", **options)


def fill_emergency_first_aid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill emergency first aid test sheets, with one renamed field and fallback host phone fields."""
    return fill_form(spark, data_dir, output_dir, form_id="efa", **options)


def fill_airway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill airway management test sheets, with host details on both sides and hidden layers kept."""
    return fill_form(spark, data_dir, output_dir, form_id="airway", **options)


def fill_bronze_medallion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill bronze medallion test sheets: thirteen candidates each, with dotted field names."""
    return fill_form(spark, data_dir, output_dir, form_id="bronze_medallion", **options)


def fill_bronze_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill bronze star test sheets, with numbered field names in front and dotted ones on the back."""
    return fill_form(spark, data_dir, output_dir, form_id="bronze_star", **options)


def fill_bronze_cross(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill bronze cross test sheets, with prefixed field names and one street written to two fields."""
    return fill_form(spark, data_dir, output_dir, form_id="bronze_cross", **options)


def fill_bronze_cross_draft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill bronze cross test sheets using the draft layout, where one street overwrites three others."""
    return fill_form(
        spark, data_dir, output_dir, form_id="bronze_cross_draft", **options
    )


def fill_lifeguard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill pool lifeguard test sheets: eight candidates each, with split names and a province."""
    return fill_form(
        spark, data_dir, output_dir, form_id="national_lifeguard", **options
    )


def fill_leadership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fill a leadership master sheet and its continuations, with sequence numbers and the total."""
    return fill_form(spark, data_dir, output_dir, form_id="leadership", **options)
