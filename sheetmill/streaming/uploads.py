"""Streaming job over incoming CSV uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from sheetmill.execution import cached
from sheetmill.operators.fields import resolve_field_values
from sheetmill.operators.reading import ReadingRules
from sheetmill.operators.upload_requests import get_ready_uploads
from sheetmill.sinks.tables import Output, Table
from sheetmill.sources.tables import Tables
from sheetmill.sources.uploads import (
    VERSION_ORDER,
    read_files_as_uploads,
    get_latest_valid_uploads,
    get_quarantined_uploads,
    validate_csv_dir_args,
    get_upload_statuses,
)
from sheetmill.sources.watching import get_latest_versions, watch_folder
from sheetmill.streaming.runner import run_stream

VALUES_SCHEMA = """file_path string, sheet_no bigint, field_name string, file_id bigint,
    form_id string, value string"""


def stream_uploads_to_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
    csv_dir: str | None = None,
    form_id: str | None = None,
    host_id: int | None = None,
    **rules,
) -> DataFrame:
    """Fill sheets as rosters are uploaded, keeping only the latest valid version of each path.

    A new version replaces all rows for its path in ``field_values``, or deletes them if it cannot
    be filled. ``versions`` tracks the current upload so that late-arriving older versions are
    ignored. Invalid uploads go to ``quarantine``. If ``csv_dir`` is set, new and overwritten files
    in that directory are treated as uploads by ``host_id`` for ``form_id``. The reading rules are
    persisted with the output.
    """
    validate_csv_dir_args(csv_dir, form_id, host_id)
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    upload_stream = (
        watch_folder(spark, csv_dir, ".csv")
        if csv_dir
        else tables.stream("roster_files")
    )
    reading_rules = ReadingRules(**rules).continuing(output)
    field_values = output.table("field_values", key=["file_path"])
    versions = output.table("versions", key=["file_path"])
    quarantine = output.table("quarantine", key=["file_id"])

    def fill_sheets(latest_uploads: DataFrame, uploads: DataFrame) -> None:
        placements = reading_rules.place_uploads(
            get_ready_uploads(latest_uploads, tables), uploads, tables
        )
        resolved_values = resolve_field_values(placements, tables)
        rows = resolved_values.select(
            "file_path", "sheet_no", "field_name", "file_id", "form_id", "value"
        )
        field_values.upsert(rows, clear=latest_uploads)
        versions.upsert(latest_uploads)

    def apply_batch(uploads: DataFrame) -> None:
        if csv_dir:
            if not uploads.count():
                return
            uploads = read_files_as_uploads(
                get_latest_versions(uploads), form_id, host_id
            )
        with cached(get_upload_statuses(uploads).drop("n_records")) as statuses:
            quarantine.upsert(get_quarantined_uploads(statuses))
            fill_sheets(
                _drop_superseded(get_latest_valid_uploads(statuses), versions), uploads
            )

    run_stream(upload_stream, apply_batch, output, every_seconds)
    return field_values.read_or_empty(VALUES_SCHEMA)


def _drop_superseded(latest_uploads: DataFrame, versions: Table) -> DataFrame:
    if not versions.exists():
        return latest_uploads
    version = struct(*VERSION_ORDER)
    stored = versions.lookup(latest_uploads, latest_uploads.schema).select(
        "file_path", version.alias("stored")
    )
    joined = latest_uploads.join(stored, "file_path", "left")
    return joined.filter(isnull("stored") | (version >= col("stored"))).drop("stored")
