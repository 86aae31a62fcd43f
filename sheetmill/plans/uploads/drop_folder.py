"""Incrementally print CSV rosters from a drop folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from sheetmill import storage
from sheetmill.execution import materialize, run_concurrently, create_counts_df
from sheetmill.operators.documents import (
    document_path,
    fetch_filled_documents,
    render_sheets,
)
from sheetmill.operators.fields import field_maps
from sheetmill.operators.reading import ReadingRules
from sheetmill.operators.requests import join_form_settings, with_skip_reason
from sheetmill.sinks.documents import DocumentRuns
from sheetmill.sinks.tables import Output, Table, Write
from sheetmill.sources.folders import FILE_VERSION_COLUMNS, find_files, list_files
from sheetmill.sources.tables import Tables, table_path
from sheetmill.sources.templates import box_nodes, decode_templates, load_form_templates
from sheetmill.sources.uploads import read_files_as_uploads, get_upload_statuses
from sheetmill.sources.watching import get_latest_versions, watch_folder
from sheetmill.streaming.runner import run_stream

REQUESTS_SCHEMA = "file_path string, form_id string, host_id bigint"
OUTCOME_SCHEMA = """run_no int, file_path string, n_bytes bigint, modified_at timestamp,
    form_id string, host_id bigint, sheet_no bigint, status string, reason string,
    n_candidates bigint, path string, field_names array<string>"""
_ACCEPTED_CONDITION = "status IN ('printed', 'empty', 'removed')"
_RUN_AGGREGATES = {
    "run_no": "max(run_no)",
    "n_files_opened": "count_if(sheet_no <= 1)",
    "n_candidates": "sum(n_candidates)",
    "n_sheets": "count_if(status = 'printed')",
    "n_failures": f"count_if(NOT {_ACCEPTED_CONDITION})",
}


def print_drop_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_dir: str,
    form_id: str | None = None,
    host_id: int | None = None,
    requests_dir: str | None = None,
    template_dir: str | None = None,
    every_seconds: int | None = None,
    without_stream: bool = False,
    **rules,
) -> DataFrame:
    """Print the CSV files added to or overwritten in a folder since the last run.

    Each file's form and host are looked up by ``file_path`` in the Parquet table at
    ``requests_dir``, falling back to ``form_id`` and ``host_id``. Only new and changed files are
    opened; if there are none, no run is recorded. Set ``every_seconds`` to keep polling. The
    reading rules are persisted with the output.

    ``without_stream`` performs a single run in batch mode with the same result. It needs less
    driver memory, but looks up every file in the manifest instead of only the changed ones.

    Each run writes to ``documents/<file>/<run>/<file name>``, so documents are never overwritten.
    The ``manifest`` table lists the current documents and is updated atomically per run. A file
    with status ``invalid``, ``unready`` or ``bad_template`` goes to ``quarantine`` with a reason,
    and its previous documents remain current. An ``empty`` file removes them from the manifest.
    ``runs`` logs every outcome and ``totals`` holds per-run metrics. Returns this call's outcomes.
    """
    if requests_dir is None and (form_id is None or host_id is None):
        raise ValueError(
            "a CSV file names no form or host; give both, or a table of requests"
        )
    if without_stream and every_seconds is not None:
        raise ValueError("only a stream can keep watching")
    reading_rules = ReadingRules(**rules)
    output = Output(spark, output_dir)
    source_files = (list_files if without_stream else watch_folder)(
        spark, drop_dir, ".csv"
    )
    if not storage.exists(spark, forms_path := table_path(data_dir, "forms")):
        raise FileNotFoundError(forms_path)
    pipeline = _DropFolderPipeline(output, reading_rules.continuing(output))
    run_log = pipeline.runs.table
    n_previous_runs = run_log.next_number() - 1

    def process_batch(batch_df: DataFrame) -> None:
        pipeline.finish_stopped_run()
        if not batch_df.count():
            return
        uploads = read_files_as_uploads(
            pipeline.not_yet_opened(get_latest_versions(batch_df)), form_id, host_id
        )
        if uploads.isEmpty():
            return
        # Reload settings and requests on every run, since they may change while the stream runs.
        tables = Tables(spark, data_dir)
        uploads = _with_per_file_requests(uploads, requests_dir)
        outcomes = pipeline.outcomes(
            uploads, tables, load_form_templates(tables, template_dir)
        )
        pipeline.publish(pipeline.runs.commit(outcomes))

    if without_stream:
        process_batch(source_files)
    else:
        run_stream(source_files, process_batch, output, every_seconds)
    return _read_runs_after(run_log, n_previous_runs)


def retry_quarantined_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    drop_dir: str,
    requests_dir: str | None = None,
    template_dir: str | None = None,
) -> DataFrame:
    """Reprocess quarantined drop folder files whose settings or template have been fixed.

    No re-upload is needed. Each file keeps the form and host it was quarantined with, unless
    ``requests_dir`` now overrides them. Only files with no remaining skip reason are opened, and
    their current contents are used. ``invalid`` files and files no longer in the folder remain
    quarantined.

    This adds a run to the output of ``print_drop_folder``, with the same reading rules and publish
    steps, so stop any job watching the folder first. Returns the outcomes.
    """
    output = _open_existing_output(spark, output_dir)
    tables = Tables(spark, data_dir)
    pipeline = _DropFolderPipeline(output, ReadingRules().continuing(output))
    n_previous_runs = pipeline.runs.table.next_number() - 1
    pipeline.finish_stopped_run()

    templates = load_form_templates(tables, template_dir)
    quarantined = output.read("quarantine").filter("status != 'invalid'")
    requests = quarantined.select("file_path", "form_id", "host_id").distinct()
    checked_requests = with_skip_reason(
        _with_per_file_requests(requests, requests_dir), tables, templates
    )
    ready_requests = materialize(
        checked_requests.filter("obstacle IS NULL").select(requests.columns)
    )
    files = find_files(ready_requests, drop_dir)
    uploads = read_files_as_uploads(files).drop("form_id", "host_id")
    if not uploads.isEmpty():
        outcomes = pipeline.outcomes(
            uploads.join(ready_requests, "file_path"), tables, templates
        )
        pipeline.publish(pipeline.runs.commit(outcomes))
    return _read_runs_after(pipeline.runs.table, n_previous_runs)


def withdraw_removed_files(
    spark: SparkSession, data_dir: str, *, drop_dir: str, max_share: float = 0.5
) -> DataFrame:
    """Mark files deleted from a drop folder as removed in the output at ``data_dir``.

    Their documents stay in storage but are no longer current, and their quarantine entries are
    cleared. Raises ``ValueError`` without withdrawing anything if more than ``max_share`` of the
    known files are missing, since that more likely means an unmounted disk or the wrong folder.
    No CSV file is opened.

    This adds a run, so stop any job watching the folder first. A restored file is printed again,
    but if it is unmodified (e.g. its folder was moved back), only by a ``without_stream`` run.
    Returns each removed file with its number of withdrawn documents, ``n_withdrawn``.
    """
    output = _open_existing_output(spark, data_dir)
    pipeline = _DropFolderPipeline(output, ReadingRules().continuing(output))
    pipeline.finish_stopped_run()
    processed = output.read("manifest").unionByName(output.read("quarantine"))
    by_file = processed.filter("status != 'removed'").groupBy("file_path")
    known_files = by_file.agg(count("path").alias("n_withdrawn"))
    removed_files = materialize(
        known_files.join(list_files(spark, drop_dir, ".csv"), "file_path", "left_anti")
    )
    if n_gone := removed_files.count():
        if n_gone > max_share * (n_known := known_files.count()):
            raise ValueError(
                f"{n_gone} of {n_known} files have left {drop_dir}; see max_share"
            )
        outcomes = removed_files.selectExpr(
            "file_path",
            f"{pipeline.runs.table.next_number()} AS run_no",
            "'removed' AS status",
            "0L AS n_candidates",
        )
        schema = StructType.fromDDL(f"{OUTCOME_SCHEMA}, content binary")
        pipeline.publish(pipeline.runs.commit(outcomes.to(schema)))
    return removed_files


def reconcile_drop_folder(
    spark: SparkSession, data_dir: str, *, drop_dir: str
) -> DataFrame:
    """Reconcile a drop folder with its output at ``data_dir``, without opening the files.

    A file's ``state`` is ``new`` or ``changed`` if it is pending, ``removed`` if it is no longer in
    the folder, and otherwise the status of its last run. ``n_current`` counts its documents in the
    manifest, and ``n_lost`` counts those missing from storage; overwrite the file to reprint them.
    ``n_superseded`` counts its older documents, which are eligible for expiry.
    """
    output = _open_existing_output(spark, data_dir)
    manifest = output.read("manifest")
    quarantine = output.read("quarantine")
    # If only some sheets of a run failed, the failure takes precedence.
    outcome = struct(
        "run_no", ~expr(_ACCEPTED_CONDITION), "status", "n_bytes", "modified_at"
    )
    by_file = manifest.unionByName(quarantine).groupBy("file_path")
    latest_outcomes = by_file.agg(F.max(outcome).alias("last"))
    state_expr = """CASE WHEN folder IS NULL THEN 'removed' WHEN last IS NULL THEN 'new'
        WHEN last.n_bytes <=> n_bytes AND last.modified_at <=> modified_at THEN last.status
        ELSE 'changed' END AS state"""
    files = list_files(spark, drop_dir, ".csv").join(
        latest_outcomes, "file_path", "full"
    )
    counts = _count_documents(output)
    return files.join(counts, "file_path", "left").selectExpr(
        "file_path",
        state_expr,
        *(f"coalesce({name}, 0) AS {name}" for name in counts.columns[1:]),
    )


def with_rendered_fields(outcomes: DataFrame, output_dir: str) -> DataFrame:
    """Add a ``fields`` column with the names and values of each document's filled boxes."""
    printed = outcomes.filter("status = 'printed'")
    documents = decode_templates(
        fetch_filled_documents(printed, f"{output_dir}/documents")
    )
    filled_boxes = F.filter(
        box_nodes(), lambda box: array_contains("field_names", box["field_name"])
    )
    field_values = transform(
        filled_boxes,
        lambda box: struct(
            *(box[name].alias(name) for name in ("field_name", "value"))
        ),
    )
    return documents.select(
        *outcomes.columns, sort_array(array_distinct(field_values)).alias("fields")
    ).union(outcomes.filter("status != 'printed'").withColumn("fields", array()))


class _DropFolderPipeline:
    """Processing and publishing steps for runs against one output folder."""

    def __init__(self, output: Output, rules: ReadingRules) -> None:
        self.runs = DocumentRuns(
            output.table("runs"), output.path("documents"), _RUN_AGGREGATES
        )
        self._spark, self._rules = output.spark, rules
        self._manifest = output.table("manifest", key=["file_path"])
        self._quarantine = output.table("quarantine", key=["file_path"])
        self._totals = output.table("totals", key=["run_no"])

    def finish_stopped_run(self) -> None:
        if unfinished_run := self.runs.unfinished():
            self.publish(unfinished_run)

    def not_yet_opened(self, files: DataFrame) -> DataFrame:
        """Exclude already published file versions, which the stream may replay after a restart."""
        lookups = (
            table.lookup(files, OUTCOME_SCHEMA)
            for table in (self._manifest, self._quarantine)
        )
        processed_files = DataFrame.union(*lookups).filter("sheet_no <= 1")
        return materialize(
            files.join(processed_files, FILE_VERSION_COLUMNS, "left_anti")
        )

    def outcomes(
        self, uploads: DataFrame, tables: Tables, templates: DataFrame
    ) -> DataFrame:
        """Return a row per document with its ``content``, plus a row per file with no documents."""
        upload_statuses = get_upload_statuses(uploads).withColumnRenamed(
            "status", "verdict"
        )
        files = materialize(
            with_skip_reason(upload_statuses, tables, templates).selectExpr(
                "*",
                "file_id AS roster_id",
                """CASE WHEN verdict != 'valid' THEN 'invalid'
                        WHEN endswith(obstacle, '_template') THEN 'bad_template'
                        WHEN obstacle IS NOT NULL THEN 'unready'
                        WHEN n_records = 0 THEN 'empty' END AS status""",
                "if(verdict = 'valid', obstacle, verdict) AS reason",
                f"{self.runs.table.next_number()} AS run_no",
                "uploaded_at AS modified_at",
            )
        )
        file_columns = ["run_no", *FILE_VERSION_COLUMNS]
        request_columns = [*file_columns, "form_id", "host_id"]
        ready_files = files.filter("status IS NULL").select(
            *request_columns, "file_id", "roster_id"
        )
        placements = self._rules.place_uploads(
            join_form_settings(ready_files, tables.forms), uploads, tables
        )
        sheets = field_maps(placements, tables, keep=file_columns)
        sheets_with_path = sheets.withColumn(
            "path", document_path("file_path", "run_no")
        )
        documents = render_sheets(sheets_with_path, templates).selectExpr(
            *request_columns,
            "sheet_no",
            "if(status = 'written', 'printed', 'bad_template') AS status",
            "error AS reason",
            "n_candidates",
            "if(content IS NULL, NULL, path) AS path",
            "fields.field_name AS field_names",
            "content",
        )
        skipped_files = files.filter("status IS NOT NULL").selectExpr(
            *request_columns, "0L AS sheet_no", "status", "reason", "0L AS n_candidates"
        )
        return documents.unionByName(skipped_files, allowMissingColumns=True)

    def publish(self, run: Write) -> None:
        """Publish a run. Every step is idempotent, and the last marks the run as complete."""
        run_log = self.runs.table
        self.runs.move_into_place(run)
        outcomes = run_log.read(run)
        accepted = outcomes.filter(_ACCEPTED_CONDITION)
        rejected = outcomes.filter(f"NOT {_ACCEPTED_CONDITION}")
        run_concurrently(
            self._spark,
            partial(self._manifest.upsert, accepted),
            partial(self._quarantine.upsert, rejected, clear=outcomes),
            partial(self._totals.upsert, create_counts_df(self._spark, run.totals)),
        )
        previous_folders = run_log.current().folders if run_log.exists() else []
        run_log.adopt(run._replace(folders=previous_folders + run.folders))


def _open_existing_output(spark: SparkSession, folder: str) -> Output:
    output = Output(spark, folder)
    if not output.table("runs").exists():
        raise FileNotFoundError(f"no drop folder has been printed into {folder}")
    return output


def _read_runs_after(run_log: Table, n_runs: int) -> DataFrame:
    if not run_log.exists():
        return run_log.read_or_empty(OUTCOME_SCHEMA)
    snapshot = run_log.current()
    return run_log.read(snapshot._replace(folders=snapshot.folders[n_runs:]))


def _count_documents(output: Output) -> DataFrame:
    """Count each file's current, lost and superseded documents across all runs."""
    spark = output.spark
    documents_dir = output.path("documents")
    logged_documents, current_documents = (
        output.read(name).filter("path IS NOT NULL").select("path", "file_path")
        for name in ("runs", "manifest")
    )
    stored_documents = (
        list_files(spark, documents_dir)
        if storage.exists(spark, documents_dir)
        else current_documents.limit(0)
    )
    document_flags = (
        logged_documents.selectExpr("*", "false AS is_current", "false AS is_stored")
        .union(current_documents.selectExpr("*", "true", "false"))
        .union(
            stored_documents.selectExpr("file_path AS path", "NULL", "false", "true")
        )
    )
    documents = document_flags.groupBy("path").agg(
        *(F.max(name).alias(name) for name in document_flags.columns[1:])
    )
    return documents.groupBy("file_path").agg(
        count_if("is_current").alias("n_current"),
        expr("count_if(is_current AND NOT is_stored)").alias("n_lost"),
        expr("count_if(is_stored AND NOT is_current)").alias("n_superseded"),
    )


def _with_per_file_requests(uploads: DataFrame, requests_dir: str | None) -> DataFrame:
    """Apply per-file overrides, taking the maximum ``(form_id, host_id)`` for duplicate paths."""
    if requests_dir is None:
        return uploads
    requests = uploads.sparkSession.read.schema(REQUESTS_SCHEMA).parquet(
        str(requests_dir)
    )
    overrides = requests.groupBy("file_path").agg(
        F.max(struct("form_id", "host_id")).alias("own")
    )
    resolved_columns = {
        name: coalesce(f"own.{name}", name) for name in ("form_id", "host_id")
    }
    return (
        uploads.join(overrides, "file_path", "left")
        .withColumns(resolved_columns)
        .drop("own")
    )
