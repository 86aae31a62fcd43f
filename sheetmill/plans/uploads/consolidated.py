"""Load CSV exports of any size into the input tables used by the other jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    concat,
    expr,
    lit,
    now,
    when,
)

from sheetmill import storage
from sheetmill.execution import materialize
from sheetmill.operators.candidates import CANDIDATE_KEY
from sheetmill.operators.placement import prefilter_by_rosters
from sheetmill.sinks.tables import Output
from sheetmill.sources.exports import SPLIT_BYTES, read_export_rows, scan_exports
from sheetmill.sources.folders import list_files
from sheetmill.sources.headers import HeaderNames, header_index
from sheetmill.sources.tables import Tables, table_path


def load_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str,
    host_id: int,
    form_ids: Sequence[str],
    header_names: HeaderNames | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Append a host's CSV export, or a folder of exports, to ``roster_rows`` and ``rosters``.

    Each file becomes one roster requesting ``form_ids``. Returns each file's ``status``, plus
    ``roster_id`` and ``n_records`` for valid files. An invalid file is rejected entirely.

    The load is idempotent: it can be retried after an interruption, and reloading a file adds no
    rows. The ``opened_exports`` table tracks files by size and modification time, so an unchanged
    file whose roster is already in ``rosters`` is skipped without being opened.
    """
    opened_table = Output(spark, data_dir).table(
        "opened_exports", key=["folder", "file_path"]
    )
    request_columns = {"host_id": lit(host_id), "form_ids": lit(list(form_ids))}
    files = _cast_file_columns(list_files(spark, csv_path).withColumns(request_columns))
    pending_files = files
    if opened_table.exists() and storage.exists(spark, table_path(data_dir, "rosters")):
        existing_rosters = Tables(spark, data_dir).rosters.selectExpr(
            "roster_id", "true AS is_listed"
        )
        load_history = opened_table.read().join(existing_rosters, "roster_id", "left")
        processed_files = load_history.filter("is_listed OR status != 'valid'")
        pending_files = materialize(
            files.join(processed_files, files.columns, "left_anti")
        )
    file_statuses = load_files(pending_files, data_dir, header_names, split_bytes)
    opened_table.upsert(pending_files.join(file_statuses.drop("host_id"), "file_path"))
    return (
        opened_table.read()
        .join(files, files.columns, "left_semi")
        .select(file_statuses.columns)
    )


def load_files(
    files: DataFrame,
    data_dir: str,
    header_names: HeaderNames | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Like ``load_exports``, but for a file listing with per-file ``host_id`` and ``form_ids``.

    The roster ID is a hash of the file's host, forms, path and records. Rows are appended first,
    skipping any that already exist, and only then is the roster added to ``rosters``.
    """
    exports = scan_exports(_cast_file_columns(files), split_bytes)
    roster_id_expr = (
        "if(status = 'valid', xxhash64(host_id, form_ids, file_path, digest), NULL)"
    )
    file_statuses = exports.files.withColumn("roster_id", expr(roster_id_expr))
    valid_files = materialize(
        file_statuses.filter("status = 'valid'").dropDuplicates(["roster_id"])
    )

    rows = read_export_rows(exports, valid_files, header_names).withColumn(
        "loaded_at", now()
    )
    _append_missing(rows, data_dir, "roster_rows", CANDIDATE_KEY, valid_files)
    matched_headers = (
        when(header_index(name, header_names) >= 0, name) for name in header_names or ()
    )
    aliased_headers = array_except(
        array_compact(array(*matched_headers)).cast("array<string>"), "header"
    )
    rosters = valid_files.select(
        "roster_id",
        "host_id",
        "form_ids",
        concat("header", aliased_headers).alias("header_names"),
        now().alias("exported_at"),
    )
    _append_missing(rosters, data_dir, "rosters", ["roster_id"], valid_files)
    n_records_expr = "if(status = 'valid', n_records, NULL) AS n_records"
    return file_statuses.selectExpr(
        "file_path", "host_id", "status", "roster_id", n_records_expr
    )


def _cast_file_columns(files: DataFrame) -> DataFrame:
    casts = {
        "host_id": expr("bigint(host_id)"),
        "form_ids": expr("form_ids::array<string>"),
    }
    return files.withColumns(casts)


def _append_missing(
    rows: DataFrame, data_dir: str, name: str, key: Sequence[str], rosters: DataFrame
) -> None:
    spark = rows.sparkSession
    path = table_path(data_dir, name)
    if storage.exists(spark, path):
        existing_keys = prefilter_by_rosters(
            Tables(spark, data_dir).read(name).select(*key), rosters
        )
        rows = rows.join(materialize(existing_keys), list(key), "left_anti")
    rows.write.parquet(path, "append")
