"""Validate uploaded CSV rosters, select their latest versions and parse their candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    explode,
    expr,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from sheetmill.execution import (
    broadcast_if_small,
    with_columns_no_inline,
    distribute,
    materialize,
    repartition_if_small,
)
from sheetmill.functions import csv_text
from sheetmill.functions.text import MISSING_MARKERS, normalize_cell
from sheetmill.operators.candidates import STORED_COLUMNS, with_default_province
from sheetmill.sinks.tables import Table
from sheetmill.sources.folders import FILE_VERSION_COLUMNS, list_files, read_files
from sheetmill.sources.headers import EXPORT_HEADER, HeaderNames, header_index
from sheetmill.sources.tables import Tables

HEADER_NAMES = {name: EXPORT_HEADER[stored] for name, stored in STORED_COLUMNS.items()}
RECORDS_PER_CHUNK = 1024
VERSION_ORDER = ("uploaded_at", "file_id")


def read_files_as_uploads(
    files: DataFrame, form_id: str | None = None, host_id: int | None = None
) -> DataFrame:
    """Read the listed files as uploads for one host and form, retaining ``n_bytes``.

    ``file_id`` is a deterministic hash of the file's path and content.
    """
    return read_files(files).select(
        xxhash64("file_path", "content").alias("file_id"),
        lit(host_id).cast("bigint").alias("host_id"),
        "file_path",
        lit(form_id).cast("string").alias("form_id"),
        col("modified_at").alias("uploaded_at"),
        "content",
        "n_bytes",
    )


def select_file_versions(uploads: DataFrame) -> DataFrame:
    """Select the file version columns used to skip already processed uploads in a folder."""
    return uploads.withColumnRenamed("uploaded_at", "modified_at").select(
        FILE_VERSION_COLUMNS
    )


def read_uploads(
    tables: Tables, folder: str | None, processed_files: Table | None = None, **kwargs
) -> DataFrame:
    """Read the CSV files in ``folder`` if given, otherwise the ``roster_files`` table.

    File versions recorded in ``processed_files`` are neither read nor copied.
    """
    if folder is None:
        return tables.roster_files
    files = list_files(tables.spark, folder, ".csv")
    if processed_files and processed_files.exists():
        files = materialize(
            files.join(processed_files.read(), FILE_VERSION_COLUMNS, "left_anti")
        )
    return read_files_as_uploads(files, **kwargs)


def read_uploads_with_form_and_host(
    tables: Tables,
    folder: str | None,
    form_id: str | None,
    host_id: int | None,
    processed_files: Table | None = None,
) -> DataFrame:
    """Like ``read_uploads``, for jobs that require each upload's form and host."""
    validate_csv_dir_args(folder, form_id, host_id)
    return read_uploads(
        tables, folder, processed_files, form_id=form_id, host_id=host_id
    )


def validate_csv_dir_args(
    folder: str | None, form_id: str | None, host_id: int | None
) -> None:
    if folder is not None and (form_id is None or host_id is None):
        raise ValueError(
            "a CSV file names no form or host; give form_id and host_id with csv_dir"
        )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``status``, its ``header`` and, if it is valid, its ``records``.

    The status is ``valid`` or the first failed check among ``bad_encoding``, ``empty``,
    ``open_quote`` and ``surplus_values``. A valid upload is recognised in one pass over its text.
    """
    text = _content_as_string()
    status = (
        when(col("content").isNull(), "empty")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(csv_text.is_blank_csv(text), "empty")
        .when(csv_text.fits_column_count(text, size("header")), "valid")
        .when(csv_text.has_balanced_quotes(text), "surplus_values")
        .otherwise("open_quote")
    )
    validated = with_columns_no_inline(
        _with_header(repartition_if_small(uploads, "file_id")), status=status
    )
    return validated.withColumn("records", when(is_valid(), _data_records()))


def get_upload_statuses(uploads: DataFrame) -> DataFrame:
    """Return each upload's metadata, ``status`` and ``n_records``, without its content."""
    validated = validate_uploads(uploads).withColumn("n_records", array_size("records"))
    return validated.drop("content", "header", "records")


def is_valid() -> Column:
    return col("status") == "valid"


def get_quarantined_uploads(statuses: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, each with its ``reason``."""
    return statuses.filter(~is_valid()).select(
        "file_id", "host_id", "file_path", "uploaded_at", col("status").alias("reason")
    )


def get_latest_valid_uploads(statuses: DataFrame) -> DataFrame:
    """Return the latest valid upload for each path by upload time, breaking ties by id."""
    latest = F.max(struct(*VERSION_ORDER, "host_id", "form_id")).alias("newest")
    by_path = statuses.filter(is_valid()).groupBy("file_path")
    return by_path.agg(latest).select("file_path", "newest.*")


def join_content(selected: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``content`` to the ``selected`` uploads by joining on ``file_id``."""
    contents = repartition_if_small(uploads.select("file_id", "content"), "file_id")
    return contents.join(broadcast_if_small(selected), "file_id")


def split_into_chunks(uploads: DataFrame) -> DataFrame:
    """Split each upload's ``records`` into one or more chunks, each with its offset ``n_before``.

    Chunks are repartitioned, so the task reading a large upload only has to find record boundaries.
    """
    offsets = f"explode_outer(sequence(0, array_size(records), {RECORDS_PER_CHUNK})) AS n_before"
    chunk = F.slice("records", col("n_before") + 1, RECORDS_PER_CHUNK)
    chunks = uploads.selectExpr("*", offsets).withColumn("records", chunk)
    return distribute(chunks, "file_id", "n_before")


def explode_upload_cells(valid_uploads: DataFrame) -> DataFrame:
    """Return one row per record value, with ``file_id``, a 1-based ``column_no`` and ``cell``."""
    chunks = split_into_chunks(
        with_columns_no_inline(valid_uploads, records=_data_records()).select(
            "file_id", "records"
        )
    )
    records = chunks.select("file_id", explode("records").alias("record"))
    values = records.select(
        "file_id", posexplode(csv_text.split_raw_fields(col("record")))
    )
    return with_columns_no_inline(values, value=csv_text.unquoted(col("col"))).select(
        "file_id",
        (col("pos") + 1).alias("column_no"),
        normalize_cell("value").alias("cell"),
    )


def parse_upload_candidates(
    valid_uploads: DataFrame,
    header_names: HeaderNames | None = None,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Parse the ``content`` of valid uploads into one row per record, keeping the other columns.

    Adds the cells to print, ``candidate_no`` and ``roster_total``. Records are numbered by position
    in the file, so no ranking is needed. An optional ``own_names`` map column supplies per-upload
    header aliases, which are tried after ``header_names``.
    """

    def resolve_column_index(name: str) -> Column:
        index = header_index(name, header_names)
        if "own_names" not in valid_uploads.columns:
            return index
        alias_index = array_position("header", col("own_names")[name]).cast("int") - 1
        return when((index < 0) & (alias_index >= 0), alias_index).otherwise(index)

    passthrough_columns = [
        column
        for column in valid_uploads.columns
        if column not in ("content", "own_names")
    ]
    index_columns = {column: f"{column}_at" for column in HEADER_NAMES}
    files = with_columns_no_inline(
        _with_header(valid_uploads), records=_data_records()
    ).select(
        *passthrough_columns,
        "records",
        expr("bigint(size(records)) AS roster_total"),
        *(
            resolve_column_index(name).alias(index_columns[column])
            for column, name in HEADER_NAMES.items()
        ),
    )
    records = (
        split_into_chunks(files)
        .selectExpr("*", "posexplode(records) AS (place, record)")
        .withColumn("values", csv_text.split_raw_fields(col("record")))
    )
    candidates = records.select(
        *passthrough_columns,
        expr("bigint(n_before) + place + 1 AS candidate_no"),
        "roster_total",
        (col(index_columns["prov"]) >= 0).alias("has_province"),
        *(
            csv_text.unquoted(get("values", index)).alias(column)
            for column, index in index_columns.items()
        ),
    )
    return with_default_province(
        candidates.withColumns(
            {
                column: normalize_cell(column, missing_markers)
                for column in index_columns
            }
        )
    )


def _content_as_string() -> Column:
    return col("content").cast("string")


def _with_header(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("header", csv_text.header_names(_content_as_string()))


def _data_records() -> Column:
    return F.filter(csv_text.records(_content_as_string()), lambda _, index: index > 0)
