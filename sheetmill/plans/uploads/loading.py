"""Validate, ingest and compare uploaded CSV rosters.

Uploads are read from the ``roster_files`` table, or from the CSV files in ``csv_dir`` if given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    expr,
    lit,
    size,
    when,
)

from sheetmill.execution import materialize, exclude_matching_keys
from sheetmill.functions import csv_text
from sheetmill.operators.candidates import PII_COLUMNS
from sheetmill.operators.reading import ReadingRules
from sheetmill.operators.versions import (
    assign_comparison_roles,
    pair_consecutive_versions,
)
from sheetmill.sinks.tables import Output
from sheetmill.sources.headers import EXPORT_HEADER
from sheetmill.sources.tables import Tables
from sheetmill.sources.uploads import (
    HEADER_NAMES,
    select_file_versions,
    split_into_chunks,
    validate_uploads,
    is_valid,
    get_quarantined_uploads,
    read_uploads,
    parse_upload_candidates,
    get_upload_statuses,
    join_content,
)

REQUIRED_HEADER_NAMES = [EXPORT_HEADER[column] for column in PII_COLUMNS]


def validate_roster_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Report whether each upload can be parsed and which required columns are missing.

    For valid uploads, also counts all records and those with fewer fields than the header.
    """
    validated_uploads = validate_uploads(read_uploads(Tables(spark, data_dir), csv_dir))
    short_records = F.filter(
        "records",
        lambda record: size(csv_text.split_raw_fields(record)) < size("header"),
    )
    missing_columns = array_join(
        array_except(lit(REQUIRED_HEADER_NAMES), "header"), ","
    )
    group_columns = [
        "file_id",
        "status",
        when(is_valid(), missing_columns).alias("missing_columns"),
    ]
    record_counts = (
        split_into_chunks(validated_uploads)
        .groupBy(*group_columns)
        .agg(
            F.sum(array_size("records")).alias("n_records"),
            F.sum(array_size(short_records)).alias("n_short"),
        )
    )
    return record_counts.select(
        "file_id", "status", "n_records", "n_short", "missing_columns"
    )


def ingest_roster_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    **rules,
) -> DataFrame:
    """Load uploads with differing headers into one ordered table and quarantine invalid files.

    Appends records from valid uploads to ``candidates`` and invalid uploads to ``quarantine``.
    Uploads already in either table are skipped. The ``opened`` table tracks the size and
    modification time of the files in ``csv_dir``, so only new and changed files are read.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    candidates = output.table("candidates")
    quarantine = output.table("quarantine")
    opened_table = output.table("opened", key=["file_path"])
    uploads = fetched_uploads = read_uploads(tables, csv_dir, opened_table)
    for table in (candidates, quarantine):
        if table.exists():
            uploads = exclude_matching_keys(uploads, table.read(), "file_id")
    valid_uploads = (
        validate_uploads(uploads)
        .filter(is_valid())
        .select("file_id", "host_id", "content")
    )
    records = ReadingRules(**rules).read_uploads(valid_uploads, tables)
    candidates.append(records.select("file_id", "candidate_no", *HEADER_NAMES))
    # Revalidate only the few uploads that produced no candidates, to get the rejection reason.
    loaded_candidates = candidates.read()
    unloaded_uploads = exclude_matching_keys(
        uploads, loaded_candidates.filter("candidate_no = 1"), "file_id"
    )
    quarantine.append(get_quarantined_uploads(validate_uploads(unloaded_uploads)))
    if csv_dir is not None:
        opened_table.upsert(select_file_versions(fetched_uploads))
    return loaded_candidates


def reupload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each re-uploaded roster with its previous valid version.

    Counts added and removed candidates, ignoring row order. Sheets must be reprinted starting at
    ``first_changed_no``, the first position at which the versions differ.
    """
    uploads = Tables(spark, data_dir).roster_files
    valid_uploads = materialize(
        get_upload_statuses(uploads).filter(is_valid()).drop("n_records")
    )
    version_pairs = pair_consecutive_versions(
        valid_uploads, "file_path", "uploaded_at", "file_id"
    )
    records = parse_upload_candidates(
        join_content(assign_comparison_roles(version_pairs, "file_id"), uploads)
    )
    # Match identical records within each version pair, first by position and then ignoring it.
    counts_by_position = (
        records.selectExpr("*", "inline(roles)")
        .groupBy("later_id", "candidate_no", *HEADER_NAMES)
        .agg(
            expr("count_if(NOT is_later) AS n_before"),
            expr("count_if(is_later) AS n_after"),
        )
    )
    totals = (F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    counts_by_record = counts_by_position.groupBy("later_id", *HEADER_NAMES).agg(
        *totals,
        expr("min(candidate_no) FILTER (WHERE n_before != n_after) AS changed_no"),
    )
    changes = counts_by_record.groupBy(col("later_id").alias("file_id")).agg(
        *totals,
        expr("sum(greatest(n_after - n_before, 0)) AS n_added"),
        expr("sum(greatest(n_before - n_after, 0)) AS n_removed"),
        F.min("changed_no").alias("first_changed_no"),
    )
    count_columns = ["n_before", "n_after", "n_added", "n_removed"]
    return version_pairs.join(changes, "file_id", "left").fillna(0, count_columns)
