"""Read CSV exports of any size in parallel, using the same parsing rules as uploads.

An upload is stored as a single value, which limits it to 2 GB. An export is instead divided into
splits at line breaks. A split cannot tell on its own whether it starts inside a quoted field, so
each one first computes its ending quote state for both cases. Chaining these states gives the
offset of the first record in each split, and the text between those offsets is then parsed into
records like any upload.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    transform,
    try_validate_utf8,
    zeroifnull,
)

from sheetmill.execution import with_columns_no_inline, materialize
from sheetmill.functions import csv_text
from sheetmill.rendering.files import Folder
from sheetmill.sources.headers import EXPORT_HEADER, HeaderNames, header_index

SPLIT_BYTES = 16 << 20
_LINE_BREAK = re.compile(rb"[\r\n]")
_PEEK_BYTES = 1 << 12


class ScannedExports(NamedTuple):
    """Per-file metadata and record chunks for a set of scanned exports.

    ``files`` includes ``export_no``, ``status``, ``header``, ``n_records`` and ``digest``. Status
    values are the same as for uploads. The digest hashes the records and is independent of split
    boundaries.
    """

    files: DataFrame
    chunks: DataFrame


def scan_exports(
    listing_df: DataFrame, split_bytes: int = SPLIT_BYTES
) -> ScannedExports:
    """Validate and split the files returned by ``list_files``, preserving any extra columns."""
    files_df = materialize(
        listing_df.withColumn("export_no", monotonically_increasing_id())
    )
    n_bytes = files_df.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(
        n_bytes // (4 * SPLIT_BYTES),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    splits_df = files_df.selectExpr(
        "export_no",
        "folder",
        "file_path",
        "n_bytes",
        f"explode(sequence(0, greatest(n_bytes - 1, 0), {split_bytes})) AS start",
    ).selectExpr("*", f"least(start + {split_bytes}, n_bytes) AS end")
    quote_state_df = materialize(
        _scan_quote_state(_fetch_lines(splits_df, n_partitions))
    )
    ranges_df = quote_state_df.filter("record_start IS NOT NULL").withColumns(
        {
            "start": col("record_start"),
            "end": coalesce(lead("record_start").over(_file_window()), "n_bytes"),
        }
    )
    aligned_df = _fetch_lines(ranges_df.select(splits_df.columns), n_partitions)
    records = csv_text.records(col("text")).alias("records")
    parsed_df = materialize(aligned_df.select("export_no", "start", records))

    counts_df = parsed_df.selectExpr("export_no", "start", "size(records) AS n").filter(
        "n > 0"
    )
    offsets_df = counts_df.withColumn(
        "n_before", F.sum("n").over(_file_window()) - col("n")
    ).drop("n")
    chunks_df = parsed_df.join(offsets_df, ["export_no", "start"])
    return ScannedExports(
        materialize(_with_validation_status(files_df, quote_state_df, chunks_df)),
        chunks_df,
    )


def read_export_rows(
    exports: ScannedExports,
    valid_files_df: DataFrame,
    header_names: HeaderNames | None = None,
) -> DataFrame:
    """Parse the records of the valid files into the ``roster_rows`` schema.

    ``valid_files_df`` must have a ``roster_id`` column. ``line_no`` is the 1-based record number
    within a file. Missing columns and values are null.
    """
    column_indexes = [
        header_index(name, header_names) for name in EXPORT_HEADER.values()
    ]
    indexes_df = valid_files_df.select(
        "export_no", "roster_id", array(*column_indexes).alias("places")
    )
    records_df = (
        exports.chunks.join(indexes_df, "export_no")
        .selectExpr(
            "roster_id", "places", "n_before", "posexplode(records) AS (no, record)"
        )
        .selectExpr("*", "n_before + no AS line_no")
        .filter("line_no > 0")
    )
    fields = (
        csv_text.unquoted(get("values", col("places")[index])).alias(column)
        for index, column in enumerate(EXPORT_HEADER)
    )
    parsed_df = with_columns_no_inline(
        records_df, values=csv_text.split_raw_fields(col("record"))
    )
    return parsed_df.select("roster_id", "line_no", *fields)


def _file_window() -> WindowSpec:
    """Return a window over a file's splits in offset order. Each split is only one small row."""
    return Window.partitionBy("export_no").orderBy("start")


def _fetch_lines(ranges_df: DataFrame, n_partitions: int) -> DataFrame:
    """Read the lines that start in each byte range into ``text``.

    ``start`` becomes the offset of the first line. Ranges in which no line starts are dropped.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = batch.schema.append(pa.field("content", pa.binary()))
            for row in batch.to_pylist():
                with Folder(row["folder"]).open(row["file_path"]) as stream:
                    start, end = (
                        _find_line_start(stream, row[bound])
                        for bound in ("start", "end")
                    )
                    stream.seek(start)
                    content = stream.read(end - start)
                if content:
                    output_row = row | {"start": start, "content": content}
                    yield pa.RecordBatch.from_pylist([output_row], schema)

    schema = ranges_df.withColumn("content", lit(None).cast("binary")).schema
    fetched_df = ranges_df.repartition(n_partitions, "export_no", "start").mapInArrow(
        read_ranges, schema
    )
    # Prepend a newline to later splits so their leading bytes are not mistaken for the file's BOM.
    return fetched_df.selectExpr(
        "*", "if(start = 0, '', '\\n') || string(content) AS text"
    )


def _find_line_start(stream: BinaryIO, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or of EOF."""
    if offset == 0:
        return 0
    stream.seek(offset - 1)
    while buffer := stream.read(_PEEK_BYTES):
        if match := _LINE_BREAK.search(buffer):
            return stream.tell() - len(buffer) + match.end()
    return stream.tell()


def _scan_quote_state(splits_df: DataFrame) -> DataFrame:
    """Compute ``is_utf8``, ``ends_in_quotes`` and the first ``record_start`` for each split."""
    text = try_validate_utf8("text")
    text_in_quotes = concat(lit('"'), text)
    transitions_df = with_columns_no_inline(
        splits_df,
        from_outside=~csv_text.has_balanced_quotes(text),
        from_inside=~csv_text.has_balanced_quotes(text_in_quotes),
        n_continued=octet_length(csv_text.extract_first_record(text_in_quotes)),
    ).drop("content", "text")
    # A split either preserves the incoming quote state, flips it, or resets it to a fixed value.
    n_flips = count_if(expr("from_outside AND NOT from_inside")).over(_file_window())
    reset_state = expr(
        "if(from_outside = from_inside, int(from_inside) - n_flips, NULL)"
    )
    state = zeroifnull(last(reset_state, ignorenulls=True).over(_file_window())) + col(
        "n_flips"
    )
    # n_continued includes the prepended quote and newline, but not the record's line terminator.
    record_start = """CASE WHEN NOT starts_in_quotes THEN start
                           WHEN n_continued > 0 THEN least(start + n_continued - 1, n_bytes) END"""
    return (
        transitions_df.withColumn("n_flips", n_flips)
        .withColumn("ends_in_quotes", pmod(state, 2) == 1)
        .withColumn(
            "starts_in_quotes", lag("ends_in_quotes", 1, False).over(_file_window())
        )
        .selectExpr(
            "*", "from_inside IS NOT NULL AS is_utf8", f"{record_start} AS record_start"
        )
    )


def _with_validation_status(
    files_df: DataFrame, quote_state_df: DataFrame, chunks_df: DataFrame
) -> DataFrame:
    text_checks_df = quote_state_df.groupBy("export_no").agg(
        expr("every(is_utf8) AS is_utf8"),
        expr("max_by(ends_in_quotes, start) AS is_open"),
    )
    record_stats_df = (
        chunks_df.selectExpr(
            "export_no", "n_before", "posexplode(records) AS (no, record)"
        )
        .groupBy("export_no")
        .agg(
            expr("count(*) - 1 AS n_records"),
            expr("bit_xor(xxhash64(n_before + no, record)) AS digest"),
            F.max(size(csv_text.split_raw_fields(col("record")))).alias("width"),
        )
    )
    header = transform(csv_text.split_raw_fields(get("records", 0)), csv_text.unquoted)
    headers_df = chunks_df.filter("n_before = 0").select(
        "export_no", header.alias("header")
    )
    status = """CASE WHEN NOT is_utf8 THEN 'bad_encoding' WHEN is_open THEN 'open_quote'
                     WHEN header IS NULL THEN 'empty'
                     WHEN width > size(header) THEN 'surplus_values'
                     ELSE 'valid' END AS status"""
    for summary_df in text_checks_df, record_stats_df, headers_df:
        files_df = files_df.join(summary_df, "export_no", "left")
    return files_df.selectExpr("* EXCEPT (is_utf8, is_open, width)", status)
