"""Jobs that produce cleaned views of all candidates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, min_by

from sheetmill.functions.contacts import format_address
from sheetmill.functions.dates import birth_date, split_date_parts, format_iso_date
from sheetmill.functions.names import display_name, first_name, last_name
from sheetmill.functions.text import normalize_cell
from sheetmill.operators.candidates import (
    CANDIDATE_KEY,
    STORED_COLUMNS,
    deduplicate_candidates,
    select_printed_columns,
    with_default_province,
)
from sheetmill.operators.numbering import number_candidates
from sheetmill.operators.requests import has_province
from sheetmill.operators.sections import number_sections
from sheetmill.sources.tables import Tables


def clean_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered, null-free table of all candidates, including those in unlisted rosters.

    Missing values become empty strings, the province is defaulted if the export has no such
    column, and ``address`` holds the full address on one line. Values are otherwise unchanged.
    """
    tables = Tables(spark, data_dir)
    province_flags = tables.rosters.select("roster_id", has_province())
    numbered = number_candidates(
        select_printed_columns(tables.roster_rows), province_flags, how="left"
    )
    return with_default_province(numbered).select(
        *CANDIDATE_KEY,
        "candidate_no",
        *STORED_COLUMNS,
        format_address("street", "city", "postal").alias("address"),
    )


def candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's display name, last name and first name."""
    raw_name = col("name_raw")
    rows = Tables(spark, data_dir).roster_rows
    return deduplicate_candidates(
        rows, name_raw=normalize_cell("attendee_name")
    ).select(
        *CANDIDATE_KEY,
        display_name(raw_name).alias("display_name"),
        last_name(raw_name).alias("last_name"),
        first_name(raw_name).alias("first_name"),
    )


def candidate_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's birth date, parsed day-first, with the date parts printed on forms."""
    rows = Tables(spark, data_dir).roster_rows
    candidates = deduplicate_candidates(rows, birth_date=birth_date("date_of_birth"))
    return candidates.withColumns(split_date_parts(format_iso_date(col("birth_date"))))


def slice_rosters(
    spark: SparkSession, data_dir: str, start: int = 9, stop: int = 15
) -> DataFrame:
    """Return the candidates at positions ``start`` to ``stop`` of every roster.

    Positions are zero-based and ``stop`` is exclusive. The defaults select the batch on the first
    continuation sheet of the leadership form.

    With Spark's window group limit optimization, each task emits only its first ``stop`` lines
    per roster, so shuffle size does not grow with roster size. If ``stop`` exceeds the threshold
    for that optimization, all lines are numbered instead.
    """
    rows = select_printed_columns(Tables(spark, data_dir).roster_rows, "name_raw")
    if stop <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rank = dense_rank().over(Window.partitionBy("roster_id").orderBy("line_no"))
        top_rows = rows.withColumn("rank", rank).filter(col("rank") <= stop).distinct()
        numbered = top_rows.withColumn("candidate_no", col("rank").cast("bigint"))
    else:
        numbered = number_candidates(rows)
    sliced = numbered.filter(col("candidate_no").between(start + 1, stop))
    return sliced.select(*CANDIDATE_KEY, "candidate_no", "name_raw")


def split_class_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each export into class sections wherever its row counter resets.

    Returns each section's line range, candidate count and the course title from its first line.
    """
    course_title = normalize_cell("calendar_name").alias("calendar_name")
    candidates = number_sections(Tables(spark, data_dir).roster_rows, course_title)
    return candidates.groupBy("roster_id", "section_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        count("*").alias("n_candidates"),
        min_by("calendar_name", "line_no").alias("calendar_name"),
    )
