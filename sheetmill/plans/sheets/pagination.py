"""Pagination of rosters into sheets, files and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sheetmill.execution import join_skewed
from sheetmill.functions.dates import utc_month
from sheetmill.operators.candidates import CANDIDATE_KEY, get_line_columns
from sheetmill.operators.placement import (
    SHEET_KEY,
    list_sheets,
    assign_slots,
    place_rows,
    sheet_for_candidate,
    total_capacity,
    with_roster_totals,
)
from sheetmill.operators.requests import (
    get_all_requests,
    filter_readable_templates,
    get_ready_requests,
)
from sheetmill.operators.sections import number_sections
from sheetmill.sinks.tables import Output
from sheetmill.sources.numbered import (
    is_up_to_date,
    write_numbered_lines,
    with_numbered_lines,
)
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import load_form_templates


def place_candidates(
    spark: SparkSession, data_dir: str, numbered_dir: str | None = None
) -> DataFrame:
    """Assign every candidate a sheet and slot on each form requested for their roster.

    Pass the output of ``store_numbered_rosters`` as ``numbered_dir`` to avoid shuffling the lines.
    """
    tables = with_numbered_lines(Tables(spark, data_dir), numbered_dir)
    lines = tables.roster_rows.select(get_line_columns(tables.roster_rows))
    return place_rows(lines, get_all_requests(tables)).select(
        "form_id",
        *CANDIDATE_KEY,
        "candidate_no",
        "sheet_no",
        "sheet_kind",
        "slot",
        "roster_total",
    )


def store_numbered_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number all lines once and write a bucketed table for jobs that take a ``numbered_dir``.

    Overwrites the ``numbered`` table unless its source rows are unchanged. If files were only
    added, just the rosters in those files are renumbered. Changes to forms, requests and parsing
    rules do not invalidate the table. Returns each line's number and its roster's total.
    """
    tables = Tables(spark, data_dir)
    numbered_table = Output(spark, output_dir).table("numbered")
    if not is_up_to_date(tables, numbered_table):
        write_numbered_lines(tables, numbered_table)
    return numbered_table.read().select(*CANDIDATE_KEY, "candidate_no", "roster_total")


def place_stored_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``place_candidates`` on the lines stored in the output folder, refreshed if stale."""
    numbered_dir = Output(spark, output_dir).folder
    store_numbered_rosters(spark, data_dir, numbered_dir)
    return place_candidates(spark, data_dir, numbered_dir)


def place_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place candidates so that each class in an export starts on a new sheet.

    Paginating by position alone mixes classes on a sheet. Here each section is treated as a roster:
    ``candidate_no`` and ``sheet_no`` restart in each section, and ``class_total`` is its size.
    """
    tables = Tables(spark, data_dir)
    section_key = ["roster_id", "section_no"]
    candidates = number_sections(tables.roster_rows).drop("roster_total")
    classes = candidates.groupBy(*section_key).agg(
        F.min("candidate_no").alias("opening_no"), count("*").alias("roster_total")
    )
    candidate_requests = join_skewed(
        candidates, classes.join(get_all_requests(tables), "roster_id"), section_key
    )
    placements = assign_slots(
        candidate_requests.withColumn(
            "candidate_no", expr("candidate_no - opening_no + 1")
        )
    )
    return placements.selectExpr(
        "form_id",
        *CANDIDATE_KEY,
        "section_no",
        "candidate_no",
        "sheet_no",
        "sheet_kind",
        "slot",
        "roster_total AS class_total",
    )


def count_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates, required sheets and empty slots for each request."""
    tables = Tables(spark, data_dir)
    return with_roster_totals(get_all_requests(tables), tables.roster_rows).select(
        "form_id",
        "roster_id",
        col("roster_total").alias("n_candidates"),
        "n_sheets",
        (total_capacity("n_sheets") - col("roster_total")).alias("n_empty_slots"),
    )


def run_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the run manifest: the file name, kind and candidate range of every ready sheet.

    Overwrites the ``manifest`` table.
    """
    tables = Tables(spark, data_dir)
    placements = place_rows(
        tables.roster_rows.select(*CANDIDATE_KEY), get_ready_requests(tables)
    )
    manifest = placements.groupBy(*SHEET_KEY, "sheet_kind", "file_name").agg(
        count("*").alias("n_candidates"),
        F.min("candidate_no").alias("first_candidate_no"),
        F.max("candidate_no").alias("last_candidate_no"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.max("roster_total").alias("roster_total"),
        F.max(sheet_for_candidate("roster_total")).alias("n_sheets"),
    )
    output = Output(spark, output_dir)
    output.publish(manifest=manifest)
    return output.read("manifest")


def sheet_page_plan(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """List every page to print. Continuation sheets omit the template's front page.

    ``page_no`` numbers pages within a document, ``packet_page`` across all of a request's documents.
    """
    tables = Tables(spark, data_dir)
    requests = filter_readable_templates(
        get_all_requests(tables), load_form_templates(tables, template_dir)
    )
    pages = list_sheets(with_roster_totals(requests, tables.roster_rows)).selectExpr(
        "*",
        "explode(sequence(1, template_pages)) AS template_page",
        "(sheet_no - 1) * template_pages - if(is_continuation, sheet_no - 2, 0) AS pages_before",
    )
    return pages.selectExpr(
        *SHEET_KEY,
        "template_page - int(is_continuation) AS page_no",
        "sheet_kind",
        "template_page",
        "pages_before + page_no AS packet_page",
    ).filter("page_no > 0")


def print_volume(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Aggregate candidates, sheets, pages and slot fill rate by host, form and month."""
    tables = Tables(spark, data_dir)
    requests = filter_readable_templates(
        get_ready_requests(tables), load_form_templates(tables, template_dir)
    )
    non_empty_requests = with_roster_totals(requests, tables.roster_rows).filter(
        "roster_total > 0"
    )
    n_pages = expr("n_sheets * template_pages - if(drop_front_page, n_sheets - 1, 0)")
    return non_empty_requests.groupBy(
        "host_id", "form_id", utc_month("exported_at").alias("month")
    ).agg(
        count("*").alias("n_rosters"),
        F.sum("roster_total").alias("n_candidates"),
        F.sum("n_sheets").alias("n_sheets"),
        F.sum(n_pages).alias("n_pages"),
        (F.sum("roster_total") / F.sum(total_capacity("n_sheets"))).alias("fill_rate"),
    )


def stale_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously written sheets that current rosters no longer produce, for withdrawal.

    The ``reason`` is ``roster_shorter``, or ``no_request`` if the form is no longer requested.
    """
    tables = Tables(spark, data_dir)
    written_sheets = (
        tables.render_log.filter("status = 'written'")
        .groupBy(*SHEET_KEY)
        .agg(F.max("logged_at").alias("last_written_at"))
    )
    request_key = ["form_id", "roster_id"]
    current_counts = with_roster_totals(
        get_all_requests(tables), tables.roster_rows
    ).select(*request_key, "n_sheets")
    return (
        join_skewed(written_sheets, current_counts, request_key, "left")
        .selectExpr(
            *SHEET_KEY,
            "if(n_sheets IS NULL, 'no_request', 'roster_shorter') AS reason",
            "coalesce(n_sheets, 0) AS n_sheets_now",
            "last_written_at",
        )
        .filter("sheet_no < 1 OR sheet_no > n_sheets_now")
    )
