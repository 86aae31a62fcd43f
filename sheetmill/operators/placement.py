"""Paginate rosters into sheets and assign each candidate a slot.

All forms follow the same rule. The first sheet holds ``first_capacity`` candidates starting at
slot 1, and each later sheet holds ``next_capacity`` starting at ``next_first_slot``. All sheet
metadata can therefore be computed from the sheet number and roster total, with no aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sheetmill.execution import bitmap_prefilter
from sheetmill.operators.candidates import select_printed_columns, with_default_province
from sheetmill.operators.numbering import (
    join_stored,
    number_candidates,
    compute_roster_totals,
)

SHEET_KEY = ["form_id", "roster_id", "sheet_no"]
SHEETS_PER_CHUNK = 1024


def sheet_for_candidate(candidate_no: str) -> Column:
    """Return the sheet number for a candidate number, or the sheet count for a roster total."""
    return expr(
        f"""CASE WHEN {candidate_no} = 0 THEN 0
                 WHEN {candidate_no} <= first_capacity THEN 1
                 ELSE 2 + ({candidate_no} - first_capacity - 1) DIV next_capacity END"""
    )


def total_capacity(n_sheets: str) -> Column:
    """Return the total number of slots on a roster's first ``n_sheets`` sheets."""
    return expr(
        f"if({n_sheets} = 0, 0, first_capacity + ({n_sheets} - 1) * next_capacity)"
    )


def with_sheet_metadata(df: DataFrame) -> DataFrame:
    """Add the sheet columns derived from ``sheet_no``, ``roster_total`` and the form settings."""
    return df.selectExpr(
        "*",
        "if(sheet_no = 1, first_capacity, next_capacity) AS capacity",
        "if(sheet_no = 1, 0, first_capacity + (sheet_no - 2) * next_capacity) + 1"
        " AS first_candidate_no",
        "least(capacity, roster_total - first_candidate_no + 1) AS n_candidates",
        "if(sheet_no = 1, 1, next_first_slot) AS first_slot",
        "int(first_slot + n_candidates - 1) AS last_slot",
        "drop_front_page AND sheet_no > 1 AS is_continuation",
        "CASE WHEN is_continuation THEN 'Continuation' WHEN drop_front_page THEN 'Master'"
        " ELSE 'Sheet' END AS sheet_kind",
        "replace(replace(file_pattern, '{n}', string(sheet_no)), '{kind}', sheet_kind)"
        " AS file_name",
    )


def assign_slots(candidates: DataFrame) -> DataFrame:
    """Assign a sheet and ``slot`` to numbered candidates that are already joined to a request."""
    with_sheet_df = with_sheet_metadata(
        candidates.withColumn("sheet_no", sheet_for_candidate("candidate_no"))
    )
    return with_sheet_df.selectExpr(
        "*", "int(first_slot + candidate_no - first_candidate_no) AS slot"
    )


def place_rows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one placed row per request and distinct line, with the columns of both inputs."""
    is_numbered = "candidate_no" in rows.columns
    return assign_slots(
        (join_stored if is_numbered else number_candidates)(rows, requests)
    )


def place_printed_candidates(roster_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return placed candidates with all the columns that are printed on forms."""
    return with_default_province(
        place_rows(select_printed_columns(roster_rows), requests)
    )


def prefilter_by_rosters(rows: DataFrame, rosters: DataFrame) -> DataFrame:
    """Drop most rows that do not belong to ``rosters`` before the shuffle.

    The few false positives are removed by the later join to the requests.
    """
    return bitmap_prefilter(rows, rosters, "roster_id")


def with_roster_totals(requests: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Add ``roster_total``, ``n_sheets`` (both 0 for an empty roster) and ``last_loaded_at``."""
    joined_df = requests.join(compute_roster_totals(roster_rows), "roster_id", "left")
    return joined_df.fillna({"roster_total": 0}).withColumn(
        "n_sheets", sheet_for_candidate("roster_total")
    )


def list_sheets(requests: DataFrame) -> DataFrame:
    """Explode requests with ``roster_total`` and ``n_sheets`` into one metadata row per sheet.

    Sheets are generated in chunks so that a very large roster is spread across the cluster.
    """
    chunks = requests.filter("n_sheets > 0").selectExpr(
        "*", f"explode(sequence(1, n_sheets, {SHEETS_PER_CHUNK})) AS start"
    )
    sheets = chunks.repartition("roster_id", "start").selectExpr(
        "* EXCEPT (start)",
        f"explode(sequence(start, least(start + {SHEETS_PER_CHUNK - 1}, n_sheets))) AS sheet_no",
    )
    return with_sheet_metadata(sheets)
