"""Preflight checks that find requests that will not print and candidates who need follow-up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, lit, nullif

from sheetmill.execution import broadcast_if_small, with_columns_no_inline
from sheetmill.functions.text import ascii_lower, normalize_cell, is_blank, trimmed
from sheetmill.operators.candidates import (
    CANDIDATE_KEY,
    attribute_value,
    select_printed_columns,
    with_birth_text,
)
from sheetmill.operators.layouts import get_slot_attributes, count_unmapped_slots
from sheetmill.operators.numbering import compute_roster_totals
from sheetmill.operators.placement import (
    SHEET_KEY,
    prefilter_by_rosters,
    assign_slots,
    place_printed_candidates,
    place_rows,
)
from sheetmill.operators.requests import (
    get_all_requests,
    get_requested_forms,
    with_skip_reason,
)
from sheetmill.operators.sections import number_sections
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import load_form_templates

# Lowercase spellings of the default province in exports.
DEFAULT_PROVINCE_NAMES = ("on", "ontario")
_SLOT_KEY = ["form_id", "slot"]


def validate_requests(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Report whether each roster and requested form will produce documents, and if not, why.

    ``status`` is ``ok`` or the first that applies of ``unlisted_roster``, ``no_form``,
    ``unknown_form``, ``host_incomplete``, ``missing_template``, ``corrupt_template`` and
    ``empty_roster``.
    """
    tables = Tables(spark, data_dir)
    templates = load_form_templates(tables, template_dir)
    validated_requests = with_skip_reason(
        get_requested_forms(tables.rosters), tables, templates
    )
    return validated_requests.join(
        compute_roster_totals(tables.roster_rows), "roster_id", "full"
    ).selectExpr(
        "roster_id",
        "coalesce(form_id, '') AS form_id",
        """CASE WHEN host_id IS NULL THEN 'unlisted_roster'
                WHEN obstacle IS NOT NULL THEN obstacle
                WHEN roster_total IS NULL THEN 'empty_roster' ELSE 'ok' END AS status""",
        "if(obstacle = 'host_incomplete', missing_keys, '') AS missing_keys",
        "coalesce(roster_total, 0) AS n_candidates",
    )


def candidates_without_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates who would not be printed because the layout does not map their slot."""
    tables = Tables(spark, data_dir)
    forms_with_unmapped_slots = broadcast_if_small(
        count_unmapped_slots(tables).filter("n_unserved_slots > 0")
    )
    requests = get_all_requests(tables).join(
        forms_with_unmapped_slots, "form_id", "left_semi"
    )
    placements = place_rows(
        select_printed_columns(
            prefilter_by_rosters(tables.roster_rows, requests), "name_raw"
        ),
        requests,
    )
    unmapped_placements = placements.join(
        broadcast_if_small(get_slot_attributes(tables)), _SLOT_KEY, "left_anti"
    )
    return unmapped_placements.select(
        "form_id", *CANDIDATE_KEY, "candidate_no", "sheet_no", "slot", "name_raw"
    )


def incomplete_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidates and their attributes that would print blank, for pre-exam follow-up."""
    tables = Tables(spark, data_dir)
    placements = place_printed_candidates(tables.roster_rows, get_all_requests(tables))
    placements_with_attrs = with_birth_text(
        placements.join(broadcast_if_small(get_slot_attributes(tables)), _SLOT_KEY)
    )
    blank_entries = F.filter(
        "printed", lambda entry: is_blank(attribute_value(entry["attr_no"]))
    )
    return (
        with_columns_no_inline(placements_with_attrs, blank_attrs=blank_entries["attr"])
        .selectExpr(
            "form_id",
            *CANDIDATE_KEY,
            "host_id",
            "sheet_no",
            "slot",
            "array_join(blank_attrs, ',') AS lacking",
            "size(blank_attrs) AS n_lacking",
        )
        .filter("n_lacking > 0")
    )


def province_default_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates printed with the default province although their export specifies another.

    Most exports store the province under a misspelled header that no form reads.
    """
    tables = Tables(spark, data_dir)
    province_slots = broadcast_if_small(
        get_slot_attributes(tables).filter("array_contains(printed.attr, 'prov')")
    )
    requests = (
        get_all_requests(tables)
        .filter("NOT has_province")
        .join(province_slots, "form_id", "left_semi")
    )
    rows = prefilter_by_rosters(tables.roster_rows, requests).select(
        *CANDIDATE_KEY,
        trimmed(normalize_cell("state_provicne")).alias("stated_province"),
    )
    return (
        place_rows(rows, requests)
        .filter(~ascii_lower("stated_province").isin("", *DEFAULT_PROVINCE_NAMES))
        .join(province_slots, _SLOT_KEY, "left_semi")
        .select("form_id", *CANDIDATE_KEY, "sheet_no", "slot", "stated_province")
    )


def sheets_mixing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets that span multiple classes because rosters are paginated by position alone.

    ``break_slot`` is where the second class begins, and ``n_titles`` counts distinct course titles.
    """
    tables = Tables(spark, data_dir)
    title = nullif(trimmed(normalize_cell("calendar_name")), lit("")).alias("title")
    placements = assign_slots(
        number_sections(tables.roster_rows, title, per_roster=get_all_requests(tables))
    )
    sheets = placements.groupBy(*SHEET_KEY, "first_slot").agg(
        F.min("section_no").alias("first_section_no"),
        collect_list("section_no").alias("sections"),
        collect_set("title").alias("titles"),
    )
    return sheets.selectExpr(
        *SHEET_KEY,
        "first_section_no",
        "array_max(sections) - first_section_no + 1 AS n_sections",
        "first_slot + size(filter(sections, no -> no = first_section_no)) AS break_slot",
        "bigint(size(titles)) AS n_titles",
    ).filter("n_sections > 1")
