"""Tests for the built-in forms, using a roster where candidate k has the value k in each cell."""

from collections import Counter

import pytest

from sheetmill.operators.fields import resolve_field_values
from sheetmill.operators.layouts import build_layout_entries
from sheetmill.operators.placement import place_printed_candidates
from sheetmill.operators.requests import get_ready_requests
from sheetmill.sources.presets import STANDARD_FORMS, build_form_tables
from sheetmill.sources.tables import Tables
from tests.support import add_rows, make_roster_rows, make_roster, collect_sorted_rows

FIELDS_PER_SHEET = {
    "sfa": [98, 98],
    "efa": [104, 104],
    "airway": [106, 106],
    "bronze_medallion": [127, 73],
    "bronze_star": [127, 73],
    "bronze_cross": [128, 73],
    "bronze_cross_draft": [123, 63],
    "national_lifeguard": [98, 98, 54],
    "leadership": [63, 48, 42],
}


@pytest.fixture(scope="module")
def values(spark, tmp_path_factory) -> dict:
    contact_columns = (
        "attendee_phone",
        "email",
        "street",
        "city",
        "state_provicne",
        "postal_code",
    )
    birth_dates = {1: "13/06/2007", 4: "2/1/2008"}
    host_keys = {key for form in STANDARD_FORMS for key in form.host_fields}
    data_dir = add_rows(
        tmp_path_factory.mktemp("tracer"),
        rosters=[make_roster(1, *FIELDS_PER_SHEET)],
        roster_rows=[
            make_roster_rows(
                1,
                {k: str(k)},
                date_of_birth=birth_dates.get(k),
                **dict.fromkeys(contact_columns, str(k))
            )[0]
            for k in range(1, 21)
        ],
        host_settings=[
            {"host_id": 1, "host_key": key, "host_value": key} for key in host_keys
        ],
    )
    tables = Tables(spark, data_dir, **build_form_tables(spark))
    field_values_df = resolve_field_values(
        place_printed_candidates(tables.roster_rows, get_ready_requests(tables)), tables
    )
    return {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            field_values_df, "form_id", "sheet_no", "field_name", "value"
        )
    }


def test_fields_per_sheet(values):
    assert Counter(key[:2] for key in values) == {
        (form_id, sheet_no): n_fields
        for form_id, field_counts in FIELDS_PER_SHEET.items()
        for sheet_no, n_fields in enumerate(field_counts, 1)
    }


@pytest.mark.parametrize(
    ("form_id", "sheet_no", "field_name", "expected"),
    [
        ("sfa", 2, "NAME 1", "11"),
        ("sfa", 1, "Day 4", "02"),
        ("sfa", 1, "Day 5", ""),
        ("sfa", 1, "Year 1", "2007"),
        ("sfa", 1, "Apt# 1", None),
        ("sfa", 2, "Facility Phone", "phone_joined"),
        ("efa", 2, "10", "20"),
        ("airway", 1, "postal code5", "5"),
        ("airway", 1, "year 1", "07"),
        ("bronze_medallion", 2, "Name.0.0", "20"),
        ("bronze_star", 1, "Name.1.1.1.1.1.1", "13"),
        ("bronze_cross", 1, "Address1.1.1.0X", "9"),
        ("bronze_cross", 1, "Address1.0", "1"),
        ("bronze_cross_draft", 1, "Address1.0", "9"),
        ("bronze_cross_draft", 2, "Address1.0", "14"),
        ("national_lifeguard", 3, "4", "20"),
        ("national_lifeguard", 1, "1.7", "ON"),
        ("leadership", 1, "3.0", None),
        ("leadership", 1, "1.5", "07/06/13"),
        ("leadership", 2, "4.0", "10"),
        ("leadership", 3, "8.2", "20, 20 20"),
        ("leadership", 3, "Total Enrolled", "20"),
    ],
)
def test_field_has_expected_value(values, form_id, sheet_no, field_name, expected):
    assert values.get((form_id, sheet_no, field_name)) == expected


def test_built_in_forms_match_sample_tables(spark, sample_dir):
    sample_tables = Tables(spark, sample_dir)
    built_in_tables = sample_tables.replace(**build_form_tables(spark))
    for build_view in (
        lambda tables: build_layout_entries(tables).drop("seq"),
        lambda tables: tables.forms.drop("template_id", "template_file"),
        lambda tables: tables.host_fields,
    ):
        expected = [
            row
            for row in collect_sorted_rows(build_view(sample_tables))
            if row[0] in FIELDS_PER_SHEET
        ]
        assert collect_sorted_rows(build_view(built_in_tables)) == expected
