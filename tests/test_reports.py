"""Test reports on a small synthetic dataset against hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from sheetmill.jobs import JOBS
from tests.support import (
    START,
    add_rows,
    hours_after_start,
    make_field,
    make_form,
    make_roster_rows,
    make_log_entry,
    make_roster,
    collect_sorted_rows,
    stems,
    make_template,
    make_upload,
)

ADA = {
    "date_of_birth": "2/1/2008",
    "email": "ada@example.org",
    "postal_code": "A1A 1A1",
    "state_provicne": " QC ",
}
LOCAL_START = START.astimezone().replace(tzinfo=None)
# The "duo" form holds two candidates on its master sheet and one on each continuation, in slot 2.
# Slot 2's street is mapped to slot 1's field, and the template has no fillable field for either city.
DUO_FIELDS = [
    make_field("N1"),
    make_field("S1", max_len=3),
    make_field("N2", page=2),
    make_field("Host"),
    make_field("Sign", page=2),
    {"name": "C1", "parent": None},
    make_field("c 2", page=2),
]
REVISED_FIELDS = [make_field("N1", page=2), *DUO_FIELDS[1:4], make_field("New")]
TABLES = {
    "forms": [
        make_form(
            "duo", 1, 2, next_capacity=1, next_first_slot=2, drop_front_page=True
        ),
        make_form("tight", 404, 2, n_slots=1),
        make_form("torn", 3, 1),
    ],
    "form_stems": [
        *stems("duo", name="N", street="S", city="C"),
        *stems("tight", name="N", prov="P"),
    ],
    "field_overrides": [
        {"form_id": "duo", "slot": 2, "attr": "street", "targets": ["S1"]}
    ],
    "host_fields": [{"form_id": "duo", "field_name": "Host", "host_key": "name"}],
    "host_settings": [{"host_id": 1, "host_key": "name", "host_value": "Town"}],
    "templates": [
        make_template(1, DUO_FIELDS, pages=2, series="duo"),
        make_template(
            2, REVISED_FIELDS, pages=2, series="duo", published_at=hours_after_start(2)
        ),
        make_template(
            3,
            [],
            content=b'{"pages":1,"nodes":[]},"x":{}',
            series="duo",
            published_at=hours_after_start(1),
        ),
    ],
    "field_labels": [
        {"template_id": 1, "node_no": 0, "label": "name", "slot": 1},
        {"template_id": 1, "node_no": 1, "label": "street", "slot": 1},
        {"template_id": 2, "node_no": 0, "label": "city", "slot": 1},
    ],
    "rosters": [
        make_roster(1, "duo", "tight", "torn", "Duo"),
        make_roster(2, "duo", host_id=2),
        make_roster(3, "duo"),
        make_roster(4, header_names=["Email", "Email", "Notes"]),
    ],
    "roster_rows": [
        *make_roster_rows(
            1, {10: "Okafor, Ada"}, street="Elm", service_row_number="1", **ADA
        )
        * 2,
        *make_roster_rows(
            1, {20: "Bo"}, street="Oak Rd", city="Ajax", service_row_number="1"
        ),
        *make_roster_rows(1, {30: "Cy"}, street="N/A", service_row_number="2"),
        *make_roster_rows(2, {1: "ada okafor"}, city="Whitby", **ADA),
        *make_roster_rows(8, {1: None}, date_of_birth="6/13/2007"),
        *make_roster_rows(8, {2: None}, date_of_birth="7-25-2007"),
        *make_roster_rows(8, {3: None}, date_of_birth="3/4/2007"),
        *make_roster_rows(8, {4: None}, date_of_birth="soon"),
        *make_roster_rows(9, {1: "Ada Okafr", 2: "ADA OKAFR"}, **ADA),
    ],
    "render_log": [
        make_log_entry(1, 1, 2, "written", 0, form_id="duo"),
        make_log_entry(2, 1, 3, "written", 0, form_id="duo"),
        make_log_entry(3, 3, 1, "failed", 0, form_id="duo"),
        make_log_entry(4, 4, 1, "written", 0, form_id="duo"),
    ],
    "roster_files": [
        make_upload(1, "a.csv", "abb"),
        make_upload(2, "a.csv", "", hours=1, content=b""),
        make_upload(3, "a.csv", "axby", hours=2),
        make_upload(4, "a.csv", "axby", hours=2),
    ],
}
OPTIONS = {
    "layout_change_impact": {"old_form": "tight", "new_form": "duo"},
    "frequent_contact_values": {"min_candidates": 4},
}
EXPECTED = {
    "field_collisions": [("duo", 1, 1, "S1", 2, "Elm", 1, "Oak Rd", 2, True)],
    "unmatched_fields": [
        ("duo", "C1", "group", 1, 1, 0),
        ("duo", "C2", "absent", 2, 1, 1),
        ("duo", "Host", "dropped_page", 1, 1, 1),
        ("duo", "S1", "dropped_page", 1, 1, 0),
    ],
    "overflowing_values": [("duo", 1, 1, 1, "S1", "Oak Rd", 6, 3, " Rd")],
    "box_fill_rates": [
        ("duo", 0, "N1", 1, 1, 0, 0),
        ("duo", 1, "S1", 1, 1, 0, 0),
        ("duo", 2, "N2", 2, 2, 0, 0),
        ("duo", 3, "Host", 1, 1, 0, 0),
        ("duo", 4, "Sign", 2, 0, 0, 2),
        ("duo", 6, "c 2", 2, 0, 0, 2),
    ],
    "validate_requests": [
        (1, "duo", "ok", "", 3),
        (1, "tight", "missing_template", "", 3),
        (1, "torn", "corrupt_template", "", 3),
        (1, "Duo", "unknown_form", "", 3),
        (2, "duo", "host_incomplete", "name", 1),
        (3, "duo", "empty_roster", "", 0),
        (4, "", "no_form", "", 0),
        (8, "", "unlisted_roster", "", 4),
        (9, "", "unlisted_roster", "", 2),
    ],
    "validate_forms": [
        ("duo", 0, 6, 1, "readable", 2, True),
        ("tight", 1, 2, 0, "missing", None, False),
        ("torn", 1, 0, 0, "corrupt", None, False),
    ],
    "resolve_host_fields": [
        (1, "duo", "Host", "name", "Town", False, 2),
        (2, "duo", "Host", "name", None, True, 1),
    ],
    "candidates_without_slot": [
        ("tight", 1, 20, 2, 1, 2, "Bo"),
        ("torn", 1, 10, 1, 1, 1, "Okafor, Ada"),
        ("torn", 1, 20, 2, 2, 1, "Bo"),
        ("torn", 1, 30, 3, 3, 1, "Cy"),
    ],
    "incomplete_candidates": [
        ("duo", 1, 10, 1, 1, 1, "city", 1),
        ("duo", 1, 30, 1, 2, 2, "city,street", 2),
        ("duo", 2, 1, 2, 1, 1, "street", 1),
    ],
    "count_sheets": [
        ("duo", 1, 3, 2, 0),
        ("duo", 2, 1, 1, 1),
        ("duo", 3, 0, 0, 0),
        ("tight", 1, 3, 2, 1),
        ("torn", 1, 3, 3, 0),
    ],
    "sheet_page_plan": [
        ("duo", 1, 1, 1, "Master", 1, 1),
        ("duo", 1, 1, 2, "Master", 2, 2),
        ("duo", 1, 2, 1, "Continuation", 2, 3),
        ("duo", 2, 1, 1, "Master", 1, 1),
        ("duo", 2, 1, 2, "Master", 2, 2),
    ],
    "print_volume": [(1, "duo", date(2025, 3, 1), 1, 3, 2, 3, 1.0)],
    "sheets_mixing_classes": [("duo", 1, 1, 1, 2, 2, 0), ("tight", 1, 1, 1, 2, 2, 0)],
    "place_by_class": [
        ("duo", 1, 10, 1, 1, 1, "Master", 1, 1),
        ("duo", 1, 20, 2, 1, 1, "Master", 1, 2),
        ("duo", 1, 30, 2, 2, 1, "Master", 2, 2),
        ("duo", 2, 1, 1, 1, 1, "Master", 1, 1),
        ("tight", 1, 10, 1, 1, 1, "Sheet", 1, 1),
        ("tight", 1, 20, 2, 1, 1, "Sheet", 1, 2),
        ("tight", 1, 30, 2, 2, 1, "Sheet", 2, 2),
        ("torn", 1, 10, 1, 1, 1, "Sheet", 1, 1),
        ("torn", 1, 20, 2, 1, 1, "Sheet", 1, 2),
        ("torn", 1, 30, 2, 2, 2, "Sheet", 1, 2),
    ],
    "duplicate_candidates": [(9, 2, 1, 2, True)],
    "misspelt_names": [
        (date(2008, 1, 2), "A1A1A1", "ada okafor", "ada okafr", 1, 2, 2)
    ],
    "suggest_missing_details": [
        (1, 10, "city", "Whitby", 2, 1),
        (2, 1, "street", "Elm", 1, 10),
    ],
    "reupload_changes": [(3, 1, 3, 4, 2, 1, 2), (4, 3, 4, 4, 0, 0, None)],
    "template_revision_diff": [
        (2, "N1", 1, "moved", "1", "2"),
        (2, "New", 1, "added", "", "1"),
        (2, "Sign", 1, "removed", "2", ""),
        (2, "c 2", 1, "removed", "2", ""),
    ],
    "suggest_field_names": [
        (1, "C1", "duo", "c 2", 1),
        (1, "C2", "duo", "c 2", 0),
        (2, "C1", "duo", None, None),
        (2, "C2", "duo", None, None),
    ],
    "check_layouts_against_labels": [
        ("duo", 1, "name", "N1", 2, 1, False),
        ("duo", 1, "street", "S1", 1, 1, False),
        ("duo", 2, "street", "S1", 1, 0, True),
    ],
    "match_templates_to_forms": [
        (1, 1, "duo", 4, 2, 4 / 8),
        (1, 2, "tight", 1, 1, 1 / 7),
        (2, 1, "duo", 4, 2, 4 / 7),
        (2, 2, "tight", 1, 1, 1 / 6),
    ],
    "expand_layouts": [
        ("duo", 1, "name", "N1", 1, False, True),
        ("duo", 1, "street", "S1", 2, False, True),
        ("duo", 1, "city", "C1", 3, False, True),
        ("duo", 2, "name", "N2", 1, False, True),
        ("duo", 2, "street", "S1", 2, True, True),
        ("duo", 2, "city", "C2", 3, False, True),
        ("tight", 1, "name", "N1", 1, False, True),
        ("tight", 1, "prov", "P1", 2, False, True),
    ],
    "layout_change_impact": [
        (1, 1, "Host", "added", None, "Town"),
        (1, 1, "S1", "added", None, "Oak Rd"),
        (1, 1, "C1", "added", None, ""),
        (1, 1, "N2", "added", None, "Bo"),
        (1, 1, "C2", "added", None, "Ajax"),
        (1, 1, "P1", "removed", "ON", None),
        (1, 2, "Host", "added", None, "Town"),
        (1, 2, "N1", "removed", "Cy", None),
        (1, 2, "N2", "added", None, "Cy"),
        (1, 2, "S1", "added", None, ""),
        (1, 2, "C2", "added", None, ""),
        (1, 2, "P1", "removed", "ON", None),
    ],
    "province_default_conflicts": [("tight", 1, 10, 1, 1, "QC")],
    "stale_sheets": [
        ("duo", 1, 3, "roster_shorter", 2, LOCAL_START),
        ("duo", 4, 1, "no_request", 0, LOCAL_START),
    ],
    "header_drift": [
        (1, "AttendeeName", "read", "AttendeeName", 2, 0, LOCAL_START, LOCAL_START),
        (1, "Email", "near_miss", "E-mail", 1, 1, LOCAL_START, LOCAL_START),
        (1, "Notes", "unused", None, 1, 0, LOCAL_START, LOCAL_START),
        (2, "AttendeeName", "read", "AttendeeName", 1, 0, LOCAL_START, LOCAL_START),
    ],
    "cell_completeness": [
        (1, "attendee_name", 0, 0, 0, 3, 0, 11),
        (2, "attendee_name", 0, 0, 0, 1, 0, 10),
        (1, "date_of_birth", 2, 0, 0, 1, 0, 8),
        (2, "date_of_birth", 0, 0, 0, 1, 0, 8),
        (1, "street", 0, 1, 0, 2, 0, 6),
        (2, "street", 1, 0, 0, 0, 0, None),
        (1, "city", 2, 0, 0, 1, 0, 4),
        (2, "city", 0, 0, 0, 1, 0, 6),
        (1, "postal_code", 2, 0, 0, 1, 0, 7),
        (2, "postal_code", 0, 0, 0, 1, 0, 7),
        (1, "email", 2, 0, 0, 1, 0, 15),
        (2, "email", 0, 0, 0, 1, 0, 15),
        (1, "attendee_phone", 3, 0, 0, 0, 0, None),
        (2, "attendee_phone", 1, 0, 0, 0, 0, None),
    ],
    "birth_date_audit": [
        (1, 2, 0, 0, 0, 1, 0),
        (2, 0, 0, 0, 0, 1, 0),
        (8, 0, 1, 0, 2, 1, 0),
        (9, 0, 0, 0, 0, 2, 0),
    ],
    "swapped_birth_dates": [(8, 3, date(2007, 4, 3), date(2007, 3, 4), 2, 0)],
    "frequent_contact_values": [
        ("email", "ada@example.org", 4, 4),
        ("birth_date", "2008-01-02", 7, 4),
    ],
    "approx_value_lengths": [
        (
            attr,
            per_mille,
            n_values,
            max_length,
            median if per_mille == 500 else max_length,
        )
        for attr, n_values, max_length, median in [
            ("name", 6, 10, 9),
            ("last", 6, 6, 5),
            ("first", 4, 3, 3),
            ("street", 2, 6, 3),
            ("city", 2, 6, 4),
            ("postal", 4, 7, 7),
            ("email", 4, 15, 15),
            ("address", 5, 14, 12),
        ]
        for per_mille in (500, 900, 990, 999)
    ],
    "link_returning_candidates": [
        (1, 10, 1, 10, 2, 2),
        (2, 1, 1, 10, 2, 2),
        (9, 1, 9, 1, 2, 1),
        (9, 2, 9, 1, 2, 1),
        *(
            (*singleton, *singleton, 1, 1)
            for singleton in [(1, 20), (1, 30), (8, 1), (8, 2), (8, 3), (8, 4)]
        ),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    input_dir = add_rows(tmp_path_factory.mktemp("reports"), **TABLES)

    def run_report(name: str) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[name](spark, input_dir, **OPTIONS.get(name, {}))
        )

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(reports, name):
    assert reports[name].result() == sorted(EXPECTED[name], key=repr)
