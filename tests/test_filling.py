"""Tests for the output of the fill jobs on initial runs and reruns."""

import json
import time

import pytest
from sheetmill.plans.filling.courses import fill_form
from sheetmill.plans.filling.values import (
    fill_requested_forms,
    merge_late_rows,
    sheet_field_maps,
)
from sheetmill.plans.sheets.pagination import run_manifest
from sheetmill.sinks.tables import read_table
from tests.support import (
    add_rows,
    hours_after_start,
    make_card_config_tables,
    list_files,
    make_form,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    get_field_values,
)

NAMES = {10: "Okafor, Ada", 20: 'Bo "B"\nEk', 30: "Cy \N{WATER WAVE}"}


@pytest.fixture
def classes(data_dir) -> str:
    return add_rows(
        data_dir,
        **make_card_config_tables(),
        rosters=[
            make_roster(1, "card", "lost", "torn", "other"),
            make_roster(2, "card", host_id=2),
            make_roster(3),
        ],
        roster_rows=make_roster_rows(1, NAMES)
        + make_roster_rows(2, {1: "Di"})
        + make_roster_rows(9, {1: "Ed"}),
    )


@pytest.fixture
def shrunk(tmp_path) -> str:
    rows_by_table = {
        "rosters": [make_roster(1, "card")],
        "roster_rows": make_roster_rows(1, {10: "Flo"}),
    }
    return add_rows(tmp_path / "shrunk", **make_card_config_tables(), **rows_by_table)


def test_fill_writes_documents_manifest_and_skipped_table(spark, classes, shrunk, out):
    fill_form(spark, classes, out, form_id="card")
    assert list_files(out / "documents") == ["card/1/card_1.pdf", "card/1/card_2.pdf"]
    first_path, second_path = sorted((out / "documents/card/1").iterdir())
    common_fields = {"Host": "Town of Example", "Note": "keep"}
    assert (
        get_field_values(first_path)
        == {"Name 1": "Ada Okafor", "Name 2": NAMES[20]} | common_fields
    )
    assert (
        get_field_values(second_path)
        == {"Name 1": NAMES[30], "Name 2": "unused"} | common_fields
    )
    document = json.loads(first_path.read_bytes())
    assert (document["need_appearances"], document["hidden_layers"]) == (
        True,
        ["French"],
    )
    assert collect_sorted_rows(
        read_table(spark, out / "manifest"), "path", "n_candidates", "status"
    ) == [
        ("card/1/card_1.pdf", 2, "written"),
        ("card/1/card_2.pdf", 1, "written"),
    ]
    assert collect_sorted_rows(read_table(spark, out / "skipped")) == [
        ("2", "card", 2, "host_incomplete", "name")
    ]

    assert len(fill_form(spark, shrunk, out, form_id="card").collect()) == 2
    assert get_field_values(first_path)["Name 1"] == "Flo"
    assert collect_sorted_rows(read_table(spark, out / "manifest"), "path") == [
        ("card/1/card_1.pdf",)
    ]


@pytest.mark.parametrize(
    ("form_id", "reason"), [("lost", "missing_template"), ("torn", "corrupt_template")]
)
def test_fill_reports_bad_template_and_still_returns_values(
    spark, classes, out, form_id, reason
):
    assert fill_form(spark, classes, out, form_id=form_id).count() == 3
    assert not (out / "documents").exists()
    assert (
        collect_sorted_rows(read_table(spark, out / "manifest"), "status")
        == [(reason,)] * 2
    )
    assert collect_sorted_rows(read_table(spark, out / "skipped"), "reason") == [
        (reason,)
    ]


def test_fill_can_store_documents_in_table(spark, classes, out):
    fill_form(spark, classes, out, form_id="card", as_table=True)
    manifest_rows = collect_sorted_rows(
        read_table(spark, out / "manifest"), "sheet_no", "content"
    )
    assert [get_field_values(content)["Name 1"] for _, content in manifest_rows] == [
        "Ada Okafor",
        NAMES[30],
    ]
    assert not (out / "documents").exists()


def test_fill_requested_forms_reports_all_unfillable_requests(
    spark, classes, data_dir, out
):
    add_rows(data_dir, forms=[make_form("tight", 1, 5, n_slots=0)])
    fill_requested_forms(spark, classes, out)
    assert collect_sorted_rows(
        read_table(spark, out / "quarantine"), "roster_id", "reason"
    ) == [
        (1, "unknown_form"),
        (2, "host_incomplete"),
        (3, "no_form"),
        (9, "unlisted_roster"),
    ]
    assert collect_sorted_rows(read_table(spark, out / "overfull_forms")) == [
        ("tight", 5)
    ]
    partition_dirs = {path.name for path in out.glob("field_values/*/form_id=*")}
    assert partition_dirs == {"form_id=card", "form_id=lost", "form_id=torn"}


@pytest.mark.parametrize("job", [fill_requested_forms, sheet_field_maps, run_manifest])
def test_rerun_removes_stale_sheets_when_roster_shrinks(
    spark, classes, shrunk, out, job
):
    assert (
        len(set(collect_sorted_rows(job(spark, classes, out), "form_id", "sheet_no")))
        == 6
    )
    assert set(collect_sorted_rows(job(spark, shrunk, out), "form_id", "sheet_no")) == {
        ("card", 1)
    }


def test_current_export_is_readable_without_spark(spark, classes, shrunk, out):
    for input_dir in (shrunk, classes):
        sheet_field_maps(spark, input_dir, out)
    export_dir = out / "sheets" / (out / "sheets/_CURRENT").read_text()
    text = "".join(path.read_text() for path in export_dir.glob("form=card/*.json"))
    assert len(text.splitlines()) == 2
    first_sheet = min(
        map(json.loads, text.splitlines()), key=lambda record: record["sheet_no"]
    )
    assert first_sheet["form_id"] == "card"
    assert first_sheet["fields"][-1] == {"field_name": "Name 2", "value": NAMES[20]}


def test_merge_late_rows_matches_full_refresh_and_is_idempotent(
    spark, classes, shrunk, data_dir, out
):
    columns = ("form_id", "roster_id", "sheet_no", "fields")

    def run_merge() -> list[tuple]:
        reprints_df = merge_late_rows(spark, classes, out).filter("form_id = 'card'")
        return collect_sorted_rows(
            reprints_df, "sheet_no", "change", "n_added", "n_changed", "n_late"
        )

    add_rows(
        data_dir,
        roster_rows=make_roster_rows(1, {25: "Late"}, loaded_at=hours_after_start(25)),
    )
    assert run_merge() == [(2, "updated", 1, 1, 1)]
    files_before = list_files(out / "field_maps")
    assert run_merge() == []
    assert list_files(out / "field_maps") == files_before

    add_rows(
        data_dir,
        roster_rows=make_roster_rows(1, {40: "Later"}, loaded_at=hours_after_start(99)),
    )
    assert run_merge() == [(3, "inserted", 2, 0, 1)]
    add_rows(
        data_dir,
        rosters=[make_roster(5, "card")],
        roster_rows=make_roster_rows(5, {1: "Punctual"}),
    )
    assert run_merge() == [(1, "inserted", 2, 0, 0)]
    assert read_table(spark, out / "reprints").filter("form_id = 'card'").count() == 3
    for input_dir in (classes, shrunk):
        merge_late_rows(spark, input_dir, out)
        merged_df = read_table(spark, out / "field_maps")
        assert collect_sorted_rows(merged_df, *columns) == collect_sorted_rows(
            sheet_field_maps(spark, input_dir), *columns
        )
