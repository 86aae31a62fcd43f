"""Tests for reading template directories and generating proof sheets."""

import json

import pytest

from sheetmill.plans.filling.courses import fill_form
from sheetmill.plans.templates.catalog import (
    catalog_template_fields,
    generate_proof_sheets,
    template_id_clashes,
    template_inventory,
)
from sheetmill.sinks.tables import read_table
from tests.support import (
    add_rows,
    make_field,
    make_card_config_tables,
    list_files,
    make_form,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    get_field_values,
    make_template,
)


@pytest.fixture
def folder(tmp_path):
    template_dir = tmp_path / "blank forms"
    template_dir.mkdir()
    nodes = [
        make_field("0", parent=1),
        {"name": "Name", "parent": None},
        make_field("Paid", type="check"),
    ]
    (template_dir / "7.json").write_bytes(make_template(7, nodes, pages=2)["content"])
    (template_dir / "8.json").write_text("<p>Gone</p>")
    return template_dir


def test_catalog_reads_directory_and_reports_corrupt_files(
    spark, data_dir, folder, out
):
    catalog_template_fields(spark, data_dir, out, str(folder))
    assert collect_sorted_rows(
        read_table(spark, out / "catalog"), "template_id", "field_name", "kind"
    ) == [
        (7, "Name", "group"),
        (7, "Name.0", "text"),
        (7, "Paid", "check"),
    ]
    corrupt_df = read_table(spark, out / "corrupt_templates")
    assert collect_sorted_rows(corrupt_df, "template_id", "reason") == [
        (8, "not_a_template")
    ]


def test_inventory_reads_directory(spark, data_dir, folder):
    inventory_df = template_inventory(
        spark, add_rows(data_dir, forms=[make_form("a", 7, 1)]), str(folder)
    )
    actual = collect_sorted_rows(inventory_df, "template_id", "status", "n_forms")
    assert actual == [(7, "fillable", 1), (8, "corrupt", 0)]


def test_proofs_show_field_names_and_are_overwritten_on_rerun(
    spark, data_dir, folder, out
):
    pages_df = generate_proof_sheets(spark, data_dir, out, str(folder))
    assert collect_sorted_rows(pages_df, "page_no", "labels") == [
        (1, ["Name.0", "Paid"]),
        (2, []),
    ]
    assert json.loads((out / "proofs/7.json").read_bytes())["need_appearances"] is True
    assert read_table(spark, out / "corrupt_templates").count() == 1

    (folder / "7.json").write_bytes(make_template(7, [make_field("New")])["content"])
    generate_proof_sheets(spark, data_dir, out, str(folder))
    assert list_files(out / "proofs") == ["7.json"]
    assert get_field_values(out / "proofs/7.json") == {"New": "New"}


def test_colliding_template_ids_are_reassigned_and_reported(
    spark, data_dir, folder, out
):
    for file_name in ("7.json.bak", "007.json", "7.old"):
        (folder / file_name).write_bytes(
            make_template(7, [make_field("Outdated")])["content"]
        )
    rows_by_table = {
        "rosters": [make_roster(1, "card")],
        "roster_rows": make_roster_rows(1, {1: "Ada"}),
    }
    input_dir = add_rows(
        data_dir,
        **make_card_config_tables() | {"forms": [make_form("card", 7, 2)]},
        **rows_by_table
    )

    with pytest.warns(UserWarning, match="has the number of 7.json,"):
        field_values_df = fill_form(
            spark, input_dir, out, form_id="card", template_dir=folder
        )
    assert collect_sorted_rows(field_values_df, "field_name") == [
        ("Host",),
        ("Name 1",),
    ]
    assert "Paid" in get_field_values(out / "documents/card/1/card_1.pdf")
    collisions = collect_sorted_rows(
        template_id_clashes(spark, input_dir, template_dir=folder)
    )
    assert [row[:2] for row in collisions] == [
        ("007.json", "7.json"),
        ("7.json.bak", "7.json"),
        ("7.old", "7.json"),
    ]
    assert len({template_id for *_, template_id in collisions if template_id < 0}) == 3
