"""Test custom parsing rules and template file names through the fill jobs."""

import pytest
from sheetmill.plans.filling.values import (
    fill_requested_forms,
    merge_late_rows,
    sheet_field_maps,
)
from sheetmill.plans.templates.tracing import generate_tracer_sheets
from sheetmill.plans.uploads.printing import (
    csv_rosters_to_documents,
    reprint_common_parse_errors,
    reprint_misparsed_rosters,
)
from sheetmill.sinks.tables import read_table
from sheetmill.streaming.uploads import stream_uploads_to_sheets
from tests.support import (
    add_rows,
    make_field,
    list_files,
    make_form,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    get_field_values,
    stems,
    make_template,
    make_upload,
)

EXPORT_CSV = b"""State/Provicne,DateOfBirth,Email
ON,13/06/2007,
QC,13/06/2007 23:59,ada@example.org
,1/2/29,
ON,1/2/30 24:00,
"""
TEMPLATE_FIELDS = [make_field("P1"), make_field("Y1"), make_field("E1")]


@pytest.fixture
def data(data_dir) -> str:
    row_values = {
        "state_provicne": "QC",
        "province": "BC",
        "date_of_birth": "1999-31-12T00:00",
    }
    return add_rows(
        data_dir,
        forms=[make_form("card", 1, 1, template_file="2025/card (fillable).json")],
        form_stems=stems("card", prov="P", yyyy="Y", email="E"),
        field_overrides=[],
        host_fields=[],
        host_settings=[],
        templates=[make_template(1, TEMPLATE_FIELDS)],
        rosters=[
            make_roster(1, "card", header_names=["State/Provicne", None]),
            make_roster(2, "card", header_names=["State/Provicne", "Province"]),
            make_roster(3, "card"),
        ],
        roster_rows=[
            row
            for roster_id in (1, 2, 3)
            for row in make_roster_rows(roster_id, {1: "Ada"}, **row_values)
        ],
        roster_files=[
            make_upload(1, "a.csv", "", content=EXPORT_CSV),
            make_upload(2, "b.csv", "", content=b""),
        ],
    )


@pytest.fixture
def blanks(tmp_path):
    (tmp_path / "blanks/2025").mkdir(parents=True)
    content = make_template(
        1, [*TEMPLATE_FIELDS, make_field("Note", value="from the file")]
    )["content"]
    (tmp_path / "blanks/2025/card (fillable).json").write_bytes(content)
    return tmp_path / "blanks"


RULES = {
    "header_names": {"Province": "State/Provicne"},
    "date_spellings": ["yyyy-dd-MMTHH:mm"],
    "missing_markers": ["BC", "it's \\ \0"],
    "default_province": "NS",
}
EXPECTED_WITH_RULES = [
    {"E1": "", "P1": province, "Y1": "1999"} for province in ("QC", "", "NS")
]


def test_field_value_tables_apply_custom_parsing_rules(spark, data, out):
    def collect_field_maps(sheets_df) -> list[dict]:
        return [
            dict(fields)
            for _, fields in collect_sorted_rows(sheets_df, "roster_id", "fields")
        ]

    assert (
        collect_field_maps(sheet_field_maps(spark, data, **RULES))
        == EXPECTED_WITH_RULES
    )
    merge_late_rows(spark, data, out, **RULES)
    assert (
        collect_field_maps(read_table(spark, out / "field_maps")) == EXPECTED_WITH_RULES
    )
    actual = collect_sorted_rows(
        fill_requested_forms(spark, data, **RULES), "roster_id", "field_name", "value"
    )
    assert actual == [
        (roster_id, *field)
        for roster_id, fields in enumerate(EXPECTED_WITH_RULES, 1)
        for field in fields.items()
    ]


def test_stream_uses_host_province_and_only_custom_missing_markers(
    spark, data, data_dir
):
    csv_content = b"E-mail\nNA\n-"
    add_rows(
        data_dir,
        host_settings=[{"host_id": 2, "host_key": "prov", "host_value": "PE"}],
        roster_files=[
            make_upload(
                file_id, str(file_id), "", content=csv_content, host_id=file_id - 1
            )
            for file_id in (3, 4)
        ],
    )
    rules = {
        "province_setting": "prov",
        "missing_markers": ["-"],
        "only_these_markers": True,
    }
    values_df = stream_uploads_to_sheets(spark, data, **rules).filter(
        "file_id > 2 AND value != ''"
    )
    assert collect_sorted_rows(values_df, "file_id", "sheet_no", "value") == [
        (3, 1, "NA"),
        (3, 1, "PE"),
        (3, 2, "PE"),
        (4, 1, "NA"),
        (4, 1, "ON"),
        (4, 2, "ON"),
    ]


def test_fixing_parse_errors_reprints_only_changed_sheets(spark, data, blanks, out):
    csv_rosters_to_documents(spark, data, out)
    changes_df = reprint_common_parse_errors(spark, data, out, template_dir=blanks)
    assert collect_sorted_rows(
        changes_df, "sheet_no", "field_name", "old_value", "new_value"
    ) == [
        (2, "E1", "", "ada@example.org"),
        (2, "P1", "ON", "QC"),
        (2, "Y1", "", "2007"),
        (3, "P1", "ON", ""),
        (3, "Y1", "", "2029"),
    ]
    documents = [
        get_field_values(path) for path in sorted(out.glob("documents/a.csv/*"))
    ]
    assert [(document["Y1"], "Note" in document) for document in documents] == [
        ("2007", False),
        ("2007", True),
        ("2029", True),
        ("", False),
    ]
    assert collect_sorted_rows(
        read_table(spark, out / "quarantine"), "file_id", "reason"
    ) == [(2, "empty")]
    assert reprint_misparsed_rosters(spark, data).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        {"date_spellings": ["d/M"]},
        {"date_spellings": ["d/M/yyy"]},
        {"date_spellings": ["d/M/y Q"]},
        {"header_names": {"Provicne": "State"}},
    ],
)
def test_invalid_option_raises_before_writing_output(spark, data, out, options):
    with pytest.raises(ValueError):
        reprint_misparsed_rosters(spark, data, out, **options)
    assert not out.exists()


def test_tracer_sheets_show_candidate_numbers_on_all_matching_templates(
    spark, data, data_dir, blanks, out
):
    continuation_options = {
        "next_capacity": 10,
        "next_first_slot": 2,
        "drop_front_page": True,
    }
    add_rows(
        data_dir,
        forms=[make_form("long", 9, 11, total_field="Total", **continuation_options)],
        form_stems=stems("long", dob="B"),
        host_fields=[{"form_id": "long", "field_name": "Host", "host_key": "name"}],
    )
    nodes = [
        make_field("Host"),
        *(make_field(f"B{slot}", page=min(slot, 2)) for slot in range(1, 7)),
    ]
    (blanks / "_long.json").write_bytes(make_template(0, nodes, pages=2)["content"])
    (blanks / "unrelated").write_bytes(make_template(0, [make_field("P1")])["content"])
    (blanks / "cut off.json").write_text('{"pages"')

    fields_df = generate_tracer_sheets(spark, data, out, template_dir=blanks).drop(
        "node_no"
    )
    assert collect_sorted_rows(
        fields_df.filter("field_name IN ('Host', 'B2') OR sheet_no = 20")
    ) == [
        *(
            ("2025/card (fillable).json", "card", 20, 1, *field)
            for field in [
                ("E1", "20"),
                ("Note", "from the file"),
                ("P1", "ON"),
                ("Y1", "1990"),
            ]
        ),
        ("_long.json", "long", 1, 1, "Host", "name"),
        ("_long.json", "long", 1, 2, "B2", "72/03/02"),
        ("_long.json", "long", 2, 1, "B2", "82/01/12"),
    ]
    assert len(list_files(out / "documents")) == 22
    assert collect_sorted_rows(read_table(spark, out / "unprinted")) == [
        ("cut off.json", None, "corrupt"),
        ("unrelated", None, "no_form"),
        (None, "long", "missing"),
    ]
