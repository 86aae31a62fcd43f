"""Tests for model predictions on held-out data and for estimates against exact counts."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from sheetmill.learning.boxes import learn_box_attributes, score_templates
from sheetmill.learning.drafts import (
    FORM_TABLES,
    adopt_draft,
    draft_layouts,
    build_draft_layouts,
)
from sheetmill.learning.routing import learn_roster_form, route_rosters
from sheetmill.operators.layouts import build_layout_entries
from sheetmill.plans.rosters.people import approx_distinct_people
from sheetmill.sinks.tables import read_table
from sheetmill.sources.tables import Tables
from sheetmill.specification import with_common_ctes
from tests.support import (
    add_rows,
    make_field,
    make_form,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    run_sql,
    make_template,
)

CUT_OFF = datetime(2025, 7, 1, tzinfo=UTC)


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(sample_dir) / f"{table_name}.parquet").to_pylist()


def overall_accuracy(spark, out: Path) -> float:
    return (
        read_table(spark, out / "accuracy")
        .selectExpr("sum(n_correct) / sum(n_held_out)")
        .first()[0]
    )


def test_box_classifier_trains_without_holdout_leakage(
    spark, sample_dir, data_dir, out
):
    columns = ("template_id", "node_no", "predicted", "confidence")
    predictions = collect_sorted_rows(
        learn_box_attributes(spark, sample_dir, out), *columns
    )
    assert overall_accuracy(spark, out) >= 0.85
    assert all(0 <= row[-1] <= 1 for row in predictions)
    assert (
        collect_sorted_rows(score_templates(spark, sample_dir, model_dir=out), *columns)
        == predictions
    )

    templates = read_sample_rows(sample_dir, "templates")
    holdout_ids = {
        row["template_id"] for row in templates if row["published_at"] >= CUT_OFF
    }
    labels = [
        row | {"label": "changed"} if row["template_id"] in holdout_ids else row
        for row in read_sample_rows(sample_dir, "field_labels")
    ]
    relabelled_dir = add_rows(data_dir, templates=templates, field_labels=labels)
    assert (
        collect_sorted_rows(learn_box_attributes(spark, relabelled_dir), *columns)
        == predictions
    )


def test_predictions_are_null_without_matching_labels(spark, data_dir):
    unmatched_label = {"template_id": 1, "node_no": 99, "label": "name"}
    add_rows(data_dir, forms=[], host_labels=[])
    input_dir = add_rows(
        data_dir,
        templates=[make_template(1, [make_field("a")])],
        field_labels=[unmatched_label],
    )
    actual = collect_sorted_rows(
        learn_box_attributes(spark, input_dir), "is_held_out", "predicted", "confidence"
    )
    assert set(actual) == {(False, None, None)}
    assert draft_layouts(spark, input_dir).isEmpty()


def test_edge_case_templates_are_labelled_and_drafted(spark, awkward_dir, out):
    predicted_labels = set(
        collect_sorted_rows(learn_box_attributes(spark, awkward_dir), "predicted")
    )
    assert predicted_labels <= {("name",), ("street",), ("other",)}
    field_keys = collect_sorted_rows(
        draft_layouts(spark, awkward_dir, out), "template_id", "field_name"
    )
    drafts = read_table(spark, out / "drafts").collect()
    assert drafts and all(draft.capacity == len(draft.slots) for draft in drafts)
    assert len(field_keys) == len(set(field_keys))

    undrafted = dict(collect_sorted_rows(read_table(spark, out / "undrafted")))
    template_rows = collect_sorted_rows(
        Tables(spark, awkward_dir).templates, "template_id"
    )
    unmapped_ids = {template_id for (template_id,) in template_rows if template_id > 4}
    assert sorted([*undrafted, *(draft.template_id for draft in drafts)]) == sorted(
        unmapped_ids
    )
    assert undrafted[5] == "corrupt"


def test_form_classifier_trains_without_holdout_leakage(
    spark, sample_dir, data_dir, out
):
    columns = ("roster_id", "predicted", "confidence")
    predictions = collect_sorted_rows(
        learn_roster_form(spark, sample_dir, out), *columns
    )
    assert overall_accuracy(spark, out) >= 0.85
    assert set(predictions) <= set(
        collect_sorted_rows(route_rosters(spark, sample_dir, model_dir=out), *columns)
    )

    tables = {
        name: read_sample_rows(sample_dir, name)
        for name in ("rosters", "roster_rows", "forms")
    }
    tables["rosters"] = [
        row | {"form_ids": ["sign_in"]} if row["exported_at"] >= CUT_OFF else row
        for row in tables["rosters"]
    ]
    assert (
        collect_sorted_rows(
            learn_roster_form(spark, add_rows(data_dir, **tables)), *columns
        )
        == predictions
    )


def test_single_training_example_routes_rosters_with_any_title(spark, data_dir):
    input_dir = add_rows(
        data_dir,
        forms=[make_form("card", 1, 2)],
        rosters=[
            make_roster(1, "card"),
            make_roster(2),
            make_roster(3, None, "card"),
            make_roster(4, "card"),
        ],
        roster_rows=make_roster_rows(1, {1: "a"})
        + make_roster_rows(2, {1: "b"})
        + make_roster_rows(3, {1: "c"}, calendar_name="New"),
    )
    assert collect_sorted_rows(
        learn_roster_form(spark, input_dir), "roster_id", "label", "predicted"
    ) == [
        (1, "card", "card"),
        (2, None, "card"),
        (3, None, "card"),
    ]


def test_draft_infers_name_patterns_and_overrides_exceptions(spark):
    names_by_slot = [
        ["Name 1", "Day 1", "Rue 1", "City 1", "Tel 1"],
        ["Name 2", "Day 2", "Rue 2", "City2x", "Tel 2"],
        ["Name 3", "Day 3", "Rue 3", "City 3"],
    ]
    attrs = ["name", "dd", "street", "city", "phone"]
    rows = [
        (1, 10 * slot + i, name, None, 1, i, 50 * slot + 20 * (i > 1), attrs[i], 1.0)
        for slot, field_names in enumerate(names_by_slot)
        for i, name in enumerate(field_names)
    ]
    rows.append((1, 99, "Text9", "city", 1, 0, 700, "host", 0.5))
    schema = """template_id long, node_no int, field_name string, host_key string, page_no int,
        x long, y long, predicted string, confidence double"""
    draft = build_draft_layouts(spark.createDataFrame(rows, schema)).first()
    assert draft.slots == [("", "1"), ("", "2"), ("", "3")]
    assert [stem.stem for stem in draft.stems] == [
        "Name ",
        "Day ",
        "Rue ",
        "City ",
        "Tel ",
    ]
    assert draft.overrides == [(2, "city", ["City2x"]), (3, "phone", [])]
    assert (draft.host_fields, draft.n_doubtful) == ([("Text9", "city")], 1)


def test_drafts_recover_manual_layouts_and_labelled_slots(
    spark, sample_dir, data_dir, out
):
    for name in ("templates", "field_labels", "host_labels"):
        add_rows(data_dir, **{name: read_sample_rows(sample_dir, name)})
    fields_df = draft_layouts(
        spark, add_rows(data_dir, **dict.fromkeys(FORM_TABLES, [])), out
    )
    tables = Tables(spark, sample_dir)
    draft_tables = tables.replace(
        **{name: read_table(spark, out / name) for name in FORM_TABLES}
    )

    def collect_entries(config_tables) -> set:
        entries_df = build_layout_entries(config_tables).join(
            config_tables.forms, "form_id"
        )
        return set(
            collect_sorted_rows(entries_df, "template_id", "slot", "attr", "field_name")
        )

    known_forms = [
        "sfa",
        "efa",
        "airway",
        "bronze_star",
        "bronze_cross",
        "national_lifeguard",
    ]
    manual_entries = collect_entries(
        tables.replace(forms=tables.forms.filter(col("form_id").isin(known_forms)))
    )
    labelled_entries = run_sql(
        sample_dir,
        with_common_ctes(
            """SELECT template_id, slot, label, field_name FROM field_labels
               JOIN boxes USING (template_id, node_no) WHERE label NOT IN ('host', 'other')"""
        ),
    )
    draft_entries = collect_entries(draft_tables)
    for expected in (
        manual_entries,
        {tuple(row.values()) for row in labelled_entries.to_pylist()},
    ):
        assert len(expected & draft_entries) >= 0.9 * len(expected)
    slot_fields_df = fields_df.filter("slot IS NOT NULL")
    assert draft_entries == set(
        collect_sorted_rows(slot_fields_df, "template_id", "slot", "attr", "field_name")
    )
    assert read_table(spark, out / "recovery").filter("share >= 0.7").count() == 2

    template_id = min(draft_entries)[0]
    for _ in range(2):
        adopt_draft(spark, data_dir, drafts_dir=out, template_id=template_id)
    assert collect_entries(Tables(spark, data_dir)) == {
        entry for entry in draft_entries if entry[0] == template_id
    }
    assert Tables(spark, data_dir).forms.count() == 1


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_distinct_people_is_within_tolerance(spark, request, data):
    input_dir = request.getfixturevalue(data)
    exact_counts = run_sql(
        input_dir,
        with_common_ctes(
            """SELECT host_id, form_id, count(*), count(DISTINCT birth_date || name_key)
               FROM (SELECT DISTINCT host_id, roster_id, unnest([form_id, '*']) AS form_id
                     FROM requests)
               JOIN loaded_people USING (roster_id) GROUP BY ALL ORDER BY ALL"""
        ),
    )
    estimates = sorted(collect_sorted_rows(approx_distinct_people(spark, input_dir)))
    for (*key, estimate), row in zip(estimates, exact_counts.to_pylist(), strict=True):
        *expected_key, n_people = row.values()
        assert key == expected_key
        assert abs(estimate - n_people) <= max(2, 0.05 * n_people)
