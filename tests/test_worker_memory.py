"""Tests that Python worker memory stays bounded regardless of table size or session config."""

import pytest

from sheetmill import execution
from sheetmill.jobs import JOBS
from sheetmill.operators import documents
from sheetmill.plans.uploads.drop_folder import with_rendered_fields
from sheetmill.rendering.batches import render_batches
from sheetmill.sinks.tables import read_table
from tests.support import (
    add_rows,
    make_field,
    make_card_config_tables,
    make_form,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    get_field_values,
    stems,
    make_template,
    make_upload,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
LARGE_TEMPLATE = make_template(
    1, [make_field("Name 1"), make_field("Terms", value="x" * 400_000)]
)
FORM_IDS_BY_JOB = {
    "fill_bronze_medallion": "bronze_medallion",
    "fill_emergency_first_aid": "efa",
    "fill_bronze_cross_draft": "bronze_cross_draft",
    "fill_bronze_cross": "bronze_cross",
    "fill_lifeguard": "national_lifeguard",
    "fill_bronze_star": "bronze_star",
    "fill_airway": "airway",
    "fill_leadership": "leadership",
}


@pytest.fixture
def large_batches(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "256m")
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


@pytest.mark.parametrize(("own", "in_force"), [("256m", str(4 << 20)), ("1m", "1m")])
def test_small_arrow_batches_caps_batch_size_and_restores_config(spark, own, in_force):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, own)
    with execution.small_arrow_batches(session):
        with execution.small_arrow_batches(session):
            assert session.conf.get(MAX_BATCH_BYTES_KEY) == in_force
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == in_force
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == own


@pytest.mark.parametrize(("name", "form_id"), FORM_IDS_BY_JOB.items())
def test_course_job_renders_large_documents_in_bounded_batches(
    spark, data_dir, out, tmp_path, monkeypatch, large_batches, name, form_id
):
    log_path = str(tmp_path / "sizes.log")

    def render_and_log_sizes(batches, **kwargs):
        for batch in render_batches(batches, **kwargs):
            with open(log_path, "a") as log_file:
                log_file.write(f"{batch['content'].nbytes}\n")
            yield batch

    monkeypatch.setattr(documents, "render_batches", render_and_log_sizes)
    # Tables treated as large are not repartitioned, so a single task renders all the sheets.
    monkeypatch.setattr(execution, "MIN_SPLIT_BYTES", 0)
    config_tables = make_card_config_tables() | {
        "forms": [make_form(form_id, 1, 1)],
        "form_stems": stems(form_id, name="Name "),
        "templates": [LARGE_TEMPLATE],
    }
    names = {i: f"Swimmer {i}" for i in range(1, 21)}
    input_dir = add_rows(
        data_dir,
        **config_tables,
        rosters=[make_roster(1, form_id)],
        roster_rows=make_roster_rows(1, names),
    )
    assert (
        dict(
            collect_sorted_rows(JOBS[name](spark, input_dir, out), "sheet_no", "value")
        )
        == names
    )
    sheet_paths = collect_sorted_rows(
        read_table(spark, out / "manifest"), "sheet_no", "path"
    )
    assert {
        sheet_no: get_field_values(out / "documents" / path)["Name 1"]
        for sheet_no, path in sheet_paths
    } == names
    assert max(map(int, (tmp_path / "sizes.log").read_text().split())) < 2 << 20


def get_python_plan_node(df, capsys) -> str:
    df.explain()
    (plan_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    )
    return plan_node


@pytest.mark.parametrize("limit", [execution.BROADCAST_LIMIT_BYTES, -1])
def test_fetched_documents_preserve_field_names(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", limit)
    field_name_lists = [
        ["a", "b"],
        ["a", "b"],
        ["b", "a"],
        ["a,b"],
        [None],
        [""],
        [],
        None,
    ]
    rows = [(str(i), field_names) for i, field_names in enumerate(field_name_lists)] * 2
    for path, _ in rows:
        (tmp_path / path).write_text(path)
    manifest_df = spark.createDataFrame(rows, "path string, field_names array<string>")
    fetched_df = documents.fetch_filled_documents(manifest_df, str(tmp_path))
    assert collect_sorted_rows(
        fetched_df.selectExpr("string(content)", "field_names")
    ) == sorted(rows, key=repr)


def test_reading_retried_files_does_not_send_field_names_to_python(
    spark, data_dir, out, capsys
):
    input_dir = add_rows(data_dir, **make_card_config_tables())
    drop_dir = data_dir / "dropped"
    drop_dir.mkdir()
    (drop_dir / "a.csv").write_text("AttendeeName\nAda")
    job_options = {"form_id": "card", "host_id": 2, "without_stream": True}
    JOBS["print_drop_folder"](spark, input_dir, out, drop_dir=drop_dir, **job_options)
    add_rows(
        data_dir,
        host_settings=[{"host_id": 2, "host_key": "name", "host_value": "Pool"}],
    )
    outcomes_df = JOBS["retry_quarantined_files"](
        spark, input_dir, out, drop_dir=drop_dir
    )
    rendered_fields_df = with_rendered_fields(outcomes_df, str(out))
    assert collect_sorted_rows(rendered_fields_df, "fields") == [
        ([("Host", "Pool"), ("Name 1", "Ada")],)
    ]
    assert "field_names" not in get_python_plan_node(rendered_fields_df, capsys)


def test_reading_rendered_uploads_does_not_send_field_names_to_python(
    spark, data_dir, capsys
):
    input_dir = add_rows(
        data_dir,
        **make_card_config_tables(),
        roster_files=[make_upload(1, "a.csv", "abc")],
    )
    field_values_df = JOBS["csv_rosters_to_documents"](spark, input_dir)
    name_fields = collect_sorted_rows(
        field_values_df.filter("field_name != 'Host'"),
        "sheet_no",
        "field_name",
        "value",
    )
    assert name_fields == [(1, "Name 1", "a"), (1, "Name 2", "b"), (2, "Name 1", "c")]
    assert "field_names" not in get_python_plan_node(field_values_df, capsys)
