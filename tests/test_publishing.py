"""Test that a run's documents and manifest are published together, even when failures occur."""

import time
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from sheetmill.plans.filling import courses
from sheetmill.plans.filling.courses import fill_form
from sheetmill.sinks.documents import SHEET_AGGREGATES, DocumentRuns
from sheetmill.sinks.staging import StagedDocuments
from sheetmill.sinks.tables import Output, read_table
from tests.support import (
    add_rows,
    make_card_config_tables,
    list_files,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    get_field_values,
)


@pytest.fixture
def fill(spark, tmp_path, out):
    def run_fill(name: str, n_lines: int, **options) -> None:
        rosters = [
            make_roster(1, "card", "lost"),
            make_roster(n_lines + 1, "card", host_id=2),
        ]
        tables = {
            "rosters": rosters,
            "roster_rows": make_roster_rows(1, dict.fromkeys(range(n_lines), name)),
        }
        input_dir = add_rows(tmp_path / name, **make_card_config_tables(), **tables)
        fill_form(spark, input_dir, out, **{"form_id": "card"} | options)

    return run_fill


@contextmanager
def failing_halfway(monkeypatch, out):
    """Fail the second of two render tasks after the first has staged its documents."""

    def fail_second_task(batches):
        for batch in batches:
            if 1 not in batch["sheet_no"].to_pylist():
                deadline = time.monotonic() + 60
                while (
                    not any(out.glob("*/*/_staged/*/rows"))
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.05)
                raise InterruptedError("stopped halfway")
            yield batch

    def render_in_two_tasks(sheets, *args):
        partitioned_df = sheets.repartitionByRange(2, "sheet_no")
        return original_render(
            partitioned_df.mapInArrow(fail_second_task, sheets.schema), *args
        )

    original_render = courses.render_sheets
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped halfway"
    ):
        patch.setattr(courses, "render_sheets", render_in_two_tasks)
        yield


def read_published_names(spark, out) -> list[str]:
    """Return each sheet's "Name 1" value, asserting that the manifest and documents match."""
    manifest = sorted(
        collect_sorted_rows(
            read_table(spark, out / "manifest"), "sheet_no", "path", "fields"
        )
    )
    names = [dict(fields)["Name 1"] for *_, fields in manifest]
    assert names == [
        get_field_values(out / "documents" / path)["Name 1"] for _, path, _ in manifest
    ]
    return names


def test_partial_failure_leaves_published_output_unchanged(
    spark, fill, out, monkeypatch
):
    fill("Ada", 6)
    with failing_halfway(monkeypatch, out):
        fill("Bo", 40)
    assert read_published_names(spark, out) == ["Ada"] * 3
    assert len(list_files(out / "documents")) == 3
    assert collect_sorted_rows(read_table(spark, out / "skipped"), "roster") == [("7",)]
    assert not list(out.glob("manifest/00000002-*"))

    fill("Cy", 40)
    assert read_published_names(spark, out) == ["Cy"] * 20
    assert not list(out.glob("manifest/*/_staged/*/*"))


def test_target_path_conflict_fails_run_before_commit(spark, fill, out):
    fill("Ada", 6)
    (out / "documents/card/1/card_9.pdf").mkdir()
    with pytest.raises(Exception, match="IsADirectoryError"):
        fill("Bo", 40)
    assert read_published_names(spark, out) == ["Ada"] * 3


def test_next_run_recovers_unpublished_commit_even_if_it_fails(
    spark, fill, out, monkeypatch
):
    fill("Ada", 6)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(DocumentRuns, "move_into_place", None)
        fill("Bo", 8)
    assert read_published_names(spark, out) == ["Ada"] * 3
    with failing_halfway(monkeypatch, out):
        fill("Cy", 40)
    assert read_published_names(spark, out) == ["Bo"] * 4
    assert Output(spark, out).table("manifest").current().totals["n_candidates"] == 8


def test_only_accepted_task_attempts_are_committed(tmp_path):
    batch = pa.record_batch({"path": ["a", "b"], "content": [b"text", None]})
    uri = tmp_path.as_uri()
    source = StagedDocuments({"table": uri, "prefix": "run-", "target": uri})
    writer = source.writer(from_arrow_schema(batch.schema), overwrite=False)
    _, *commit_messages = (
        writer.write(iter(batches)) for batches in ([batch], [batch], [])
    )
    writer.commit(commit_messages)
    (run_dir,) = tmp_path.iterdir()
    first, second = pq.read_table(run_dir).to_pylist()
    assert ((run_dir / first["staged_as"]).read_bytes(), second["staged_as"]) == (
        b"text",
        None,
    )


@pytest.mark.parametrize(
    ("form_id", "as_table", "n_failures"), [("card", 0, 0), ("lost", 1, 3)]
)
def test_fill_stores_totals_with_manifest(
    spark, fill, out, form_id, as_table, n_failures
):
    fill("Ada", 5, form_id=form_id, as_table=as_table)
    totals = Output(spark, out).table("manifest").current().totals
    assert totals == {"n_candidates": 5, "n_sheets": 3, "n_failures": n_failures}


def test_totals_do_not_trigger_extra_spark_job(spark, out):
    sheets_df = spark.range(10).selectExpr(
        "id AS n_candidates",
        "if(id = 0, 'failed', 'written') AS status",
        "string(id) AS path",
        "X'00' AS content",
    )
    runs = DocumentRuns(
        Output(spark, out).table("manifest"), str(out), SHEET_AGGREGATES
    )

    def get_job_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return set(spark.sparkContext.statusTracker().getJobIdsForGroup())

    job_ids_before = get_job_ids()
    assert runs.commit(sheets_df).totals == {
        "n_candidates": 45,
        "n_sheets": 10,
        "n_failures": 1,
    }
    assert len(get_job_ids() - job_ids_before) == 1
