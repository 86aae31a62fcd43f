"""Tests for drop folder processing: incremental reads, manifest updates and restart recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sheetmill import storage
from sheetmill.execution import materialize
from sheetmill.plans.uploads import drop_folder
from sheetmill.plans.uploads.drop_folder import (
    REQUESTS_SCHEMA,
    print_drop_folder,
    reconcile_drop_folder,
    retry_quarantined_files,
    withdraw_removed_files,
)
from sheetmill.sinks.tables import read_table
from sheetmill.sources.folders import INVENTORY
from sheetmill.sources.watching import FolderScanDataSource
from sheetmill.streaming.uploads import stream_uploads_to_sheets
from tests.support import (
    add_rows,
    hours_after_start,
    make_field,
    make_card_config_tables,
    list_files,
    collect_sorted_rows,
    get_field_values,
    make_template,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drop #1 100%/_week").mkdir(parents=True)
    return tmp_path / "drop #1 100%"


@pytest.fixture
def run(spark, data_dir, folder, out):
    input_dir = add_rows(data_dir, **make_card_config_tables())

    def run_job(**options) -> list[tuple]:
        request = {"drop_dir": folder, "form_id": "card", "host_id": 1}
        outcomes_df = print_drop_folder(spark, input_dir, out, **request, **options)
        return collect_sorted_rows(outcomes_df, "file_path", "sheet_no", "status")

    return run_job


def drop(path, names: str) -> None:
    """Write a roster CSV with one candidate per character in ``names``."""
    path.write_text("\n".join(["AttendeeName", *names]))


def current(spark, out) -> list[tuple]:
    manifest_df = read_table(spark, out / "manifest").filter("path IS NOT NULL")
    documents = collect_sorted_rows(manifest_df, "file_path", "path")
    return [
        (name, get_field_values(out / "documents" / path)["Name 1"])
        for name, path in documents
    ]


def test_processes_only_new_and_modified_files(
    spark, run, folder, out, opened, tmp_path
):
    initial_files = {
        "a.csv": "abc",
        ".b.csv": "d",
        "_week/c.csv": "e",
        "d.csv": "f",
        "same.csv": "g",
    }
    for name, names in (
        initial_files | {"notes.txt": "x", "lost.csv": "h", "other.csv": "i"}
    ).items():
        drop(folder / name, names)
    file_requests = [("lost.csv", "lost", None), ("other.csv", None, 2)]
    spark.createDataFrame(file_requests, REQUESTS_SCHEMA).write.parquet(
        f"{tmp_path}/requests"
    )
    assert len(run(missing_markers=["?"], requests_dir=tmp_path / "requests")) == 8
    assert opened() == sorted([*initial_files, "lost.csv", "other.csv"])

    drop(folder / "a.csv", "?")
    drop(folder / "_week/c.csv", "")
    drop(folder / "same.csv", "g")
    drop(folder / "old.csv", "j")
    drop(folder / "other.csv", "k")
    (folder / ".b.csv").write_text('AttendeeName\n"cut off')
    os.utime(folder / "old.csv", (0, 0))
    (folder / "d.csv").chmod(0o600)
    outcomes = run()
    assert outcomes == [
        (".b.csv", 0, "invalid"),
        ("_week/c.csv", 0, "empty"),
        ("a.csv", 1, "printed"),
        ("old.csv", 1, "printed"),
        ("other.csv", 1, "printed"),
        ("same.csv", 1, "printed"),
    ]
    assert opened() == [name for name, *_ in outcomes]
    assert current(spark, out) == [
        (".b.csv", "d"),
        ("a.csv", ""),
        ("d.csv", "f"),
        ("old.csv", "j"),
        ("other.csv", "k"),
        ("same.csv", "g"),
    ]
    assert collect_sorted_rows(
        read_table(spark, out / "quarantine"), "file_path", "status", "reason"
    ) == [
        (".b.csv", "invalid", "open_quote"),
        ("lost.csv", "bad_template", "missing_template"),
    ]

    documents = list_files(out / "documents")
    assert (run(), opened(), list_files(out / "documents")) == ([], [], documents)
    assert collect_sorted_rows(read_table(spark, out / "totals")) == [
        (1, 7, 7, 6, 2),
        (2, 6, 4, 4, 1),
    ]


@pytest.mark.parametrize(
    ("owner", "last_step", "reopened"),
    [
        (drop_folder._DropFolderPipeline, "outcomes", ["a.csv"]),
        (drop_folder.DocumentRuns, "move_into_place", []),
        (drop_folder._DropFolderPipeline, "publish", []),
    ],
)
def test_restart_recovers_without_data_loss_or_duplicates(
    spark, run, folder, out, opened, monkeypatch, owner, last_step, reopened
):
    def run_step_then_fail(*args):
        original_step(*args)
        raise RuntimeError("stopped on purpose")

    original_step = getattr(owner, last_step)
    drop(folder / "a.csv", "a")
    run()
    drop(folder / "a.csv", "bcd")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(owner, last_step, run_step_then_fail)
        run()
    updated_documents = [("a.csv", "b"), ("a.csv", "d")]
    assert current(spark, out) == (
        updated_documents if last_step == "publish" else [("a.csv", "a")]
    )

    opened()
    drop(folder / "b.csv", "e")
    run()
    assert opened() == [*reopened, "b.csv"]
    assert current(spark, out) == [*updated_documents, ("b.csv", "e")]
    assert (
        len(list_files(out / "documents"))
        == read_table(spark, out / "runs").count()
        == 4
    )
    assert sum(row.n_sheets for row in read_table(spark, out / "totals").collect()) == 4


def test_watch_mode_processes_files_as_they_arrive(spark, run, folder, out):
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(run, every_seconds=1)
        try:
            for run_no, name in enumerate("ab", 1):
                drop(folder / "arriving", name)
                (folder / "arriving").rename(folder / f"{name}.csv")
                while not (
                    any(out.glob(f"runs/{run_no:08d}-*/_write.json"))
                    or job_future.done()
                ):
                    time.sleep(0.1)
            time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert current(spark, out) == [("a.csv", "a"), ("b.csv", "b")]


def test_field_value_stream_reads_folder_incrementally(
    spark, data_dir, folder, out, opened
):
    def run_stream() -> list[tuple]:
        values_df = stream_uploads_to_sheets(
            spark, input_dir, out, None, folder, "card", 1
        )
        return collect_sorted_rows(
            values_df.filter("field_name != 'Host'"), "file_path", "value"
        )

    input_dir = add_rows(data_dir, **make_card_config_tables())
    drop(folder / "a.csv", "ab")
    drop(folder / "_b.csv", "c")
    assert (len(run_stream()), opened()) == (3, ["_b.csv", "a.csv"])
    drop(folder / "a.csv", "d")
    assert (run_stream(), opened()) == ([("_b.csv", "c"), ("a.csv", "d")], ["a.csv"])


def test_discovers_files_from_inventory_when_present(spark, run, folder, out, opened):
    def append_to_inventory(*rows: tuple) -> None:
        schema = "file_path string, n_bytes bigint, modified_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(
            str(folder / INVENTORY), "append"
        )

    for name, names in {"a.csv": "a", "_week/b.csv": "b", "later.csv": "c"}.items():
        drop(folder / name, names)
    versions = [
        ("a.csv", 14, hours_after_start(0)),
        ("a.csv", 14, hours_after_start(0)),
        ("a.csv", 14, hours_after_start(1)),
    ]
    append_to_inventory(
        *versions,
        ("_week/b.csv", None, None),
        ("gone.csv", 5, hours_after_start(0)),
        (None, 1, hours_after_start(0)),
    )
    assert run() == [("_week/b.csv", 1, "printed"), ("a.csv", 1, "printed")]
    assert opened() == ["_week/b.csv", "a.csv", "gone.csv"]

    drop(folder / "a.csv", "d")
    append_to_inventory(("a.csv", 14, hours_after_start(2)), ("later.csv", None, None))
    assert (len(run()), opened()) == (2, ["a.csv", "later.csv"])
    assert current(spark, out) == [
        ("_week/b.csv", "b"),
        ("a.csv", "d"),
        ("later.csv", "c"),
    ]


def test_inventory_scan_is_split_across_partitions(tmp_path):
    def read_partitions() -> list[list[dict]]:
        options = {"folder": tmp_path.as_uri(), "n_tasks": 1, "task_bytes": 10_000}
        reader = FolderScanDataSource(options).streamReader(None)
        partitions = map(reader.read, reader.partitions({}, {}))
        return [
            [row for batch in partition for row in batch.to_pylist()]
            for partition in partitions
        ]

    file_paths = [f"one folder/{i:05d}.csv" for i in range(10_000)]
    inventory = {
        "file_path": file_paths,
        "n_bytes": [0] * len(file_paths),
        "modified_at": [hours_after_start(0)] * len(file_paths),
    }
    pq.write_table(pa.table(inventory), tmp_path / INVENTORY, row_group_size=500)
    partitions = read_partitions()
    assert (
        sorted(row["file_path"] for partition in partitions for row in partition)
        == file_paths
    )
    assert {row["modified_at"] for partition in partitions for row in partition} == {
        hours_after_start(0)
    }
    assert max(map(len, partitions)) <= len(file_paths) / 4

    (tmp_path / "here.csv").write_text("abc")
    pq.write_table(
        pa.table({"file_path": ["here.csv", "gone.csv"]}), tmp_path / INVENTORY
    )
    assert [(row["file_path"], row["n_bytes"]) for [row] in read_partitions()] == [
        ("here.csv", 3)
    ]


def test_uncommitted_inventory_lists_no_files(run, folder):
    (folder / INVENTORY / "_temporary").mkdir(parents=True)
    (folder / INVENTORY / "_temporary/part-0.parquet").write_text("half written")
    drop(folder / "a.csv", "a")
    assert run() == []


def test_run_cleans_up_only_its_own_scratch_data(spark, run, folder):
    def list_scratch_dirs() -> set[Path]:
        return set(Path(storage.get_shared_folder(spark)).glob("sheetmill/scratch-*"))

    materialized_df = materialize(spark.range(3))
    dirs_before = list_scratch_dirs()
    drop(folder / "a.csv", "abc")
    assert len(run()) == 2
    assert (
        dirs_before
        and list_scratch_dirs() == dirs_before
        and materialized_df.count() == 3
    )


def test_batch_and_streaming_runs_share_progress(spark, run, folder, out, opened):
    drop(folder / "a.csv", "a")
    assert (run(without_stream=True), opened()) == (
        [("a.csv", 1, "printed")],
        ["a.csv"],
    )
    drop(folder / "_week/b.csv", "b")
    assert (run(), opened()) == ([("_week/b.csv", 1, "printed")], ["_week/b.csv"])
    assert (run(without_stream=True), opened()) == ([], [])
    assert current(spark, out) == [("_week/b.csv", "b"), ("a.csv", "a")]


def test_retry_reads_only_files_whose_quarantine_reason_is_resolved(
    spark, run, data_dir, folder, out, opened, tmp_path
):
    def retry() -> list[tuple]:
        outcomes_df = retry_quarantined_files(spark, data_dir, out, drop_dir=folder)
        return collect_sorted_rows(outcomes_df, "run_no", "file_path", "status")

    file_requests = [
        *((f"{name}.csv", None, 2) for name in ("host", "cut", "gone", "newer")),
        ("lost.csv", "lost", None),
        ("torn.csv", "torn", None),
        ("fine.csv", None, None),
    ]
    for name, *_ in file_requests:
        drop(folder / name, name[0])
    (folder / "cut.csv").write_text('AttendeeName\n"cut off')
    spark.createDataFrame(file_requests, REQUESTS_SCHEMA).write.parquet(
        f"{tmp_path}/requests"
    )
    run(missing_markers=["h"], requests_dir=tmp_path / "requests")

    host_setting = {
        "host_id": 2,
        "host_key": "name",
        "host_value": "Village of Example",
    }
    add_rows(
        data_dir,
        host_settings=[host_setting],
        templates=[make_template(2, [make_field("Name 1")])],
    )
    (folder / "gone.csv").unlink()
    drop(folder / "newer.csv", "xy")
    opened()
    retryable_files = ["host.csv", "lost.csv", "newer.csv"]
    assert (retry(), opened()) == (
        [(2, name, "printed") for name in retryable_files],
        retryable_files,
    )
    assert current(spark, out) == [
        ("fine.csv", "f"),
        ("host.csv", ""),
        ("lost.csv", "l"),
        ("newer.csv", "x"),
    ]
    assert collect_sorted_rows(
        read_table(spark, out / "quarantine"), "file_path", "run_no"
    ) == [
        ("cut.csv", 1),
        ("gone.csv", 1),
        ("torn.csv", 1),
    ]
    assert (retry(), run(), opened()) == ([], [], [])
    assert collect_sorted_rows(read_table(spark, out / "totals")) == [
        (1, 7, 1, 1, 6),
        (2, 3, 4, 3, 0),
    ]


def test_reconcile_reports_status_and_document_counts_per_file(
    spark, run, folder, out, opened
):
    for name in ("again", "changed", "cut", "lost", "removed"):
        drop(folder / f"{name}.csv", "abc")
    run()
    drop(folder / "again.csv", "d")
    (folder / "cut.csv").write_text('AttendeeName\n"cut off')
    run()
    drop(folder / "changed.csv", "abd")
    drop(folder / "_week/new.csv", "e")
    (folder / "removed.csv").unlink()
    next(out.glob("documents/lost.csv/*/card_2.pdf")).unlink()
    (out / "documents/notes.txt").touch()
    opened()
    assert collect_sorted_rows(reconcile_drop_folder(spark, out, drop_dir=folder)) == [
        ("_week/new.csv", "new", 0, 0, 0),
        ("again.csv", "printed", 1, 0, 2),
        ("changed.csv", "changed", 2, 0, 0),
        ("cut.csv", "invalid", 2, 0, 0),
        ("lost.csv", "printed", 2, 1, 0),
        ("removed.csv", "removed", 2, 0, 0),
    ]
    assert opened() == []


def test_missing_folder_or_request_raises(spark, data_dir, folder, out):
    with pytest.raises(FileNotFoundError):
        print_drop_folder(
            spark, data_dir, out, drop_dir=folder / "none", form_id="card", host_id=1
        )
    with pytest.raises(ValueError, match="form or host"):
        print_drop_folder(spark, data_dir, out, drop_dir=folder)
    with pytest.raises(FileNotFoundError, match="no drop folder has been printed"):
        retry_quarantined_files(spark, data_dir, out, drop_dir=folder)
    assert not out.exists()


def test_removed_files_are_withdrawn_once_and_reprinted_if_recreated(
    spark, run, folder, out
):
    def withdraw(**options) -> list[tuple]:
        return collect_sorted_rows(
            withdraw_removed_files(spark, out, drop_dir=folder, **options)
        )

    for name, names in {"a.csv": "abc", "b.csv": "d", "bad.csv": '"'}.items():
        drop(folder / name, names)
    run(without_stream=True)
    for name in ("a.csv", "bad.csv"):
        (folder / name).unlink()
    with pytest.raises(ValueError, match="2 of 3 files"):
        withdraw()
    assert withdraw(max_share=1) == [("a.csv", 2), ("bad.csv", 0)]
    assert current(spark, out) == [("b.csv", "d")]
    assert read_table(spark, out / "quarantine").isEmpty()
    assert len(list_files(out / "documents")) == 3
    assert withdraw() == []

    drop(folder / "a.csv", "e")
    assert run(without_stream=True) == [("a.csv", 1, "printed")]
    assert current(spark, out) == [("a.csv", "e"), ("b.csv", "d")]
    totals = collect_sorted_rows(
        read_table(spark, out / "totals"), "run_no", "n_files_opened", "n_failures"
    )
    assert totals == [(1, 3, 1), (2, 0, 0), (3, 1, 0)]
