"""Tests for listing large folders and reading them incrementally."""

import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from sheetmill.plans.uploads.loading import ingest_roster_files
from sheetmill.plans.uploads.printing import rerun_reuploaded_rosters
from sheetmill.rendering.files import Folder
from sheetmill.sources import folders
from sheetmill.sources.folders import INVENTORY, batch_entries, list_files, read_files
from tests.support import add_rows, make_card_config_tables, collect_sorted_rows


def test_flat_folder_listing_uses_bounded_memory(spark, tmp_path, monkeypatch):
    names = [f"{i:0100d}" for i in range(10_000)]
    for name in names:
        (tmp_path / name).touch()
    assert collect_sorted_rows(list_files(spark, tmp_path), "file_path", "n_bytes") == [
        (n, 0) for n in names
    ]

    monkeypatch.setattr(folders, "BATCH_NAMES", 100)
    batches = batch_entries(Folder(tmp_path.as_uri()).entries(""))
    n_listed = len(next(batches))
    tracemalloc.start()
    n_listed += sum(map(len, batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_listed == len(names) and peak_bytes < sum(map(len, names)) / 4


def test_inventory_matches_listing_without_scanning_folder(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_sub").mkdir()
    names = ["a.json", ".b.json", "_sub/c 100%.json"]
    for name in names:
        (tmp_path / name).write_text(name)
    expected = collect_sorted_rows(list_files(spark, tmp_path))
    monkeypatch.setattr(folders, "_list_folders", None)

    pq.write_table(
        pa.table({"file_path": [*names, names[0], "gone", None]}), tmp_path / INVENTORY
    )
    assert collect_sorted_rows(list_files(spark, tmp_path)) == expected

    file_metadata = {
        "file_path": ["far away"],
        "n_bytes": [7],
        "modified_at": [datetime.now(UTC)],
    }
    pq.write_table(pa.table(file_metadata), tmp_path / INVENTORY)
    assert collect_sorted_rows(list_files(spark, tmp_path), "file_path", "n_bytes") == [
        ("far away", 7)
    ]
    assert read_files(list_files(spark, tmp_path)).isEmpty()


def test_incremental_load_reads_only_new_and_modified_files(
    spark, data_dir, out, opened
):
    def load() -> list[str]:
        loaded_df = ingest_roster_files(spark, data_dir, out, csv_dir=data_dir)
        return [name for (name,) in collect_sorted_rows(loaded_df, "name_raw")]

    data_dir.mkdir()
    for name, text in {
        "a.csv": "Ada",
        "_b.csv": "Bo",
        "bad.csv": '"',
        "none.csv": "",
    }.items():
        (data_dir / name).write_text(f"AttendeeName\n{text}")
    assert (load(), len(opened())) == (["Ada", "Bo"], 4)
    (data_dir / "_b.csv").write_text("AttendeeName\nCy")
    (data_dir / ".d.csv").write_text("AttendeeName\nDi")
    assert (load(), opened()) == (["Ada", "Bo", "Cy", "Di"], [".d.csv", "_b.csv"])
    assert (load(), opened()) == (["Ada", "Bo", "Cy", "Di"], [])


def test_rerun_skips_already_printed_files(spark, data_dir, out, opened):
    input_dir = add_rows(data_dir, **make_card_config_tables())
    (data_dir / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (data_dir / "in" / name).write_text("AttendeeName\nAda")
        manifest_df = rerun_reuploaded_rosters(
            spark, input_dir, out, data_dir / "in", "card", 1
        )
        assert opened() == [name]
    assert collect_sorted_rows(manifest_df, "file_path", "n_runs") == [
        ("a.csv", 1),
        ("b.csv", 1),
    ]
