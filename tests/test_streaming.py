"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sheetmill.operators.numbering import BLOCK_LINES
from sheetmill.sinks.tables import Table, read_table
from sheetmill.sources.tables import SCHEMAS
from sheetmill.streaming import history, rosters
from sheetmill.streaming.render_log import (
    stream_overdue_requests,
    stream_render_progress,
)
from sheetmill.streaming.rosters import stream_roster_totals, stream_sheet_assembly
from sheetmill.streaming.uploads import stream_uploads_to_sheets
from tests.support import (
    add_rows,
    assert_matches_sql,
    make_card_config_tables,
    make_roster_rows,
    make_log_entry,
    make_roster,
    collect_sorted_rows,
    make_upload,
)

STREAMED_TABLES = {
    stream_roster_totals: ["roster_rows"],
    stream_sheet_assembly: ["roster_rows"],
    stream_render_progress: ["render_log"],
    stream_overdue_requests: ["rosters", "render_log"],
    stream_uploads_to_sheets: ["roster_files"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, awkward_dir, data_dir, out, monkeypatch, job
):
    rows_by_table = {
        name: pq.read_table(Path(awkward_dir) / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    streamed_rows = {name: rows_by_table.pop(name) for name in STREAMED_TABLES[job]}
    for rows in streamed_rows.values():
        random.Random(9).shuffle(rows)
    input_dir = add_rows(data_dir, **rows_by_table)

    def append_and_run(batch_index: int):
        add_rows(
            data_dir,
            **{name: rows[batch_index::3] for name, rows in streamed_rows.items()},
        )
        return job(spark, input_dir, out)

    original_upsert = Table.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped before the batch was recorded")

    append_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Table, "upsert", upsert_then_fail)
        append_and_run(1)
    assert_matches_sql(append_and_run(2).toArrow(), job, awkward_dir)


def test_late_log_entry_clears_overdue_alert(spark, data_dir, out):
    failed_entry = make_log_entry(1, 1, 1, "failed", 1)
    input_dir = add_rows(
        data_dir,
        **make_card_config_tables(),
        rosters=[make_roster(1, "card")],
        render_log=[failed_entry],
    )
    assert collect_sorted_rows(
        stream_overdue_requests(spark, input_dir, out), "roster_id", "n_failed"
    ) == [(1, 1)]
    add_rows(data_dir, render_log=[make_log_entry(2, 1, 1, "written", 24)])
    assert stream_overdue_requests(spark, input_dir, out).isEmpty()


def test_invalid_upload_is_quarantined_without_changing_output(spark, data_dir, out):
    input_dir = add_rows(
        data_dir,
        **make_card_config_tables(),
        roster_files=[make_upload(1, "a.csv", "a")],
    )
    rows_before = collect_sorted_rows(stream_uploads_to_sheets(spark, input_dir, out))
    add_rows(data_dir, roster_files=[make_upload(2, "a.csv", "", hours=1, content=b"")])
    assert (
        collect_sorted_rows(stream_uploads_to_sheets(spark, input_dir, out))
        == rows_before
    )
    assert collect_sorted_rows(
        read_table(spark, out / "quarantine"), "file_id", "reason"
    ) == [(2, "empty")]


def test_running_stream_processes_new_and_empty_files(spark, data_dir, out):
    input_dir = add_rows(data_dir, render_log=[make_log_entry(1, 1, 1, "written", 0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_render_progress, spark, input_dir, out, every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for rows in ([], [], [make_log_entry(2, 1, 2, "failed", 0)]):
                add_rows(data_dir, render_log=rows)
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(
        future.result(), "n_written", "n_failed", "n_rosters"
    ) == [(1, 1, 1)]


def test_stream_accepts_empty_source_but_raises_on_missing_source(spark, data_dir, out):
    with pytest.raises(FileNotFoundError):
        stream_render_progress(spark, data_dir, out)
    (data_dir / "render_log.parquet").mkdir(parents=True)
    assert stream_render_progress(spark, data_dir, out).isEmpty()


def test_micro_batch_reassembles_only_affected_tail_of_long_roster(
    spark, data_dir, out, monkeypatch
):
    names_by_line = {i * 1500: str(i) for i in range(301)}
    rows_by_table = {
        "rosters": [make_roster(1, "card")],
        "roster_rows": make_roster_rows(1, names_by_line),
    }
    input_dir = add_rows(data_dir, **make_card_config_tables(), **rows_by_table)
    stream_sheet_assembly(spark, input_dir, out)

    original_assemble = rosters._assemble
    row_counts = []

    def count_and_assemble(history_df, requests_df):
        row_counts.append(history_df.count())
        return original_assemble(history_df, requests_df)

    monkeypatch.setattr(rosters, "_assemble", count_and_assemble)
    for line_no in (105 * BLOCK_LINES, 10**12):
        names_by_line[line_no] = "late"
        add_rows(data_dir, roster_rows=make_roster_rows(1, {line_no: "late"}))
        sheets = sorted(
            collect_sorted_rows(
                stream_sheet_assembly(spark, input_dir, out), "sheet_no", "names"
            )
        )
        ordered_names = [names_by_line[i] for i in sorted(names_by_line)]
        assert sheets == [
            (i // 2 + 1, ordered_names[i : i + 2])
            for i in range(0, len(names_by_line), 2)
        ]
    assert max(row_counts) < 25


@pytest.mark.parametrize("max_named_keys", [10, 1000])
def test_pushdown_filter_retains_all_sparse_keys(spark, monkeypatch, max_named_keys):
    monkeypatch.setattr(history, "MAX_NAMED_KEYS", max_named_keys)
    df = spark.range(20_000).selectExpr("string(id DIV 2) AS key", "id AS line")
    filtered_df = df.filter(history.build_pushdown_filter(df.filter("line % 202 = 1")))
    assert filtered_df.filter("line % 202 = 1").count() == 100
    assert filtered_df.count() == 100 or max_named_keys < 100
