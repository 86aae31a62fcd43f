"""Tests for storing numbered roster lines in a bucketed table and placing candidates from it."""

import pytest

from sheetmill.operators.numbering import BLOCK_LINES
from sheetmill.plans.sheets.pagination import (
    place_candidates,
    place_stored_candidates,
    store_numbered_rosters,
)
from sheetmill.sinks.tables import read_table
from sheetmill.sources import numbered
from sheetmill.sources.tables import Tables
from tests.support import (
    add_rows,
    make_card_config_tables,
    list_files,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    settings_changed,
)


def get_operators_above_scan(df) -> list[str]:
    """Return the names of the physical plan operators above the roster line scan, root first."""
    node = df._jdf.queryExecution().executedPlan()
    operator_names = []
    while not node.children().isEmpty():
        operator_names.append(node.nodeName())
        node = node.children().head()
    assert "line_no" in node.schema().simpleString()
    return operator_names


def test_placing_stored_lines_avoids_shuffle_and_sort(spark, data_dir, out):
    rows = make_roster_rows(
        1, dict.fromkeys(range(-7, 15 * BLOCK_LINES, 3), "a")
    ) + make_roster_rows(2, {5: "b"})
    rosters = [
        make_roster(1, "card", "lost"),
        make_roster(2, "card"),
        make_roster(3, "card"),
    ]
    input_dir = add_rows(
        data_dir,
        **make_card_config_tables(),
        rosters=rosters,
        roster_rows=rows + rows[::9],
    )
    output_dir = out / "it's"
    store_numbered_rosters(spark, input_dir, output_dir)
    long_roster_df = read_table(spark, output_dir / "numbered").filter("roster_id = 1")
    assert long_roster_df.selectExpr("input_file_name()").distinct().count() > 1
    # Simulate a new session's empty catalog. Dropping an external table keeps its files.
    for table in spark.catalog.listTables(pattern="sheetmill_numbered_*"):
        spark.sql(f"DROP TABLE {table.name}")

    no_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_changed(
        spark, no_broadcast_conf | {"spark.sql.shuffle.partitions": "11"}
    ):
        stored_df = place_candidates(spark, input_dir, output_dir)
        recomputed_df = place_candidates(spark, input_dir)
        assert not {"Exchange", "Sort"} & set(get_operators_above_scan(stored_df))
        assert "Exchange" in get_operators_above_scan(recomputed_df)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(recomputed_df)


def test_stale_lines_are_rejected_and_current_lines_are_not_rewritten(
    spark, data_dir, out
):
    input_dir = add_rows(
        data_dir,
        **make_card_config_tables(),
        rosters=[],
        roster_rows=make_roster_rows(1, {5: "a"}),
    )
    store_numbered_rosters(spark, input_dir, out)
    files_before = list_files(out)
    add_rows(data_dir, rosters=[make_roster(1, "card")])
    assert collect_sorted_rows(
        place_stored_candidates(spark, input_dir, out), "line_no", "slot"
    ) == [(5, 1)]
    assert list_files(out) == files_before

    add_rows(data_dir, roster_rows=make_roster_rows(1, {2: "late"}))
    with pytest.raises(ValueError, match="has changed"):
        place_candidates(spark, input_dir, out)
    assert collect_sorted_rows(
        place_stored_candidates(spark, input_dir, out), "line_no", "slot"
    ) == [(2, 1), (5, 2)]


@pytest.fixture
def store(spark, data_dir, out, monkeypatch):
    """Return a helper that stores numbered lines and returns the IDs of the rosters it numbered."""
    original_number_candidates = numbered.number_candidates
    captured_dfs = []

    def number_candidates_spy(rows):
        captured_dfs.append(rows)
        return original_number_candidates(rows)

    def store_and_compare() -> list[int]:
        store_numbered_rosters(spark, data_dir, out)
        stored_df = place_candidates(spark, data_dir, out)
        recomputed_df = place_candidates(spark, data_dir)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(recomputed_df)
        return [
            roster_id
            for (roster_id,) in collect_sorted_rows(
                captured_dfs.pop().select("roster_id").distinct()
            )
        ]

    monkeypatch.setattr(numbered, "number_candidates", number_candidates_spy)
    add_rows(
        data_dir,
        **make_card_config_tables(),
        rosters=[make_roster(roster_id, "card") for roster_id in range(1, 5)],
    )
    return store_and_compare


def test_added_files_renumber_only_affected_rosters(spark, store, data_dir, out):
    long_roster = make_roster_rows(1, dict.fromkeys(range(0, 4 * BLOCK_LINES, 2), "a"))
    add_rows(
        data_dir,
        roster_rows=long_roster
        + make_roster_rows(2, {5: "b"})
        + make_roster_rows(3, {1: "c", 2: "d"}),
    )
    assert store() == [1, 2, 3]
    # Prepending a line shifts one candidate from each block into the next, creating a third block.
    add_rows(
        data_dir,
        roster_rows=make_roster_rows(1, {-1: "late", 0: "a"})
        + make_roster_rows(4, {9: "new"}),
    )
    assert store() == [1, 4]
    add_rows(data_dir, roster_rows=make_roster_rows(2, {5: "b", 4: "late"}))
    assert store() == [2]
    add_rows(data_dir, roster_rows=[])
    assert store() == []
    n_files = len(read_table(spark, out / "numbered").inputFiles())
    assert n_files <= 2 * spark.sparkContext.defaultParallelism


def test_unaffected_lines_are_not_shuffled(spark, data_dir, out):
    input_dir = add_rows(
        data_dir,
        roster_rows=make_roster_rows(1, {1: "a"}) + make_roster_rows(2, {1: "b"}),
    )
    store_numbered_rosters(spark, input_dir, out)
    tables = Tables(spark, input_dir)
    no_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_changed(
        spark, no_broadcast_conf | {"spark.sql.shuffle.partitions": "11"}
    ):
        stored_df = numbered.with_numbered_lines(tables, out).roster_rows
        _, unaffected_df = numbered._split_affected_rosters(
            stored_df, tables.roster_rows.filter("roster_id = 1")
        )
        assert not {"Exchange", "Sort"} & set(get_operators_above_scan(unaffected_df))
        assert collect_sorted_rows(unaffected_df, "roster_id") == [(2,)]


def test_deleted_file_or_too_many_added_files_triggers_full_refresh(
    store, data_dir, monkeypatch
):
    add_rows(data_dir, roster_rows=make_roster_rows(1, {1: "withdrawn"}))
    [first_file] = data_dir.glob("roster_rows.parquet/*")
    add_rows(
        data_dir,
        roster_rows=make_roster_rows(1, {2: "a"}) + make_roster_rows(2, {1: "b"}),
    )
    assert store() == [1, 2]
    first_file.unlink()
    assert store() == [1, 2]
    monkeypatch.setattr(numbered, "MAX_ADDED_FILES", 0)
    add_rows(data_dir, roster_rows=make_roster_rows(3, {1: "c"}))
    assert store() == [1, 2, 3]
