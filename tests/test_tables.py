"""Tests for result tables: replace, upsert, append and failure recovery."""

import pytest
from pyspark.errors import PySparkException

from sheetmill.execution import source_bytes
from sheetmill.sinks import tables
from sheetmill.sinks.tables import Table, read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def table(spark, out):
    return Table(spark, str(out), key=["key"])


def test_replace_overwrites_rows_and_preserves_unrelated_files(table, frame, out):
    table.replace(frame(("a", 1), ("b", 2)))
    (out / "notes.txt").write_text("mine")
    table.replace(frame(("a", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 3)]
    assert (out / "notes.txt").read_text() == "mine"


def test_upsert_replaces_all_rows_for_matching_keys(table, frame):
    table.upsert(frame(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.upsert(frame(("a", 3), ("d", 1)), clear=frame(("a", 0), ("b", 0)))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("c", 1), ("d", 1)]
    table.append(frame(("a", 4), ("b", 5)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 3),
        ("a", 4),
        ("b", 5),
        ("c", 1),
        ("d", 1),
    ]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            frame(("b", 1)).selectExpr("key", "int(raise_error('stopped')) AS value")
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(frame(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_repeated_upserts_keep_one_directory_per_bucket(table, frame):
    for value in range(5):
        table.upsert(frame(("a", value), (f"k{value}", value)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 4),
        *((f"k{value}", value) for value in range(5)),
    ]
    buckets = [path.split("/")[-2] for path in table.read().inputFiles()]
    assert len(buckets) == len(set(buckets))


def test_direct_parquet_read_returns_current_rows_after_deletes_and_appends(
    spark, table, frame
):
    table.replace(frame(("a", 1), ("b", 1), ("c", 1)))
    table.upsert(frame(), clear=frame(("a", 0)))
    table.append(frame(("b", 2)))
    table.upsert(frame(("c", 2)))
    table.append(frame(("c", 3)))
    parquet_df = spark.read.parquet(
        *(f"{table.path}/{folder}" for folder in table.current().folders)
    )
    assert (
        collect_sorted_rows(parquet_df)
        == collect_sorted_rows(table.read())
        == [("b", 1), ("b", 2), ("c", 2), ("c", 3)]
    )
    table.upsert(frame(), clear=parquet_df)
    assert (table.read().columns, table.read().collect()) == (["key", "value"], [])


def test_lookup_and_upsert_prune_buckets_after_rebucketing(
    spark, table, out, monkeypatch
):
    table.replace(spark.range(1000).selectExpr("id AS key", "0 AS value"))
    initial_version = table.current()
    with monkeypatch.context() as patch:
        patch.setattr(
            tables,
            "BUCKET_BYTES",
            initial_version.n_bytes // initial_version.n_buckets - 1,
        )
        table.upsert(table.read().limit(0))
    batch_df = spark.range(7, 9).selectExpr("int(id) AS key", "1 AS value")
    matched_df = table.lookup(batch_df, batch_df.schema)
    matched_buckets = {path.split("/")[-2] for path in matched_df.inputFiles()}
    assert (
        len(matched_df.inputFiles())
        <= 2
        < 3 * initial_version.n_buckets
        < len(table.read().inputFiles())
    )

    # Temporarily corrupt the other buckets so that any attempt to read them fails.
    pruned_files = [
        path
        for path in out.glob("*/*/*.parquet")
        if path.parent.name not in matched_buckets
    ]
    original_contents = {path: path.read_bytes() for path in pruned_files}
    for path in pruned_files:
        path.write_text("spoilt")
    assert collect_sorted_rows(matched_df) == [(7, 0), (8, 0)]
    table.upsert(batch_df)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert {
        path.name for path in out.glob(f"{table.current().name}/key_bucket=*")
    } == matched_buckets
    assert table.current().n_bytes == source_bytes(table.read())
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 998),
        (1, 2),
    ]


def test_read_recovers_from_truncated_version_pointer(table, frame, out):
    table.replace(frame(("a", 1)))
    table.upsert(frame(("a", 2)))
    (out / "_CURRENT").write_text("0000")
    assert collect_sorted_rows(table.read()) == [("a", 2)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partitioned_tables_preserve_schema(spark, out, frame, file_format):
    table = Table(spark, str(out), partition_by=["key"], format=file_format)
    table.replace(frame())
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    table.replace(frame(("007", 1), ("a/b", None)))
    assert collect_sorted_rows(table.read()) == [("007", 1), ("a/b", None)]


def test_reading_missing_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(out))
