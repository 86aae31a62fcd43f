"""Test the query plan properties that let jobs scale to large and skewed data."""

import inspect
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sheetmill import execution, storage
from sheetmill.execution import is_small, join_skewed, materialize, bitmap_prefilter
from sheetmill.jobs import JOBS
from sheetmill.operators import numbering
from sheetmill.sources.tables import Tables
from sheetmill.specification import has_sql
from tests.support import (
    add_rows,
    make_roster_rows,
    collect_sorted_rows,
    settings_changed,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REPORTS = [
    name
    for name, job in JOBS.items()
    if has_sql(job) and "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, awkward_dir, plan, name
):
    forbidden = (
        "EvalPython|MapInArrow|InPandas|Cartesian|NestedLoop|Exchange SinglePartition"
    )
    assert not re.search(forbidden, plan(JOBS[name](spark, awkward_dir)))


def test_place_candidates_prunes_row_scan_to_key_columns(spark, sample_dir, plan):
    read_schemas = re.findall(
        "ReadSchema: (.*line_no.*)",
        plan(JOBS["place_candidates"](spark, sample_dir), "formatted"),
    )
    assert set(read_schemas) == {"struct<roster_id:bigint,line_no:bigint>"}


def test_course_fill_filters_unrelated_rosters_before_wide_shuffle(
    spark, sample_dir, monkeypatch
):
    original_gather = numbering.gather_blocks
    row_counts = []
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(
        numbering,
        "gather_blocks",
        lambda df: row_counts.append(df.count()) or original_gather(df),
    )
    with settings_changed(spark, NO_AUTOMATIC_BROADCAST):
        JOBS["fill_airway"](spark, sample_dir)
    tables = Tables(spark, sample_dir)
    airway_rosters_df = tables.rosters.where("array_contains(form_ids, 'airway')")
    n_matching = tables.roster_rows.join(airway_rosters_df, "roster_id").count()
    assert (
        n_matching <= row_counts[0] <= 1.2 * n_matching < tables.roster_rows.count() / 2
    )


@pytest.mark.parametrize("n_bits", [1000, execution.MAX_BITMAP_BITS])
def test_bitmap_prefilter_has_no_false_negatives(spark, monkeypatch, n_bits):
    monkeypatch.setattr(execution, "MAX_BITMAP_BITS", n_bits)
    df = spark.range(-5000, 5000).selectExpr("nullif(id, 7) AS key")
    predicate = "key % 9 = 0 OR key IS NULL"
    filtered_df = bitmap_prefilter(df, df.where(predicate), "key")
    assert filtered_df.where(predicate).count() == df.where(predicate).count()
    assert filtered_df.count() < (8000 if n_bits == 1000 else 1200)


def test_slice_shuffle_size_is_independent_of_roster_size(spark, tmp_path):
    def run_slice(n_lines: int) -> tuple[list, int]:
        rows = make_roster_rows(1, {3 * i: str(i) for i in reversed(range(n_lines))})
        input_dir = add_rows(tmp_path / str(n_lines), roster_rows=rows * 2)
        result_df = JOBS["slice_rosters"](spark, input_dir, 9, 11)
        actual = sorted(result_df.collect())
        plan_node = result_df._jdf.queryExecution().executedPlan()
        while plan_node.nodeName() != "Exchange":
            plan_node = plan_node.child()
        assert collect_sorted_rows(
            JOBS["slice_rosters"](spark, input_dir, 1500, 1501)
        ) == [(1, 4500, 1501, "1500")]
        return actual, plan_node.metrics().apply("shuffleRecordsWritten").value()

    with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual, n_shuffled = run_slice(2000)
        assert run_slice(20_000) == (actual, n_shuffled)
    assert actual == [(1, 27, 10, "9"), (1, 30, 11, "10")] and n_shuffled <= 2 * 11 + 1


def test_size_estimate_includes_all_sources(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    assert is_small(tables.forms.join(tables.form_stems, "form_id"), 100_000)
    assert not is_small(
        tables.rosters.join(tables.roster_rows, "roster_id").limit(1), 100_000
    )
    assert not is_small(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )


def test_hot_key_is_split_when_joined_to_its_aggregate(spark, plan):
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings_changed(spark, NO_AUTOMATIC_BROADCAST | skew_conf):
        joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.agg(F.max("count"), F.sum("id"))
        assert totals_df.collect() == [(100_000, sum(range(300_000)))]
        assert "skew=true" in plan(totals_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
