"""Tests that jobs with a SQL specification match it on the sample documents."""

import duckdb
import pytest

from sheetmill.llm.jobs import (
    group_exact_copies,
    group_near_copies,
    search_benchmark_items,
)
from sheetmill.specification import load_job_sql
from tests.llm.support import sort_rows
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "job", [group_exact_copies, group_near_copies, search_benchmark_items]
)
def test_job_matches_sql_specification(spark, sample_dir, job):
    db = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        db.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(table_name)
    assert collect_sorted_rows(job(spark, sample_dir)) == sort_rows(
        db.sql(load_job_sql(job)).fetchall()
    )
