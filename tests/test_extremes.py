"""Tests for edge-case inputs: empty tables and very deep or very wide templates."""

import inspect
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length

from sheetmill.jobs import JOBS
from sheetmill.plans.templates.catalog import audit_field_trees, catalog_template_fields
from sheetmill.sources.tables import SCHEMAS
from tests.support import add_rows, make_field, collect_sorted_rows, make_template


def has_no_required_options(job) -> bool:
    extra_params = list(inspect.signature(job).parameters.values())[2:]
    return all(
        param.default is not param.empty or param.name == "rules"
        for param in extra_params
    )


def test_empty_tables_produce_empty_results(spark, data_dir):
    input_dir = add_rows(data_dir, **dict.fromkeys(SCHEMAS, []))
    job_names = [
        "fill_leadership",
        *(name for name, job in JOBS.items() if has_no_required_options(job)),
    ]
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda name: JOBS[name](spark, input_dir).collect(), job_names
        )
        assert dict(zip(job_names, results)) == dict.fromkeys(job_names, [])


def test_deep_and_wide_field_trees_are_fully_traversed(spark, data_dir):
    depth, width = 3_000, 50_000
    deep_tree = [make_field("a", parent=i + 1) for i in range(depth - 1)] + [
        make_field("a")
    ]
    wide_tree = [
        make_field("root"),
        *(make_field(str(i), parent=0) for i in range(width)),
    ]
    input_dir = add_rows(
        data_dir, templates=[make_template(1, deep_tree), make_template(2, wide_tree)]
    )

    roots_df = audit_field_trees(spark, input_dir).filter("depth = 0")
    assert collect_sorted_rows(roots_df, "template_id", "n_boxes") == [
        (1, depth),
        (2, width + 1),
    ]
    fields_by_template = catalog_template_fields(spark, input_dir).groupBy(
        "template_id"
    )
    stats_df = fields_by_template.agg(
        count_distinct("field_name"), F.max(length("field_name"))
    )
    assert collect_sorted_rows(stats_df) == [
        (1, depth, 2 * depth - 1),
        (2, width + 1, len("root.49999")),
    ]


def test_audit_handles_long_chain_without_materializing_ancestor_paths(spark, data_dir):
    depth = 100_000
    chain = [make_field("a"), *(make_field("a", parent=i) for i in range(depth - 1))]
    nodes_df = audit_field_trees(
        spark, add_rows(data_dir, templates=[make_template(1, chain)])
    )
    actual = sorted(
        collect_sorted_rows(nodes_df, "node_no", "root_no", "depth", "n_boxes")
    )
    assert actual == [(i, 0, i, depth - i) for i in range(depth)]
