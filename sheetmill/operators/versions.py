"""Operators for pairing each version of a record with its predecessor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    lag,
    max_by,
    spark_partition_id,
    struct,
)

from sheetmill.execution import materialize


def pair_consecutive_versions(
    versions: DataFrame, series_col: str, time_col: str, version_col: str
) -> DataFrame:
    """Return ``version_col`` and ``previous_id`` for every version except the first in its series.

    Versions are ordered by ``time_col``, then ID, and range-partitioned so that a long series is
    spread across tasks. Only the last version of each range is needed across partitions. Range
    partitioning scans ``versions`` twice, so pass a materialized table.
    """
    partitioned = versions.select(series_col, time_col, version_col).repartitionByRange(
        series_col, time_col, version_col
    )
    # Range boundaries are sampled, so materialize to give both consumers below the same partitions.
    partitioned = materialize(partitioned.withColumn("range_no", spark_partition_id()))

    last_id = max_by(version_col, struct(time_col, version_col))
    previous_range_ids = partitioned.groupBy(series_col, "range_no").agg(
        lag(last_id)
        .over(Window.partitionBy(series_col).orderBy("range_no"))
        .alias("before_range")
    )
    range_window = Window.partitionBy(series_col, "range_no").orderBy(
        time_col, version_col
    )
    previous_id = coalesce(lag(version_col).over(range_window), "before_range")
    return (
        partitioned.join(previous_range_ids, [series_col, "range_no"])
        .select(version_col, previous_id.alias("previous_id"))
        .filter("previous_id IS NOT NULL")
    )


def assign_comparison_roles(pairs: DataFrame, version_col: str) -> DataFrame:
    """Collect the one or two comparisons involving each version into a ``roles`` array.

    Each role holds the pair (``later_id``, ``previous_id``) and an ``is_later`` flag for this
    version. Joining on the result reads each version once, even if it is compared twice.
    """
    roles = pairs.selectExpr(
        f"{version_col} AS later_id",
        "previous_id",
        "explode(array(true, false)) AS is_later",
    )
    by_version = roles.groupBy(
        expr("if(is_later, later_id, previous_id)").alias(version_col)
    )
    return by_version.agg(collect_list(struct(*roles.columns)).alias("roles"))
