"""Compute ordered running totals without moving a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, zeroifnull

from sheetmill.execution import materialize


def with_prefix_sums(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` for each of ``sum_cols``: its sum over the group's preceding rows.

    Rows are range-partitioned by ``group_by`` and ``order_by``. Each range is summed independently
    and only the range totals are combined, at most one per shuffle partition for each group. Null
    is treated as a regular group key and sorts first.
    """
    # Range boundaries are sampled, so materialize to give both consumers below the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "stretch", struct(*group_by, spark_partition_id().alias("range_no"))
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    range_window = (
        Window.partitionBy("stretch").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    group_window = Window.partitionBy(col("stretch").withField("range_no", lit(0)))
    offset_window = group_window.orderBy("stretch.range_no").rowsBetween(
        *preceding_frame
    )

    range_totals = partitioned_df.groupBy("stretch").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = range_totals.select(
        "stretch",
        *(
            zeroifnull(F.sum(name).over(offset_window)).alias(f"{name}_before")
            for name in sum_cols
        ),
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + zeroifnull(F.sum(name).over(range_window))
        for name in sum_cols
    }
    return (
        partitioned_df.join(offsets, "stretch").withColumns(prefix_sums).drop("stretch")
    )
