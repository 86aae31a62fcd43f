"""Look up a batch's keys in a stream's history without scanning the whole table.

Earlier batches are stored in keyed tables because they are too large for per-key streaming state.
A replayed batch finds its own rows there, so readers must tolerate duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from sheetmill.sinks.tables import Table

MAX_NAMED_KEYS = 256
_N_KEY_RANGES = 32


def union_with_history(history: Table, batch: DataFrame) -> DataFrame:
    """Union the batch with the historical rows that share its keys."""
    return batch.unionByName(history.lookup(batch, batch.schema))


def build_pushdown_filter(wanted: DataFrame) -> Column:
    """Build a predicate that matches all requested rows and lets a Parquet scan skip most others.

    The first column of ``wanted`` holds distinct keys; any other columns hold lower bounds. Up to
    ``MAX_NAMED_KEYS`` keys are matched individually, however sparse they are. Larger key sets are
    covered by a few ranges.
    """
    key, *bound_cols = wanted.columns
    key_ranges = wanted.select(key, "*").take(MAX_NAMED_KEYS + 1)
    if len(key_ranges) > MAX_NAMED_KEYS:
        by_partition = wanted.repartitionByRange(_N_KEY_RANGES, key).groupBy(
            spark_partition_id()
        )
        partition_stats = by_partition.agg(
            F.min(key), F.max(key), *map(F.min, bound_cols)
        ).collect()
        key_ranges = [row[1:] for row in partition_stats]

    def build_predicate(ranges: list) -> Column:
        if len(ranges) > 1:
            return build_predicate(ranges[::2]) | build_predicate(ranges[1::2])
        low, high, *lower_bounds = ranges[0]
        condition = col(key).between(low, high)
        for name, bound in zip(bound_cols, lower_bounds):
            condition &= col(name) >= bound
        return condition

    return build_predicate(key_ranges) if key_ranges else lit(False)
