"""Cumulative aggregates over each roster's blocks, such as the number of lines before a block.

The input has one small row per block. However, a huge roster with sparse line numbers has nearly as
many blocks as lines, so a single window over its blocks would not scale. Instead, blocks are
pre-aggregated into bands, and roster-wide windows run only over the bands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, zeroifnull

# Half of a block number's 52 bits, so no window exceeds 2^26 rows regardless of line numbers.
_BAND_BITS = 26
_BAND_KEY = ["roster_id", "band"]


def with_block_offsets(
    blocks: DataFrame,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    per_roster: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add ``<name>_before`` for each named column: its sum or maximum over the preceding blocks.

    Each column in ``sums`` also gets a ``<name>_in_roster`` total. ``per_roster`` is joined on
    ``roster_id``. ``blocks`` is read twice, so it should come directly from a shuffle or a
    materialized table.
    """

    def build_running_aggs(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        preceding = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        running_sums = {
            f"{name}_before": zeroifnull(F.sum(name).over(preceding)) for name in sums
        }
        return running_sums | {
            f"{name}_before": F.max(name).over(preceding) for name in maxima
        }

    banded = blocks.withColumn("band", shiftright("block", _BAND_BITS))
    bands = banded.groupBy(*_BAND_KEY).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    roster_window = Window.partitionBy("roster_id")
    totals = {f"{name}_in_roster": F.sum(name).over(roster_window) for name in sums}
    band_offsets = bands.withColumns(
        build_running_aggs(["roster_id"], "band") | totals
    ).drop(*sums, *maxima)
    if per_roster is not None:
        band_offsets = band_offsets.join(per_roster.hint("merge"), "roster_id", how)

    in_band_aggs = build_running_aggs(_BAND_KEY, "block")
    in_band_offsets = banded.withColumns(
        {f"{name}_inside": value for name, value in in_band_aggs.items()}
    )
    offset_exprs = [f"{name}_before + {name}_before_inside" for name in sums]
    offset_exprs += [
        f"greatest({name}_before, {name}_before_inside)" for name in maxima
    ]
    return (
        in_band_offsets.join(band_offsets.hint("merge"), _BAND_KEY)
        .withColumns(dict(zip(in_band_aggs, map(expr, offset_exprs))))
        .drop("band", *(f"{name}_inside" for name in in_band_aggs))
    )
