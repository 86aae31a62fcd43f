"""Number the lines of each roster without moving a whole roster into one partition.

A window partitioned by roster would send a consolidated export to a single executor. Instead, each
roster is split into blocks of adjacent line numbers. Blocks are sorted independently, and only
their sizes are combined to compute offsets. Duplicate rows are collapsed before the shuffle, so a
block holds at most ``BLOCK_LINES`` lines no matter how often they were loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    struct,
)

from sheetmill.operators.carrying import with_block_offsets

BLOCK_BITS = 12
BLOCK_LINES = 1 << BLOCK_BITS
BLOCK_KEY = ["roster_id", "block"]


def line_block_id() -> Column:
    return shiftright("line_no", BLOCK_BITS).alias("block")


def count_lines() -> Column:
    """Return an aggregate expression that counts the distinct lines in a block."""
    return size(collect_set("line_no"))


def gather_blocks(rows: DataFrame) -> DataFrame:
    """Return one row per block, with its deduplicated rows in ``lines``, sorted by line number."""
    payload_cols = [
        column for column in rows.columns if column not in ("roster_id", "line_no")
    ]
    # Build the struct first so it is copied whole; inside the aggregate it is copied field by field.
    packed_df = rows.select(
        "roster_id", line_block_id(), struct("line_no", *payload_cols).alias("line")
    )
    return packed_df.groupBy(*BLOCK_KEY).agg(
        sort_array(collect_set("line")).alias("lines")
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, with its 0-based position in the block as ``place``."""
    # Blocks are never empty; the outer variant avoids a second sort for Spark's emptiness check.
    exploded_df = blocks.select("*", posexplode_outer("lines").alias("place", "line"))
    return exploded_df.select("*", "line.*").drop("lines", "line")


def number_candidates(
    rows: DataFrame, per_roster: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Return one row per distinct line, with a 1-based ``candidate_no`` and its ``roster_total``.

    Select only the columns you need first, as all of them are shuffled. ``per_roster`` is joined
    on ``roster_id`` to the block sizes rather than to the lines, so the lines are shuffled only
    once and a very large roster does not skew the join.
    """
    offsets = with_block_offsets(
        _compute_block_sizes(rows), ["n_lines"], per_roster=per_roster, how=how
    )
    return with_candidate_numbers(
        explode_blocks(join_offsets(gather_blocks(rows), offsets))
    )


def stored_block_id() -> Column:
    """Return the block id from ``candidate_no``. Unlike ``line_block_id``, this leaves no gaps."""
    return shiftright(col("candidate_no") - 1, BLOCK_BITS)


def join_stored(
    lines: DataFrame, per_roster: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join lines bucketed by block to ``per_roster``, shuffling only the latter, once per block."""
    blocks = lines.filter(col("candidate_no") % BLOCK_LINES == 1).select(BLOCK_KEY)
    return join_offsets(lines, blocks.join(per_roster, "roster_id"), how)


def join_offsets(df: DataFrame, offsets: DataFrame, how: str = "inner") -> DataFrame:
    """Join each block to its offsets, using a shuffle hash join to avoid re-sorting the lines."""
    return df.join(offsets.hint("shuffle_hash"), BLOCK_KEY, how)


def with_candidate_numbers(lines: DataFrame) -> DataFrame:
    """Derive ``candidate_no`` and ``roster_total`` from each line's position and block offsets."""
    return lines.selectExpr(
        "* EXCEPT (block, place, n_lines, n_lines_before, n_lines_in_roster)",
        "n_lines_before + place + 1 AS candidate_no",
        "n_lines_in_roster AS roster_total",
    )


def compute_roster_totals(roster_rows: DataFrame) -> DataFrame:
    """Return each roster's candidate count (``roster_total``) and ``last_loaded_at``."""
    blocks = _compute_block_sizes(roster_rows, F.max("loaded_at").alias("loaded_at"))
    return blocks.groupBy("roster_id").agg(
        F.sum("n_lines").alias("roster_total"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _compute_block_sizes(rows: DataFrame, *aggregates: Column) -> DataFrame:
    by_block = rows.groupBy("roster_id", line_block_id())
    return by_block.agg(count_lines().alias("n_lines"), *aggregates)
