"""Detect the separate classes, or sections, within one export.

Exports number their rows per class, so a section starts at a roster's first line and wherever the
row counter does not increase. As in ``numbering``, each block of lines is processed independently,
and only the block summaries are combined across a roster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    isnotnull,
    last,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from sheetmill.execution import materialize
from sheetmill.functions.text import trimmed
from sheetmill.operators.candidates import CANDIDATE_KEY, with_non_null_key
from sheetmill.operators.carrying import with_block_offsets
from sheetmill.operators.numbering import (
    BLOCK_KEY,
    gather_blocks,
    join_offsets,
    explode_blocks,
    with_candidate_numbers,
)


def number_sections(
    roster_rows: DataFrame, *columns: Column | str, per_roster: DataFrame | None = None
) -> DataFrame:
    """Number candidates like ``number_candidates``, keeping ``columns`` and adding ``section_no``.

    ``per_roster`` is joined on ``roster_id`` to the block summaries rather than to the lines.
    """
    counter = regexp_extract(
        trimmed("service_row_number"), r"\A[0-9]{1,9}\z", 0
    ).try_cast("int")
    rows = with_non_null_key(roster_rows).select(
        *CANDIDATE_KEY, counter.alias("counter"), *columns
    )

    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("place")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    lines = (
        explode_blocks(gather_blocks(rows))
        .withColumn(
            "previous", last("counter", ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "restarts_so_far", count_if(expr("counter <= previous")).over(block_window)
        )
    )
    offsets = with_block_offsets(
        _summarize_blocks(lines), ["n_lines", "n_restarts"], per_roster=per_roster
    )
    with_section_df = join_offsets(lines, offsets).selectExpr(
        "* EXCEPT (counter, previous, restarts_so_far, n_restarts, n_restarts_before, restart_at)",
        "1 + n_restarts_before + restarts_so_far + if(place >= restart_at, 1, 0) AS section_no",
    )
    return with_candidate_numbers(with_section_df).drop("n_restarts_in_roster")


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and ``n_restarts`` for each block.

    Whether a block's first counter is a restart depends on the preceding blocks. If it is one,
    ``restart_at`` holds that counter's position in the block.
    """
    counter_position = expr("if(counter IS NULL, NULL, place)")
    blocks = lines.groupBy(*BLOCK_KEY).agg(
        count("*").alias("n_lines"),
        count_if(expr("counter <= previous")).alias("n_inner_restarts"),
        F.min(counter_position).alias("first_place"),
        min_by("counter", counter_position).alias("first_counter"),
        max_by("counter", counter_position).alias("last_counter"),
    )
    block_end = when(isnotnull("last_counter"), struct("block", "last_counter"))
    summaries = materialize(blocks).withColumn("ending", block_end)
    return with_block_offsets(summaries, maxima=["ending"]).selectExpr(
        *BLOCK_KEY,
        "n_lines",
        "if(first_counter <= ending_before.last_counter, first_place, NULL) AS restart_at",
        "n_inner_restarts + if(restart_at IS NULL, 0, 1) AS n_restarts",
    )
