"""Streaming jobs over incoming roster lines. ``rosters`` and ``forms`` are treated as static."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    shiftright,
    sort_array,
    struct,
)

from sheetmill.execution import cached, join_skewed, run_concurrently
from sheetmill.functions.names import display_name
from sheetmill.functions.text import normalize_cell
from sheetmill.operators.candidates import CANDIDATE_KEY
from sheetmill.operators.carrying import with_block_offsets
from sheetmill.operators.numbering import (
    BLOCK_BITS,
    BLOCK_KEY,
    line_block_id,
    count_lines,
    number_candidates,
)
from sheetmill.operators.placement import SHEET_KEY, assign_slots, sheet_for_candidate
from sheetmill.operators.requests import get_all_requests
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables
from sheetmill.streaming.history import build_pushdown_filter, union_with_history
from sheetmill.streaming.runner import run_stream

TOTALS_SCHEMA = """form_id string, roster_id bigint, n_candidates bigint, n_sheets bigint,
    last_loaded_at timestamp"""
SHEETS_SCHEMA = """form_id string, roster_id bigint, sheet_no bigint, names array<string>,
    first_line_no bigint, last_line_no bigint, is_full boolean"""
_BLOCK_SIZES_SCHEMA = "roster_id bigint, block bigint, n_lines int"


def stream_roster_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain candidate and sheet counts per request in the ``totals`` table.

    The streaming state is the set of lines seen in each roster block, which deduplicates before
    the shuffle and limits per-key state to one block. Per-block counts are stored in ``blocks``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    totals = output.table("totals", key=["form_id", "roster_id"])
    block_sizes = output.table("blocks", key=["roster_id"])
    requests = get_all_requests(tables)
    by_block = tables.stream("roster_rows").groupBy("roster_id", line_block_id())
    counts = by_block.agg(
        count_lines().alias("n_lines"), F.max("loaded_at").alias("loaded_at")
    )

    def apply_batch(batch: DataFrame) -> None:
        roster_filter = (
            build_pushdown_filter(batch.select("roster_id").distinct())
            if block_sizes.exists()
            else lit(True)
        )
        by_block = union_with_history(block_sizes, batch).groupBy(*BLOCK_KEY)
        blocks = by_block.agg(
            *(F.max(name).alias(name) for name in ("n_lines", "loaded_at"))
        )
        roster_totals = blocks.groupBy("roster_id").agg(
            F.sum("n_lines").alias("n_candidates"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        affected_requests = roster_totals.join(
            requests.filter(roster_filter), "roster_id"
        )
        n_sheets = sheet_for_candidate("n_candidates").alias("n_sheets")
        request_totals = affected_requests.select(
            *totals.key, "n_candidates", n_sheets, "last_loaded_at"
        )
        run_concurrently(
            spark,
            partial(totals.upsert, request_totals),
            partial(block_sizes.upsert, blocks),
        )

    run_stream(counts, apply_batch, output, every_seconds)
    return totals.read_or_empty(TOTALS_SCHEMA)


def stream_sheet_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Assemble incoming lines into the ``sheets`` table, rebuilding sheets shifted by late lines.

    A late line shifts every later candidate, and a consolidated export has too many for one task's
    state. Lines are therefore stored in the ``lines`` table and per-block counts in ``blocks``.
    For each affected roster, a batch upserts the sheets from its earliest line onward and reads
    only the counts of the blocks before those sheets.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    sheets = output.table("sheets", key=SHEET_KEY)
    line_history = output.table("lines", key=BLOCK_KEY)
    block_sizes = output.table("blocks", key=["roster_id"])
    requests = get_all_requests(tables)
    lines = tables.stream("roster_rows").select(
        *CANDIDATE_KEY,
        line_block_id(),
        display_name(normalize_cell("attendee_name")).alias("name"),
    )
    max_capacity = tables.forms.selectExpr(
        "max(greatest(first_capacity, next_capacity))"
    ).first()[0]

    def apply_batch(batch: DataFrame) -> None:
        first_lines = batch.groupBy("roster_id").agg(
            F.min("line_no").alias("first_arrived")
        )
        roster_filter = build_pushdown_filter(first_lines.select("roster_id"))
        stored_sizes = block_sizes.lookup(first_lines, _BLOCK_SIZES_SCHEMA)
        with cached(
            _add_start_offsets(first_lines, stored_sizes, max_capacity or 0)
        ) as start_offsets:
            blocks_to_read = join_skewed(stored_sizes, start_offsets, ["roster_id"])
            blocks_to_read = blocks_to_read.filter(
                col("block") >= shiftright("from_line", BLOCK_BITS)
            )
            stored_lines = line_history.lookup(blocks_to_read, batch.schema)
            with cached(batch.unionByName(stored_lines).distinct()) as merged_lines:
                affected_requests = requests.filter(roster_filter).join(
                    start_offsets, "roster_id"
                )
                updated_sizes = merged_lines.groupBy(*BLOCK_KEY).agg(
                    count_lines().alias("n_lines")
                )
                by_block = updated_sizes.unionByName(stored_sizes).groupBy(*BLOCK_KEY)
                run_concurrently(
                    spark,
                    partial(
                        sheets.upsert,
                        _assemble(merged_lines.drop("block"), affected_requests),
                    ),
                    partial(
                        block_sizes.upsert,
                        by_block.agg(F.max("n_lines").alias("n_lines")),
                    ),
                    partial(line_history.upsert, merged_lines),
                )

    run_stream(lines, apply_batch, output, every_seconds)
    return sheets.read_or_empty(SHEETS_SCHEMA)


def _add_start_offsets(
    first_lines: DataFrame, block_sizes: DataFrame, capacity: int
) -> DataFrame:
    """Add ``from_line`` (where assembly starts) and ``n_skipped`` (the candidate count before it).

    A block is skipped if at least ``capacity`` lines lie in the blocks between it and the block of
    the batch's first line for that roster.
    """
    preceding_blocks = (
        join_skewed(block_sizes, first_lines, ["roster_id"])
        .filter(f"block < shiftright(first_arrived, {BLOCK_BITS})")
        .groupBy(*BLOCK_KEY)
        .agg(F.max("n_lines").alias("n_lines"))
    )
    skipped = (
        with_block_offsets(preceding_blocks, ["n_lines"])
        .filter(f"n_lines_in_roster - n_lines_before - n_lines >= {capacity}")
        .groupBy("roster_id")
        .agg(F.sum("n_lines").alias("n_lines"), F.max("block").alias("block"))
    )
    return first_lines.join(skipped, "roster_id", "left").selectExpr(
        *first_lines.columns,
        "coalesce(n_lines, 0) AS n_skipped",
        f"coalesce(shiftleft(block + 1, {BLOCK_BITS}), {-(2**63)}L) AS from_line",
    )


def _assemble(lines: DataFrame, requests: DataFrame) -> DataFrame:
    numbered = number_candidates(lines, requests).withColumns(
        {
            name: col(name) + col("n_skipped")
            for name in ("candidate_no", "roster_total")
        }
    )
    assembled = (
        assign_slots(numbered)
        .groupBy(*SHEET_KEY, "first_arrived")
        .agg(
            sort_array(collect_list(struct("slot", "name")))["name"].alias("names"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            (count("*") == F.max("capacity")).alias("is_full"),
        )
    )
    return assembled.filter("last_line_no >= first_arrived").drop("first_arrived")
