"""Infer the additional date formats (``spellings``) that each host needs, using greedy set cover.

A cell determines its separators, so only formats with the same separators can compete for a
candidate. Such a family has at most twelve formats, and its cells group into a few dozen sets by
which formats parse them. Set cover therefore runs within a single row per family. A family's
formats are selected in descending order of gain, so sorting all of a host's selections gives the
same order as one set cover over all its families.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from sheetmill.execution import (
    with_columns_no_inline,
    join_skewed,
    materialize,
    repartition_if_small,
)
from sheetmill.functions.dates import birth_date
from sheetmill.functions.spellings import infer_date_formats
from sheetmill.functions.text import normalize_cell, trimmed
from sheetmill.operators.candidates import CANDIDATE_KEY
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables


def induce_date_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose, for each host, the date formats that would parse its unparsed birth dates.

    Each step selects the format that parses the most remaining candidates (``n_read``, leaving
    ``n_left``). Ties prefer day-first, then month-first, then year-first formats, and are then
    broken lexicographically. Overwrites the tables ``proposals``, with each host's ordered
    ``date_spellings``, and ``unreadable``, with the cells that no format parses. Pass the output
    directory to a fill job as ``spellings_dir``.
    """
    cells = materialize(find_unparsed_dates(Tables(spark, data_dir)))
    selected = materialize(select_covering_formats(cells))
    ordered_formats = sort_array(collect_list(struct("choice_no", "spelling")))
    Output(spark, output_dir).publish(
        proposals=selected.groupBy("host_id").agg(
            ordered_formats["spelling"].alias("date_spellings")
        ),
        unreadable=cells.filter("size(spellings) = 0").drop("spellings"),
    )
    return selected


def find_unparsed_dates(tables: Tables) -> DataFrame:
    """Return each host's distinct unparsed birth dates, with matching formats in ``spellings``."""
    text = trimmed(normalize_cell("date_of_birth"))
    rows = repartition_if_small(
        tables.roster_rows.select(*CANDIDATE_KEY, "date_of_birth")
    )
    unparsed = with_columns_no_inline(
        rows, cell=when(birth_date("date_of_birth").isNull(), text)
    )
    candidates = unparsed.filter("cell != ''").select(*CANDIDATE_KEY, "cell").distinct()
    with_host = join_skewed(
        candidates, tables.rosters.select("roster_id", "host_id"), ["roster_id"]
    )
    formats = transform(
        infer_date_formats(col("cell")), lambda fmt: fmt.dropFields("date")
    )
    counts = with_host.groupBy("host_id", "cell").agg(count("*").alias("n_candidates"))
    return counts.withColumn("spellings", formats)


def select_covering_formats(cells: DataFrame) -> DataFrame:
    """Select each host's date formats by greedy set cover, numbered in selection order."""
    format_sets = cells.groupBy("host_id", "spellings").agg(
        F.sum("n_candidates").alias("n")
    )
    family = regexp_replace(col("spellings")[0]["spelling"], "[dMNy]+", "x")
    families = format_sets.filter("size(spellings) > 0").groupBy("host_id", family)
    selected = families.agg(
        collect_list(struct("spellings", "n")).alias("sets")
    ).select("host_id", inline(_greedy_set_cover(col("sets"))))
    rank_window = Window.partitionBy("host_id").orderBy("lack", "chosen")
    totals = format_sets.groupBy("host_id").agg(F.sum("n").alias("n_unread"))
    return selected.join(totals, "host_id").select(
        "host_id",
        row_number().over(rank_window).alias("choice_no"),
        "chosen.spelling",
        (-col("lack")).alias("n_read"),
        (col("n_unread") + F.sum("lack").over(rank_window)).alias("n_left"),
    )


def _greedy_set_cover(format_sets: Column) -> Column:
    """Return each ``chosen`` format, with its negated count of newly parsed rows as ``lack``."""

    def select_next(selected: Column, _: Column) -> Column:
        uncovered = F.filter(
            format_sets, lambda x: ~arrays_overlap(x["spellings"], selected["chosen"])
        )

        def score_format(fmt: Column) -> Column:
            covered = F.filter(uncovered, lambda x: array_contains(x["spellings"], fmt))
            negated_gain = aggregate(
                covered["n"], lit(0).cast("bigint"), lambda acc, n: acc - n
            )
            return struct(negated_gain.alias("lack"), fmt.alias("chosen"))

        scored = transform(
            array_distinct(flatten(uncovered["spellings"])), score_format
        )
        return concat(selected, F.slice(sort_array(scored), 1, 1))

    element_type = (
        "struct<lack: bigint, chosen: struct<order_no: int, spelling: string>>"
    )
    # Each selection covers at least one set, so one iteration per set is enough.
    return aggregate(format_sets, array().cast(f"array<{element_type}>"), select_next)
