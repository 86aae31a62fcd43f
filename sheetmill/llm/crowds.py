"""Splitting hot buckets, whose sets share signatures because they all resemble one text.

The symmetric difference of two sets equals that of their diffs against any third set. So the sets
in a hot bucket get new signatures, based on their diffs against its consensus (most typical) set.
Define a set's ``excess`` as its diff size minus its share of the difference allowed between two
similar sets. Two sets are then similar if and only if their excesses sum to at most twice the
overlap of their diffs.

Unrelated edits barely overlap. A near duplicate that is too far from the consensus set can thus be
pruned using only the bucket's min/max bounds, without any pairwise comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from sheetmill.execution import (
    with_columns_no_inline,
    join_skewed,
    materialize,
    bitmap_prefilter,
)


def split_hot_buckets(
    sets: DataFrame, members: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return confirmed edges between components, and refined postings that cover all other edges.

    ``members`` maps each ``node`` and its ``component`` to a hot bucket (``crowd``). Two similar
    sets in one bucket are either connected through the edges (``high``, ``low``) or have postings
    with the same ``signature``.
    """
    diffs = materialize(_diff_against_consensus(sets, members, percent))
    hubs = diffs.groupBy("crowd").agg(F.min(struct("excess", "component")).alias("hub"))
    assigned = join_skewed(diffs, hubs, ["crowd"]).withColumn(
        "joined", expr("if(excess + hub.excess <= 0, hub.component, component)")
    )
    edges = assigned.filter("joined != component").selectExpr(
        "greatest(joined, component) AS high", "least(joined, component) AS low"
    )
    # Positional filter: two diffs can only overlap from their first shared element onward.
    # That gives an upper bound (``reach``) on the excess of any match found through that element.
    postings = assigned.selectExpr(
        "*", "posexplode(differences) AS (place, difference)"
    ).selectExpr(
        "xxhash64(crowd, difference) AS signature",
        "node",
        "joined AS component",
        "tile",
        "joined != hub.component AS is_outside",
        "excess",
        f"{2 * (100 + percent)}L * (n_differences - place) - excess AS reach",
        "hub.excess AS least",
    )
    return edges, _filter_viable_postings(
        postings.filter("if(is_outside, reach >= least, reach > -least)")
    )


def _diff_against_consensus(
    sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Compute each member's integer-scaled ``excess`` and the ``differences`` others may share.

    Differences are ordered consistently within a bucket: added elements, rarest first, then
    missing elements.
    """
    member_sets = members.join(sets.drop("component"), "node")
    rank = struct(col("component") != col("crowd"), "oddity", "node")
    consensus_nodes = member_sets.groupBy("crowd").agg(
        min_by("node", rank).alias("node")
    )
    consensus_sets = consensus_nodes.join(sets, "node").selectExpr(
        "crowd", "shared AS typical"
    )
    diff_expr = """array_except(sort_array(arrays_zip(frequencies, shared)).shared, typical)
        || array_except(typical, shared)"""
    with_consensus = join_skewed(member_sets, consensus_sets, ["crowd"])
    return with_columns_no_inline(
        with_consensus, differences=expr(diff_expr)
    ).selectExpr(
        "crowd",
        "node",
        "component",
        "tile",
        "differences",
        "size(differences) AS n_differences",
        f"{100 + percent}L * (n_differences + size - size(shared)) - {100 - percent}L * size"
        " AS excess",
    )


def _filter_viable_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that may have a match under their signature.

    At least one set in each pair must be outside the hub's component.
    """
    bounds = materialize(
        postings.groupBy("signature")
        .agg(
            expr("min(component) != max(component) AS is_divided"),
            expr("min(excess) AS least_excess"),
            expr("max(reach) AS most_reach"),
            expr("min(excess) FILTER (WHERE is_outside) AS least_outside"),
            expr("max(reach) FILTER (WHERE is_outside) AS most_outside"),
        )
        .filter(
            "is_divided AND least_outside <= most_reach AND least_excess <= most_outside"
        )
    )
    return (
        bitmap_prefilter(postings, bounds, "signature")
        .join(bounds, "signature")
        .filter("""if(is_outside, least_excess <= reach AND excess <= most_reach,
              least_outside <= reach AND excess <= most_outside)""")
    )
