"""An exact Jaccard self-join on word shingles, and near-duplicate clustering based on it.

1. Documents that share too few shingles with the rest of the corpus are pruned.
2. Identical sets are deduplicated, and PartEnum signatures are computed for each distinct set.
3. In each signature bucket, the consensus (most typical) set is compared with the rest. This
   connects a near-duplicate cluster of any size with about one comparison per member.
4. Where buckets still span several components, their sets get new signatures based on their diffs
   against the consensus set (see ``crowds``), until the candidate pairs no longer outnumber the
   initial postings.
5. In each remaining bucket, the sets outside the largest component are compared with all the
   others, so no edge that would connect two components is missed.

Sets are partitioned into tiles of bounded size and sent as probes to the tiles that hold their
candidates, so a hot signature is spread across executors and candidate pairs are never
materialized. The worst case is a hot bucket of sets that fall just below the threshold and also
share their edits: these must be compared pairwise.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    min_by,
    size,
    struct,
    xxhash64,
)

from sheetmill.execution import join_skewed, materialize, bitmap_prefilter
from sheetmill.llm.arrays import from_lists, lengths_to_offsets, to_list_array
from sheetmill.llm.corpus import sanitize_text, filter_by_ids, exclude_by_ids
from sheetmill.llm.crowds import split_hot_buckets
from sheetmill.llm.partenum import SignedSet, Tile, signatures
from sheetmill.llm.shingles import count_shared_shingles, shingle_set
from sheetmill.operators.components import connected_components

TILE_SHINGLES = 1 << 18
# Keep splitting hot buckets only while each round leaves at most this fraction of the pairs.
MIN_PROGRESS = 0.75
_EDGES_PER_BATCH = 1 << 16
_POSTING_COLUMNS = ["signature", "node", "component", "tile"]


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (min id in cluster).

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``, and clusters are the connected components. Null texts and texts without
    words match nothing, and long texts are compared in full. Rows that share an id count as one
    document, using the text with the most shingles; ties go to the set with the greater hash. Rows
    with a null id are dropped, other columns are ignored, and an empty table gives an empty result.
    """
    counts, members, sets = _prepare_join_inputs(docs, width, percent)
    initial_components = connected_components(_link_to_consensus(sets, percent))
    merged_components = connected_components(
        _link_components(_merge(sets, initial_components), percent)
    )
    return counts.join(
        _merge(_merge(members, initial_components), merged_components), "doc_id", "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct sets: the full join behind ``cluster_near_duplicates``.

    A set is identified by the smallest id among its documents. Returns the pairs, as ``high`` and
    ``low`` set ids with their ``similarity``, and a mapping from ``doc_id`` to ``set_id``. A cluster
    of n distinct near duplicates can have n^2 / 2 pairs, so prefer clustering when that is enough.
    """
    counts, members, sets = _prepare_join_inputs(docs, width, percent)
    postings = _explode_postings(sets)
    signature_tiles = postings.groupBy("signature", "tile").agg(
        F.min("node").alias("least")
    )
    probes = join_skewed(
        postings.select("signature", "node"), signature_tiles, ["signature"]
    )
    membership = counts.join(members, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(component, doc_id) AS set_id"
    )
    return (
        _compare(sets, sets, probes.filter("least < node"), percent, Tile.pairs),
        membership,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return the rows with the smallest id in each cluster, plus rows with a null id, unchanged."""
    clusters = cluster_near_duplicates(docs, width, percent)
    return exclude_by_ids(
        docs, materialize(clusters.filter("doc_id != component_id").select("doc_id"))
    )


def _prepare_join_inputs(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle counts, each candidate's initial ``component``, and the distinct sets."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    counts = materialize(count_shared_shingles(docs, width))
    candidates = counts.filter(
        f"n_shingles > 0 AND 100 * n_shared >= {percent} * n_shingles"
    )
    sets = materialize(_build_shingle_sets(docs, candidates, width))
    nodes = materialize(
        sets.groupBy("digest").agg(
            F.min("doc_id").alias("node"), first("set").alias("set")
        )
    )
    members = sets.select("doc_id", "digest").join(
        nodes.selectExpr("digest", "node AS component"), "digest"
    )
    signed_sets = materialize(_compute_signatures(nodes, percent))
    n_shingles = signed_sets.agg(F.sum("size")).first()[0] or 0
    n_tiles = max(
        n_shingles // TILE_SHINGLES, docs.sparkSession.sparkContext.defaultParallelism
    )
    tiled_sets = signed_sets.selectExpr(
        "*", "node AS component", f"pmod(xxhash64(node), {n_tiles}) AS tile"
    )
    return counts, members, tiled_sets


def _build_shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Return each selected ``doc_id`` with its shingle ``set`` and the set's 128-bit ``digest``."""
    texts = filter_by_ids(docs.select(col("doc_id").cast("bigint"), "text"), ids)
    return (
        texts.select("doc_id", shingle_set(sanitize_text(), width).alias("set"))
        .groupBy("doc_id")
        .agg(max_by("set", struct(size("set"), xxhash64("set"))).alias("set"))
        .selectExpr("*", "struct(xxhash64(0, set), xxhash64(1, set)) AS digest")
    )


def _compute_signatures(nodes: DataFrame, percent: int) -> DataFrame:
    """Return the sets that may have a match, with their ``size``, ``signatures`` and ``oddity``.

    ``oddity`` scores how atypical a set is. ``shared`` lists its elements that also occur in other
    sets, and ``frequencies`` the number of sets that contain each one.
    """

    @arrow_udf("array<bigint>")
    def signatures_udf(
        shared: pa.Array, frequencies: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        sets = zip(from_lists(shared), from_lists(frequencies), sizes.to_pylist())
        set_signatures = [signatures(*set_args, percent) for set_args in sets]
        return to_list_array(
            np.concatenate(set_signatures),
            lengths_to_offsets([len(hashes) for hashes in set_signatures]),
        )

    elements = nodes.selectExpr("node", "size(set) AS size", "set").selectExpr(
        "node", "size", "explode(set) AS shingle"
    )
    frequencies = (
        elements.groupBy("shingle").agg(count("*").alias("n_sets")).filter("n_sets > 1")
    )
    return (
        join_skewed(elements, frequencies, ["shingle"])
        .groupBy("node", "size")
        .agg(
            collect_list(struct("shingle", "n_sets")).alias("core"),
            (1 - F.sum(1 - 1 / col("n_sets")) / col("size")).alias("oddity"),
        )
        .filter(f"100L * size(core) >= {percent}L * size")
        .select(
            "node",
            "size",
            "oddity",
            col("core.shingle").alias("shared"),
            col("core.n_sets").alias("frequencies"),
            signatures_udf("core.shingle", "core.n_sets", "size").alias("signatures"),
        )
    )


def _link_to_consensus(sets: DataFrame, percent: int) -> DataFrame:
    postings = _explode_postings(sets)
    # Break ties consistently across signatures, so only one of two tied sets is sent as a probe.
    rank = col("oddity") + F.hash("node") * 1e-18
    buckets = postings.groupBy("signature").agg(
        min_by("node", rank).alias("node"),
        max_by("node", rank).alias("other"),
        max_by("tile", rank).alias("tile"),
        count("*").alias("n_sets"),
    )
    # Most signatures are shared by just two sets, so the tile to probe is known without a join.
    candidates = materialize(
        buckets.filter("n_sets > 1")
        .groupBy(
            "node", "other", "tile", expr("if(n_sets > 2, signature, NULL) AS crowded")
        )
        .agg(F.min("signature").alias("signature"))
    )
    hot_buckets = candidates.filter("crowded IS NOT NULL").select("signature", "node")
    signature_tiles = bitmap_prefilter(
        postings.select("signature", "tile"), hot_buckets, "signature"
    )
    probes = candidates.select("signature", "tile", "node").unionByName(
        signature_tiles.join(hot_buckets, "signature")
    )
    return _compare(sets, sets, probes, percent, Tile.link)


def _link_components(sets: DataFrame, percent: int) -> DataFrame:
    postings = _find_cross_component_postings(_explode_postings(sets))
    confirmed_edges = []
    n_postings, n_pairs = _estimate_workload(postings)
    while n_pairs > n_postings:
        by_bucket = postings.filter("n_sets > 2").groupBy(
            col("largest").alias("crowd"), "node"
        )
        members = materialize(by_bucket.agg(F.min("component").alias("component")))
        edges, refined = split_hot_buckets(
            _filter_sets_by_node(sets, members), members, percent
        )
        refined = _find_cross_component_postings(
            refined.select(_POSTING_COLUMNS).union(
                postings.filter("n_sets = 2").select(_POSTING_COLUMNS)
            )
        )
        n_remaining_pairs = _estimate_workload(refined)[1]
        if n_remaining_pairs > n_pairs * MIN_PROGRESS:
            break
        postings, n_pairs = refined, n_remaining_pairs
        confirmed_edges.append(edges)

    minority_edges = _link_minority_sets(
        _filter_sets_by_node(sets, postings), postings, percent
    )
    return reduce(
        DataFrame.union, confirmed_edges, minority_edges.select("high", "low")
    )


def _link_minority_sets(
    sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Compare each set outside a bucket's largest component with the other sets in that bucket.

    Signatures with the same ``host`` get dedicated tiles, as few as can hold their sets. A set is
    therefore shuffled once per host rather than once per candidate.
    """
    host_members = postings.groupBy("host", "node").agg(
        collect_list("signature").alias("signatures")
    )
    host_members = materialize(host_members.join(sets.select("node", "size"), "node"))
    tile_counts = host_members.groupBy("host").agg(
        ceil(F.sum("size") / TILE_SHINGLES).alias("n_tiles")
    )
    tile_assignments = join_skewed(host_members, tile_counts, ["host"]).selectExpr(
        "node", "signatures", "xxhash64(host, pmod(xxhash64(node), n_tiles)) AS tile"
    )
    signature_tiles = tile_assignments.selectExpr(
        "explode(signatures) AS signature", "tile"
    ).distinct()
    minority_postings = postings.filter("component != largest").select(
        "signature", "node"
    )
    probes = join_skewed(minority_postings, signature_tiles, ["signature"])
    build_sets = tile_assignments.join(sets.drop("signatures", "tile"), "node")
    return _compare(build_sets, sets, probes, percent, Tile.link)


def _find_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return the postings whose signature spans multiple components.

    Adds the signature's ``largest`` component, its ``n_sets``, and its ``host``, which is one of
    its other components.
    """
    # Always break ties by the smallest component id, so that each set lands in few hot buckets.
    rank = struct("count", bitwise_not("component"))
    spanning_signatures = materialize(
        postings.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            max_by("component", rank).alias("largest"),
            F.sum("count").alias("n_sets"),
            F.min("component").alias("first"),
            F.max("component").alias("last"),
        )
        .filter("first != last")
        .selectExpr(
            "signature", "largest", "n_sets", "if(first = largest, last, first) AS host"
        )
    )
    prefiltered = bitmap_prefilter(
        postings.select(_POSTING_COLUMNS), spanning_signatures, "signature"
    )
    return materialize(prefiltered.join(spanning_signatures, "signature"))


def _estimate_workload(postings: DataFrame) -> tuple[int, int]:
    """Count the cross-component postings and the candidate pairs their minority sets generate."""
    n_pairs_expr = "zeroifnull(sum(n_sets) FILTER (WHERE component != largest))"
    return tuple(postings.selectExpr("count(*)", n_pairs_expr).first())


def _filter_sets_by_node(sets: DataFrame, rows: DataFrame) -> DataFrame:
    nodes = rows.select("node").distinct()
    return materialize(bitmap_prefilter(sets, nodes, "node").join(nodes, "node"))


def _explode_postings(sets: DataFrame) -> DataFrame:
    signature = explode("signatures").alias("signature")
    return sets.select("node", "component", "tile", "oddity", signature)


def _compare(
    residents: DataFrame,
    sets: DataFrame,
    visits: DataFrame,
    percent: int,
    meet: Callable,
) -> DataFrame:
    """Run a per-tile similarity join, with ``residents`` as build side and ``visits`` as probes.

    ``meet`` compares each probe's ``node`` with the build-side sets in its ``tile`` that share its
    ``signature``.
    """

    def probe_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_probe), rows in groupby(_iter_signed_sets(batches), itemgetter(0)):
            signed_sets = map(itemgetter(1), rows)
            if not is_probe:
                tile = Tile(list(signed_sets), percent)
                continue
            edges = (
                (probe.component, *match)
                for probe in signed_sets
                for match in meet(tile, probe)
            )
            while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
                *endpoints, similarities = map(np.array, zip(*edge_batch))
                columns = [np.maximum(*endpoints), np.minimum(*endpoints), similarities]
                yield pa.record_batch(columns, ["high", "low", "similarity"])

    probe_sets = (
        visits.groupBy("node", "tile")
        .agg(collect_set("signature").alias("signatures"))
        .join(sets.drop("signatures", "tile"), "node")
    )
    return (
        residents.withColumn("is_visitor", lit(False))
        .unionByName(probe_sets.withColumn("is_visitor", lit(True)))
        .select("tile", "is_visitor", *SignedSet._fields, "node")
        .repartition("tile")
        # A tile's edges depend on row order, so the order must be deterministic across task retries.
        .sortWithinPartitions("tile", "is_visitor", "node")
        .mapInArrow(probe_tiles, "high bigint, low bigint, similarity double")
    )


def _iter_signed_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, SignedSet]]:
    for batch in batches:
        tiles, probe_flags, components, sizes = (
            column.to_pylist() for column in batch.columns[:4]
        )
        shared, set_signatures = map(from_lists, batch.columns[4:6])
        yield from zip(
            zip(tiles, probe_flags),
            map(SignedSet, components, sizes, shared, set_signatures),
        )


def _merge(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    component_mapping = components.selectExpr(
        "node AS component", "component AS merged"
    )
    joined = rows.join(component_mapping, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
