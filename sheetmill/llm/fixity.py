"""Fixity checks for replicated WARC files using Merkle trees.

Every record of every file is hashed. Records that start in the same byte range are hashed together
in order, then adjacent ranges, and so on up to one root per file. Ranges have fixed offsets, so the
trees of all replicas stay aligned even when records are missing. Replicas are compared by their
roots first, then only within the subtrees that differ.

Files are read in splits, so a large file is spread over several tasks, and no content is shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    min_by,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheetmill.execution import join_skewed, materialize, bitmap_prefilter
from sheetmill.llm.warc import ArchiveReader
from sheetmill.rendering.files import Folder
from sheetmill.sources.folders import list_files

_RECORD_KEY = ["archive", "record_id", "repeat"]
_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "digest": pa.binary(),
    }
)


class MerkleTrees(NamedTuple):
    """The hashed leaf ``records`` and the ``levels`` of internal nodes, with the roots last.

    Every row has a ``replica``, ``archive``, ``digest``, and the index of its ``parent`` node.
    """

    records: DataFrame
    levels: list[DataFrame]


def list_archives(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List each replica's WARC files as ``replica``, ``folder``, ``archive`` and ``n_bytes``."""
    listings = (
        list_files(spark, folder).withColumn("replica", lit(replica))
        for replica, folder in folders.items()
    )
    files = reduce(DataFrame.union, listings).where(
        lower("file_path").rlike(r"\.warc(\.gz)?$")
    )
    return files.selectExpr("replica", "folder", "file_path AS archive", "n_bytes")


def build_merkle_trees(
    archives: DataFrame,
    range_bytes: int = 64 << 10,
    fanout: int = 16,
    split_bytes: int = 64 << 20,
) -> MerkleTrees:
    """Build a Merkle tree for each file returned by ``list_archives``.

    Duplicate rows count once, rows with nulls are skipped, other columns are ignored, and empty
    input gives empty trees.
    """
    if fanout < 2 or min(range_bytes, split_bytes) < 1:
        raise ValueError("fanout must be at least 2, and the sizes positive")
    files = (
        archives.select("replica", "folder", "archive", "n_bytes").dropna().distinct()
    )
    max_bytes, total_bytes = (
        size or 0 for size in files.agg(F.max("n_bytes"), F.sum("n_bytes")).first()
    )
    n_tasks = max(
        total_bytes // split_bytes, files.sparkSession.sparkContext.defaultParallelism
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0, greatest(n_bytes - 1, 0), {split_bytes})) AS start"
    ).selectExpr("*", f"least(start + {split_bytes}, n_bytes) AS end")
    leaves = splits.repartition(n_tasks).mapInArrow(
        _hash_splits, from_arrow_schema(_LEAF_SCHEMA)
    )
    records = materialize(leaves.selectExpr("*", f"offset DIV {range_bytes} AS parent"))

    levels = [_build_parent_level(records.withColumnRenamed("offset", "node"), fanout)]
    while range_bytes * fanout ** (len(levels) - 1) < max_bytes:
        levels.append(_build_parent_level(levels[-1], fanout))
    return MerkleTrees(records, levels)


def find_mismatched_records(trees: MerkleTrees, n_replicas: int) -> DataFrame:
    """Traverse the trees top-down and return the records in byte ranges where replicas differ."""
    *lower_levels, nodes = trees.records, *trees.levels
    for children in reversed(lower_levels):
        digest_counts = nodes.groupBy("archive", "node", "digest").count()
        mismatched = digest_counts.where(col("count") < n_replicas)
        branches = materialize(
            mismatched.selectExpr(
                "struct(archive, node AS parent) AS branch"
            ).distinct()
        )
        keyed_children = children.withColumn("branch", struct("archive", "parent"))
        nodes = bitmap_prefilter(keyed_children, branches, "branch").join(
            branches, "branch", "left_semi"
        )
    return nodes.drop("branch", "parent")


def locate_corruption(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return one row per ``fault`` in a ``replica``, with ``archive``, ``offset`` and ``length``.

    Each record's canonical version is chosen by majority vote among its readable copies, with ties
    going to the replica listed first. ``repair_from`` names a replica that has it at ``offset``.
    A record is ``altered`` in a replica with different readable content, ``damaged`` if unreadable
    bytes start at its offset, and otherwise ``missing``. Unreadable bytes at any other offset are
    ``stray``. Identical replicas produce no rows, even if they all have the same corruption.

    A missing or resized record shifts all later ones. Offsets are therefore checked against the
    replica with the fewest such faults in that file, and among records shifted by the same amount
    only the first is reported as ``moved``.
    """
    spans = materialize(find_mismatched_records(trees, len(replicas)))
    replica_names = lit(list(replicas))
    compared = materialize(
        _compare_contents(spans.where("record_id IS NOT NULL"), replica_names)
    )

    span_window = Window.partitionBy("archive", "offset", "digest")
    unreadable = (
        spans.where("record_id IS NULL")
        .withColumn("n_alike", count("*").over(span_window))
        .where(col("n_alike") < len(replicas))
        .selectExpr("replica", "archive", "offset", "length AS n_unreadable")
    )
    mismatched = compared.where("NOT digest <=> found_digest")
    faults = materialize(
        mismatched.join(
            unreadable, ["replica", "archive", "offset"], "full"
        ).selectExpr(
            "replica",
            "archive",
            "offset",
            "coalesce(length, n_unreadable) AS length",
            """CASE WHEN record_id IS NULL THEN 'stray'
                    WHEN found_digest IS NOT NULL THEN 'altered'
                    WHEN n_unreadable > 0 THEN 'damaged' ELSE 'missing' END AS fault""",
            "record_id",
            "target_uri",
            "repair_from",
        )
    )
    return faults.unionByName(
        _find_offset_shifts(
            compared.where("digest = found_digest"), faults, replica_names
        )
    )


def _compare_contents(records: DataFrame, replica_names: Column) -> DataFrame:
    """Join each record's canonical version with the digest and offset found in every replica."""
    record_window = Window.partitionBy("replica", "archive", "record_id").orderBy(
        "offset"
    )
    numbered = records.withColumn("repeat", row_number().over(record_window))
    repair_source = struct(
        _replica_priority(replica_names), col("replica").alias("repair_from"), "offset"
    )
    versions = numbered.groupBy(*_RECORD_KEY, "length", "digest", "target_uri").agg(
        (-count("*")).alias("lack"), F.min(repair_source).alias("first")
    )
    best_version = F.min(struct("lack", "first.*", "length", "digest", "target_uri"))
    canonical = (
        versions.groupBy(*_RECORD_KEY)
        .agg(best_version.alias("best"))
        .select(*_RECORD_KEY, "best.*")
    )
    actual = numbered.selectExpr(
        *_RECORD_KEY, "replica", "offset AS found_at", "digest AS found_digest"
    )
    return canonical.withColumn("replica", explode(replica_names)).join(
        actual, [*_RECORD_KEY, "replica"], "left"
    )


def _find_offset_shifts(
    intact: DataFrame, faults: DataFrame, replica_names: Column
) -> DataFrame:
    """Find the first intact record of each offset shift relative to a file's reference replica."""
    n_agreeing = count("*").over(Window.partitionBy(*_RECORD_KEY, "found_at"))
    votes_and_faults = intact.select(
        "archive", "replica", n_agreeing.alias("n_agreeing")
    ).unionByName(
        faults.select("archive", "replica", "fault"), allowMissingColumns=True
    )
    replica_scores = votes_and_faults.groupBy("archive", "replica").agg(
        struct(count("fault"), -F.sum("n_agreeing")).alias("doubt"),
        count("n_agreeing").alias("n_sound"),
    )
    reference_replicas = (
        replica_scores.where("n_sound > 0")
        .groupBy("archive")
        .agg(
            min_by("replica", struct("doubt", _replica_priority(replica_names))).alias(
                "replica"
            )
        )
    )
    reference_offsets = join_skewed(
        intact, reference_replicas, ["archive", "replica"]
    ).selectExpr(*_RECORD_KEY, "found_at AS offset", "replica AS repair_from")
    with_reference = intact.drop("offset", "repair_from").join(
        reference_offsets, _RECORD_KEY
    )
    first_record = F.min(
        struct("offset", "length", "record_id", "target_uri", "repair_from")
    )
    return (
        with_reference.where("found_at != offset")
        .groupBy("replica", "archive", expr("found_at - offset"))
        .agg(first_record.alias("first"))
        .selectExpr("replica", "archive", "first.*", "'moved' AS fault")
    )


def _replica_priority(replica_names: Column) -> Column:
    return array_position(replica_names, col("replica")).alias("turn")


def _hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with Folder(split["folder"]).open(split["archive"]) as stream:
            reader = ArchiveReader(stream, split["archive"].lower().endswith(".gz"))
            spans = reader.spans(split["start"], split["end"])
            leaves = [
                split | span._asdict() | {"digest": reader.digest(span)}
                for span in spans
            ]
        yield pa.RecordBatch.from_pylist(leaves, _LEAF_SCHEMA)


def _build_parent_level(children: DataFrame, fanout: int) -> DataFrame:
    """Build the next tree level. A node's digest covers its children's digests and positions."""
    sorted_children = sort_array(collect_list(struct("node", "digest")))
    parents = children.groupBy("replica", "archive", "parent").agg(
        unhex(sha2(to_json(sorted_children), 256)).alias("digest")
    )
    nodes = parents.withColumnRenamed("parent", "node")
    return materialize(nodes.selectExpr("*", f"node DIV {fanout} AS parent"))
