"""Merkle tree manifests: one root hash per dataset and a short inclusion proof per row.

Each row is a leaf, the digest of its fields. Within a group, such as a language, leaves are sorted
by id, and every ``fanout`` consecutive nodes are hashed into a parent until one node remains. That
node is the group's subroot, and the subroots are combined into the root in the same way. Digests
are SHA-256 in lowercase hex, and parents hash that hex text.

Proofs are built by pointer jumping. Each inner node initially points to its parent and stores the
proof segment of siblings up to it. A self-join appends the referenced ancestor's segment and adopts
its pointer. This doubles the distance covered, so a tree of depth d takes log2(d) joins. Leaves
make up seven eighths of a tree, so they are joined only once, after their parents' paths have been
resolved to the root.

Groups are never collected into a single task, and the descendants of a high-level ancestor are
salted by position to avoid skew.
"""

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from sheetmill import storage
from sheetmill.execution import join_skewed, materialize, repartition_if_small
from sheetmill.operators.running import with_prefix_sums

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_SALT = 1 << 12
ROOT_FILE = "root.json"
_DIGEST_CHARS = 64

# A node's left and right siblings, given its index (``place``) in its parent's ``children``.
_PROOF_SEGMENT_SQL = """array(named_struct(
    'left', array_join(slice(children, 1, place), ''),
    'right', array_join(slice(children, place + 2, size(children)), '')))"""


class Manifest(NamedTuple):
    """A dataset's Merkle ``root`` (None if empty) and two materialized tables for building proofs.

    ``leaves`` holds each row's ``doc_id``, ``leaf``, ``parent`` and child index (``place``).
    ``paths`` holds each ``parent`` with its ``children``, its ``subroot`` and its proof ``segment``
    up to the root.
    """

    root: str | None
    fields: Sequence[str]
    leaves: DataFrame
    paths: DataFrame


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    fanout: int = 8,
) -> Manifest:
    """Build a manifest over the given ``fields``. Other columns are ignored.

    Text of any length is hashed in full, and null hashes differently from every value, including
    the empty string. The null group sorts first, as do null ids within a group. Rows that share an
    id each get a leaf, ordered by digest, so a duplicate row changes the root.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    hashed = repartition_if_small(docs).select(
        struct(col(group_by).alias("value")).alias("tree"),
        col("doc_id").cast("bigint"),
        leaf_digest(fields).alias("digest"),
        lit(1).alias("n_leaves"),
        # Duplicates can go in any order, but need a tiebreaker to be split across range partitions.
        monotonically_increasing_id().alias("copy_no"),
    )
    sort_keys = ["tree", "doc_id", "digest", "copy_no"]
    ordered = materialize(
        with_prefix_sums(materialize(hashed), ["n_leaves"], sort_keys)
    )
    tree_aggs = F.min("n_leaves_before").alias("start"), count("*").alias("width")
    trees = materialize(ordered.groupBy("tree").agg(*tree_aggs))
    n_trees, max_width = trees.agg(count("*"), F.max("width")).first()
    leaves = join_skewed(ordered, trees, ["tree"]).selectExpr(
        "named_struct('level', 0, 'first', n_leaves_before, 'last', n_leaves_before) AS node",
        "start AS tree",
        "n_leaves_before - start AS index",
        "width",
        "digest",
        "doc_id",
    )

    lower_levels = _build_tree_levels(leaves, max_width or 0, fanout, 1)
    group_roots = (
        _union_by_name([leaves, *lower_levels])
        .filter("width = 1")
        .select("node", "tree", "digest", "doc_id")
    )
    subroots = with_prefix_sums(
        group_roots.withColumn("n_trees", lit(1)), ["n_trees"], ["tree"]
    )
    subroots = subroots.selectExpr(
        "node",
        "-1L AS tree",
        "n_trees_before AS index",
        f"{n_trees}L AS width",
        "digest",
        "doc_id",
    )
    upper_levels = _build_tree_levels(subroots, n_trees, fanout, len(lower_levels) + 1)
    root_row = [subroots, *upper_levels][-1].first()

    # The empty level supplies the schema when there are no inner nodes.
    inner_nodes = _union_by_name(
        [_build_parent_level(leaves.limit(0), fanout, 1), *lower_levels, *upper_levels]
    )
    links = _build_parent_links(inner_nodes, len(lower_levels) + len(upper_levels))
    leaf_positions = _union_by_name(
        [links, leaves.limit(0) if lower_levels or upper_levels else leaves]
    ).filter("node.level = 0")
    paths = inner_nodes.select(
        "node", col("members.digest").alias("children"), _get_own_subroot()
    ).join(_resolve_paths_to_root(links.filter("node.level > 0")), "node", "left")
    return Manifest(
        root_row and root_row.digest,
        tuple(fields),
        leaf_positions.selectExpr("doc_id", "digest AS leaf", "parent", "place"),
        paths.selectExpr(
            "node AS parent",
            "children",
            "coalesce(own_subroot, subroot) AS subroot",
            "coalesce(segment, array()) AS segment",
        ),
    )


def save_manifest(manifest: Manifest, folder: str) -> None:
    """Save a manifest to a new folder. The root is written last, so partial writes never load."""
    manifest.leaves.write.parquet(f"{folder}/leaves")
    manifest.paths.write.parquet(f"{folder}/paths")
    metadata = json.dumps({"root": manifest.root, "fields": manifest.fields})
    storage.write_text(manifest.leaves.sparkSession, f"{folder}/{ROOT_FILE}", metadata)


def load_manifest(
    spark: SparkSession, folder: str, root: str | None = None
) -> Manifest:
    """Load a saved manifest. Raise ``ValueError`` if ``root`` is given and does not match."""
    if not storage.exists(spark, path := f"{folder}/{ROOT_FILE}"):
        raise FileNotFoundError(path)
    metadata = json.loads(storage.read_text(spark, path))
    if root not in (None, metadata["root"]):
        raise ValueError(
            f"{folder} is the manifest of another dataset, with root {metadata['root']}"
        )
    tables = (spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "paths"))
    return Manifest(metadata["root"], tuple(metadata["fields"]), *tables)


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every leaf.

    A proof lists the ``left`` and ``right`` siblings at each level, from the leaf upwards. It is
    empty for a single-row dataset.
    """
    return _with_proofs(manifest.leaves, manifest)


def verify_rows(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each row's proof (looked up by id), the resulting ``folded_root``, and ``verified``.

    ``leaf`` comes from the manifest, while ``folded_root`` is computed from the row's current
    values. If the manifest has several leaves for an id, the one with a matching digest is used,
    falling back to the first. A row whose id is not in the manifest fails verification and has a
    null leaf, subroot, proof and folded root.
    """
    row_digests = repartition_if_small(docs).select(
        struct(col("doc_id").cast("bigint").alias("doc_id")).alias("id"),
        leaf_digest(manifest.fields).alias("presented"),
    )
    first_position = F.min(struct("parent", "place", "leaf"))
    by_id = manifest.leaves.groupBy(struct("doc_id").alias("id")).agg(
        first_position.alias("first")
    )
    by_leaf = manifest.leaves.groupBy(col("leaf").alias("presented")).agg(
        first_position.alias("equal")
    )
    leaf_positions = (
        join_skewed(
            join_skewed(row_digests, by_id, ["id"], "left"),
            by_leaf,
            ["presented"],
            "left",
        )
        .selectExpr("id.doc_id", "presented", "coalesce(equal, first) AS seat")
        .select("doc_id", "presented", "seat.*")
    )
    with_roots = _with_proofs(
        leaf_positions, manifest, fold_proof("presented", "proof").alias("folded_root")
    )
    return with_roots.selectExpr("*", "coalesce(folded_root = root, false) AS verified")


def attach_proofs(
    docs: DataFrame, manifest: Manifest, column: str = "proof"
) -> DataFrame:
    """Add each row's inclusion proof as ``column``, so rows can be verified independently.

    An existing column of that name is replaced, and all others are preserved. A row whose current
    digest is not in the manifest gets a null proof, and duplicate rows share the proof of their
    first leaf. Rows are shuffled once, by digest.
    """
    first_position = F.min(struct("parent", "place", "doc_id")).alias("seat")
    leaf_positions = (
        manifest.leaves.groupBy("leaf").agg(first_position).select("leaf", "seat.*")
    )
    proofs = _with_proofs(leaf_positions, manifest).select("leaf", "proof")
    leaf = leaf_digest(manifest.fields).alias("leaf")
    packed = docs.drop(column).select(struct("*").alias("row"), leaf)
    joined = join_skewed(packed, proofs.hint("merge"), ["leaf"], "left")
    return joined.select("row.*", col("proof").alias(column))


def has_valid_proof(
    root: str | None, fields: Sequence[str] = FIELDS, column: str = "proof"
) -> Column:
    """Check that a row and its attached proof hash to ``root``, without a manifest or a shuffle.

    The proof is untrusted input, so its siblings must be complete hex digests. Otherwise a row
    whose text contains the digest of a forged row could be passed off as that row's parent. The
    result is false if the proof or the root is null.
    """

    def is_hex_digests(siblings: Column) -> Column:
        return (length(siblings) % _DIGEST_CHARS == 0) & ~siblings.rlike("[^0-9a-f]")

    is_well_formed = forall(
        column,
        lambda step: is_hex_digests(step["left"]) & is_hex_digests(step["right"]),
    )
    return (
        is_well_formed & (fold_proof(leaf_digest(fields), column) == lit(root))
    ).eqNullSafe(True)


def differences(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the ids for which ``docs`` differs from the manifest's leaves.

    Unlike proofs, this detects missing rows. ``n_missing`` counts an id's leaves with no matching
    row, and ``n_extra`` counts its rows with no matching leaf, including surplus duplicates.
    ``change`` is ``removed``, ``added``, or ``altered`` if both apply. Null is treated like any
    other id. An exact copy gives an empty result, regardless of row order.
    """
    leaf = leaf_digest(manifest.fields).alias("leaf")
    row_digests = repartition_if_small(docs).select(
        col("doc_id").cast("bigint"), leaf, lit(1).alias("n")
    )
    signed_counts = row_digests.union(manifest.leaves.select("doc_id", "leaf", lit(-1)))
    unmatched = (
        signed_counts.groupBy("doc_id", "leaf")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )
    by_id = unmatched.groupBy("doc_id").agg(
        expr("sum(greatest(-n, 0)) AS n_missing"),
        expr("sum(greatest(n, 0)) AS n_extra"),
    )
    change_sql = "CASE 0 WHEN n_extra THEN 'removed' WHEN n_missing THEN 'added' ELSE 'altered' END"
    return by_id.withColumn("change", expr(change_sql))


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<bytes>:<text>``, or as ``-`` if null."""
    texts = (col(name).cast("string") for name in fields)
    parts = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(part, lit("-")) for part in parts)), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, level by level and left to right."""
    levels = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(levels, ""), 256)


def _build_tree_levels(
    nodes: DataFrame, max_width: int, fanout: int, first_level: int
) -> list[DataFrame]:
    """Build the levels above ``nodes``. Each node has a ``tree``, ``index`` and level ``width``."""
    levels = []
    while fanout ** len(levels) < max_width:
        nodes = materialize(
            _build_parent_level(
                nodes.filter("width > 1"), fanout, first_level + len(levels)
            )
        )
        levels.append(nodes)
    return levels


def _build_parent_level(nodes: DataFrame, fanout: int, level: int) -> DataFrame:
    """Hash nodes into parents. A ``node`` is keyed by level and first and last leaf position."""
    members = sort_array(collect_list(struct("index", "node", "digest", "doc_id")))
    sibling_groups = nodes.groupBy("tree", "width", expr(f"index DIV {fanout} AS run"))
    return sibling_groups.agg(members.alias("members")).selectExpr(
        f"""named_struct('level', {level}, 'first', members[0].node.first,
                         'last', element_at(members, -1).node.last) AS node""",
        "tree",
        "run AS index",
        f"(width + {fanout - 1}) DIV {fanout} AS width",
        "sha2(array_join(members.digest, ''), 256) AS digest",
        "bigint(NULL) AS doc_id",
        "members",
    )


def _build_parent_links(inner_nodes: DataFrame, root_level: int) -> DataFrame:
    """Link each non-root node to its ``parent``. ``ancestor`` is null if the parent is the root."""
    members = inner_nodes.select(
        col("node").alias("parent"),
        when(col("node.level") < root_level, col("node")).alias("ancestor"),
        _get_own_subroot().alias("subroot"),
        col("members.digest").alias("children"),
        posexplode("members").alias("place", "member"),
    )
    return members.selectExpr(
        "* EXCEPT (member)", "member.*", f"{_PROOF_SEGMENT_SQL} AS segment"
    )


def _get_own_subroot() -> Column:
    return expr("if(width = 1 AND tree >= 0, digest, NULL)").alias("own_subroot")


def _resolve_paths_to_root(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``segment`` to the root and any ``subroot`` on that path."""
    pointers = links.select("node", "ancestor", "subroot", "segment")
    resolved = []
    while True:
        resolved.append(pointers.filter("ancestor IS NULL"))
        pending = pointers.filter("ancestor IS NOT NULL")
        if pending.isEmpty():
            return _union_by_name(resolved)
        # Replicate each ancestor per salt in its leaf range; a node joins on its first leaf's salt.
        salts_sql = f"sequence(node.first DIV {LEAVES_PER_SALT}, node.last DIV {LEAVES_PER_SALT})"
        ancestors = _union_by_name([pending, *resolved]).selectExpr(
            "node AS ancestor",
            f"explode({salts_sql}) AS salt",
            "struct(ancestor, subroot, segment) AS above",
        )
        salted = pending.selectExpr("*", f"node.first DIV {LEAVES_PER_SALT} AS salt")
        # Force a sort-merge join: repeated siblings compress so well that Spark would broadcast them.
        next_pointers = salted.join(
            ancestors.hint("merge"), ["ancestor", "salt"]
        ).selectExpr(
            "node",
            "above.ancestor",
            "coalesce(subroot, above.subroot) AS subroot",
            "segment || above.segment AS segment",
        )
        pointers = materialize(next_pointers)


def _with_proofs(
    leaf_positions: DataFrame, manifest: Manifest, *extra_cols: Column
) -> DataFrame:
    """Build full proofs by joining each leaf to its parent's path to the root."""
    proofs = join_skewed(
        leaf_positions, manifest.paths.hint("merge"), ["parent"], "left"
    ).withColumns(
        {
            "subroot": coalesce("subroot", "leaf"),
            "root": lit(manifest.root).cast("string"),
            "proof": expr(
                f"""CASE WHEN parent IS NOT NULL THEN {_PROOF_SEGMENT_SQL} || segment
                         WHEN leaf IS NOT NULL THEN array() END"""
            ),
        }
    )
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof", *extra_cols)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
