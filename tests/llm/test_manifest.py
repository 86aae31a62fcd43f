"""Tests for Merkle manifests and inclusion proofs against a pure-Python reference tree."""

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from sheetmill.llm import manifest
from sheetmill.llm.jobs import (
    compare_with_manifest,
    publish_manifest,
    release_with_proofs,
)
from sheetmill.llm.manifest import (
    FIELDS,
    attach_proofs,
    has_valid_proof,
    build_manifest,
    differences,
    build_inclusion_proofs,
    load_manifest,
    save_manifest,
    verify_rows,
)
from tests.llm.support import CONFLICTING_COLUMN_NAMES, sort_rows
from tests.support import collect_sorted_rows

TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, index in zip(proofs, indices):
            group, offset = groups[index // fanout], index % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, indices = [digest(*group) for group in groups], [
            index // fanout for index in indices
        ]
    return nodes[0], proofs


def reference_merkle_proofs(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subroots, leaf_proofs = zip(
        *(build_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups)
    )
    root, subroot_proofs = build_merkle_tree(list(subroots), fanout)
    return sort_rows(
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for group, subroot, proofs, subroot_proof in zip(
            groups, subroots, leaf_proofs, subroot_proofs
        )
        for row, leaf_proof in zip(group, proofs)
    )


def make_input_df(spark, rows: list[tuple]):
    records = [dict(zip(FIELDS, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(zip(FIELDS, TYPES)))
    extra_columns = (
        *CONFLICTING_COLUMN_NAMES,
        "tree",
        "index",
        "parent",
        "proof",
        "root",
        "id",
        "presented",
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )


def collect_proofs(merkle_manifest) -> list[tuple]:
    proof_rows = build_inclusion_proofs(merkle_manifest).collect()
    return sort_rows((*row[:4], list(map(tuple, row.proof))) for row in proof_rows)


ROW_COUNTS_BY_LANG = {
    "en": 140,
    None: 9,
    "": 1,
    "é": 2,
    "\N{GRINNING FACE}": 1,
    "\uffff": 4,
    "Z": 8,
}
ROWS = [
    *(
        (i * 37 % 1000 - 500, "web", lang, i, f"Text {i}")
        for i, lang in enumerate(
            lang for lang, size in ROW_COUNTS_BY_LANG.items() for _ in range(size)
        )
    ),
    (600, None, "en", None, None),
    (601, "", "en", 0, ""),
    (602, "-", "de", 1, "ü" * 2_000_000),
    (None, "web", "en", 1, "a"),
    *[(603, "web", "en", 1, "b")] * 2,
    (603, "web", "en", 1, "c"),
]


@pytest.fixture(scope="module")
def built(spark):
    return build_manifest(make_input_df(spark, ROWS))


def test_proofs_match_reference_tree(built):
    assert collect_proofs(built) == reference_merkle_proofs(ROWS)


def test_deep_salted_tree_needs_few_pointer_jumping_rounds(spark, monkeypatch):
    original_materialize = manifest.materialize
    materialized = []
    monkeypatch.setattr(manifest, "LEAVES_PER_SALT", 5)
    monkeypatch.setattr(
        manifest,
        "materialize",
        lambda df: materialized.append(df) or original_materialize(df),
    )
    actual = collect_proofs(build_manifest(make_input_df(spark, ROWS), fanout=2))
    assert actual == reference_merkle_proofs(ROWS, 2)
    assert max(len(proof) for *_, proof in actual) == 11
    assert sum("segment" in df.columns for df in materialized) == 4


def test_only_unchanged_rows_pass_verification(spark, built):
    # These rows are deliberately tampered with or forged.
    tampered_rows = [
        (600, None, "en", None, ""),
        (603, "web", "en", 1, "B"),
        (999, "web", "en", 1, "a"),
    ]
    results = verify_rows(make_input_df(spark, ROWS + tampered_rows), built).collect()
    assert sum(
        row.verified and row.folded_root == built.root for row in results
    ) == len(ROWS)
    failed = {row.doc_id: row for row in results if not row.verified}
    assert sorted(failed) == [600, 603, 999]
    assert (failed[999].leaf, failed[999].proof, failed[999].folded_root) == (
        None,
        None,
        None,
    )

    computed_root = leaf_of(tampered_rows[0])
    for left, right in failed[600].proof:
        computed_root = digest(left, computed_root, right)
    assert (failed[600].leaf, failed[600].folded_root) == (
        leaf_of(ROWS[-7]),
        computed_root,
    )


def test_saved_manifest_round_trips_and_rejects_wrong_root(spark, built, out):
    with pytest.raises(FileNotFoundError):
        load_manifest(spark, out)
    save_manifest(built, out)
    assert collect_proofs(
        load_manifest(spark, out, built.root)
    ) == reference_merkle_proofs(ROWS)
    with pytest.raises(ValueError, match="another dataset"):
        load_manifest(spark, out, digest("other"))


def test_diff_classifies_removed_added_and_altered_rows(spark, built):
    assert differences(make_input_df(spark, ROWS[::-1]), built).isEmpty()
    # This copy is deliberately corrupted.
    corrupted_rows = [
        *ROWS,
        ROWS[0],
        (600, None, "en", None, ""),
        (999, "web", "en", 1, "a"),
    ]
    for removed_row in (ROWS[-7], ROWS[-4], ROWS[-2]):
        corrupted_rows.remove(removed_row)
    assert collect_sorted_rows(
        differences(make_input_df(spark, corrupted_rows), built)
    ) == [
        (-500, 0, 1, "added"),
        (600, 1, 1, "altered"),
        (603, 1, 0, "removed"),
        (999, 0, 1, "added"),
        (None, 1, 0, "removed"),
    ]
    empty_input_diff = differences(make_input_df(spark, []), built).collect()
    assert sum(row.n_missing for row in empty_input_diff) == len(ROWS)


def test_diff_against_empty_published_manifest_reports_all_rows_added(
    spark, data_dir, out
):
    make_input_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_sorted_rows(publish_manifest(spark, data_dir, manifest_dir=out)) == [
        (None, 0)
    ]
    make_input_df(spark, ROWS[:1]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    diff_df = compare_with_manifest(spark, data_dir, manifest_dir=out)
    assert collect_sorted_rows(diff_df) == [(-500, 0, 1, "added")]


@pytest.mark.parametrize("n_rows", [1, 9])
def test_single_group_subroot_is_the_root(spark, n_rows):
    docs = make_input_df(spark, ROWS[:n_rows])
    single_group_manifest = build_manifest(docs)
    assert collect_proofs(single_group_manifest) == reference_merkle_proofs(
        ROWS[:n_rows]
    )
    assert (
        collect_sorted_rows(verify_rows(docs, single_group_manifest), "verified")
        == [(True,)] * n_rows
    )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    empty_manifest = build_manifest(make_input_df(spark, []))
    assert (empty_manifest.root, collect_proofs(empty_manifest)) == (None, [])
    assert collect_sorted_rows(
        verify_rows(make_input_df(spark, ROWS[:1]), empty_manifest), "verified"
    ) == [(False,)]


def test_attached_proofs_verify_using_only_the_root(spark, tmp_path):
    rows = [(i, "web", "en", 1, f"text {i}") for i in range(20)]
    rows += [
        (None,) * 5,
        (30, "", None, 0, ""),
        (31, None, "de", 1, "x" * 10**6),
        rows[0],
    ]
    docs = make_input_df(spark, rows)
    altered_df = make_input_df(spark, [(3, "web", "en", 1, "other")])
    merkle_manifest = build_manifest(docs)
    proofs_df = attach_proofs(docs.union(altered_df), merkle_manifest)
    assert collect_sorted_rows(proofs_df.drop("proof")) == collect_sorted_rows(
        docs.union(altered_df).drop("proof")
    )
    assert collect_sorted_rows(
        proofs_df.filter(~has_valid_proof(merkle_manifest.root)), "text", "proof"
    ) == [("other", None)]
    assert proofs_df.filter(
        has_valid_proof(digest("another")) | has_valid_proof(None)
    ).isEmpty()
    assert attach_proofs(docs.limit(0), merkle_manifest).isEmpty()

    save_manifest(merkle_manifest, str(tmp_path / "manifest"))
    docs.filter("doc_id = 7").union(altered_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    dirs = {
        "manifest_dir": str(tmp_path / "manifest"),
        "release_dir": tmp_path / "release",
    }
    assert collect_sorted_rows(release_with_proofs(spark, tmp_path, **dirs)) == [
        (3, False),
        (7, True),
    ]


def test_rejects_forged_row_whose_digest_is_embedded_in_another_row(spark):
    # The forged row is synthetic test data.
    forged_row = (2, None, None, None, "forged")
    root = leaf_of((1, None, None, None, leaf_of(forged_row)))
    proof = expr("array(named_struct('left', '1:1---64:', 'right', ''))")
    forged_df = make_input_df(spark, [forged_row]).withColumn("proof", proof)
    computed_root = manifest.fold_proof(manifest.leaf_digest(), "proof")
    assert collect_sorted_rows(
        forged_df.select(computed_root, has_valid_proof(root))
    ) == [(root, False)]
