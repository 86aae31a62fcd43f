"""Tests for PartEnum signatures, and for near-duplicate clusters against an all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sheetmill.execution import materialize
from sheetmill.llm import jaccard_join, shingles
from sheetmill.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from sheetmill.llm.partenum import SignedSet, Tile, signatures
from tests.llm.support import make_corpus_df, sort_rows, random_text, words
from tests.support import collect_sorted_rows


def build_signed_sets(sets: list[set[int]], percent: int) -> list[SignedSet]:
    frequencies = Counter(element for members in sets for element in members)
    signed_sets = []
    for set_id, members in enumerate(sets):
        shared = np.array(
            [element for element in members if frequencies[element] > 1], np.int64
        )
        counts = np.array([frequencies[element] for element in shared], np.int64)
        set_signatures = signatures(shared, counts, len(members), percent)
        signed_sets.append(SignedSet(set_id, len(members), shared, set_signatures))
    return signed_sets


def random_elements(dice: random.Random, n_elements: int) -> list[int]:
    return [dice.getrandbits(64) - 2**63 for _ in range(n_elements)]


@pytest.mark.parametrize("percent", [20, 50, 75, 90, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng, n_similar = random.Random(percent), 0
    for size in [*range(1, 40), 64, 75, 130, 300]:
        base, min_size = random_elements(rng, size), max(size * percent // 100, 1)
        sets = [
            {
                *rng.sample(base, rng.choice([size, rng.randint(min_size, size)])),
                *random_elements(rng, rng.choice([0, 0, 1, size // 8])),
            }
            for _ in range(12)
        ]
        for (left, left_signed), (right, right_signed) in combinations(
            zip(sets, build_signed_sets(sets, percent)), 2
        ):
            if 100 * len(left & right) >= percent * len(left | right):
                n_similar += 1
                assert set(left_signed.signatures) & set(right_signed.signatures)
    assert n_similar > 100


def test_boilerplate_shared_by_all_sets_generates_no_candidates():
    rng = random.Random(3)
    boilerplate = random_elements(rng, 50)
    originals = [{*boilerplate, *random_elements(rng, 100)} for _ in range(40)]
    signature_counts = Counter(
        sig
        for signed in build_signed_sets(originals * 2, 75)
        for sig in signed.signatures
    )
    assert set(signature_counts.values()) == {2}


def test_tile_emits_spanning_tree_for_clique():
    rng = random.Random(4)
    base = random_elements(rng, 100)
    clique = build_signed_sets([set(rng.sample(base, 97)) for _ in range(50)], 75)
    tile = Tile(clique[:30], 75)
    assert sum(len(tile.link(probe)) for probe in reversed(clique)) == 49


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def reference_duplicate_groups(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    sets = {}
    for doc_id, text in rows:
        sets[doc_id] = max(sets.get(doc_id, set()), shingle_set(text, width), key=len)
    sets.pop(None, None)
    components = {doc_id: doc_id for doc_id in sets}
    for (left_id, left), (right_id, right) in combinations(sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sort_rows((doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets)


def apply_random_edits(
    dice: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = original.copy()
    for _ in range(n_edits):
        pos = dice.randrange(len(edited))
        edited[pos : pos + dice.randint(0, 1)] = dice.choice([[], ["the"], ["of"]])
    return edited


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    hot_doc, chain, boilerplate, long_doc = (
        words(rng, n_words) for n_words in (120, 400, 60, 40_000)
    )
    sequences = [
        *[hot_doc] * 60,
        *(apply_random_edits(rng, hot_doc, rng.randint(1, 7)) for _ in range(150)),
        *(chain[start : start + 100] for start in range(0, 300, 12)),
        *(boilerplate + words(rng, rng.randint(3, 40)) for _ in range(50)),
        *(
            apply_random_edits(rng, original, rng.randint(0, len(original) // 20))
            for original in (words(rng, rng.randint(5, 200)) for _ in range(30))
            for _ in range(4)
        ),
        long_doc,
        long_doc[:32_000],
        long_doc[:20_000] + words(rng, 20_000),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 50,
        "x x x x x",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "2 3 4 5 6 7 8 9",
    ]
    texts = [" ".join(sequence) for sequence in sequences] + edge_cases
    rng.shuffle(texts)
    duplicate_text = random_text(rng, 30)
    return [
        *enumerate(texts, -3),
        (None, "one two"),
        *[(900, duplicate_text)] * 2,
        (900, "one two"),
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_clusters_match_all_pairs_reference(spark, rows, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 4000)
    monkeypatch.setattr(shingles, "SLAB_BYTES", 5000)
    actual = collect_sorted_rows(
        cluster_near_duplicates(make_corpus_df(spark, rows), width, percent)
    )
    assert actual == reference_duplicate_groups(rows, width, percent)


def test_finds_all_similar_pairs_of_distinct_sets(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 4000)
    sets = {doc_id: frozenset(shingle_set(text, 5)) for doc_id, text in rows[:-4]}
    min_id_by_set = {
        members: doc_id
        for doc_id, members in sorted(sets.items(), reverse=True)
        if members
    }
    expected = [
        (high, low, similarity)
        for low, high in combinations(sorted(min_id_by_set.values()), 2)
        if (overlap := len(sets[low] & sets[high]))
        and (similarity := overlap / len(sets[low] | sets[high])) >= 0.75
    ]
    pairs_df, membership_df = find_similar_pairs(make_corpus_df(spark, rows[:-4]))
    assert collect_sorted_rows(pairs_df) == sort_rows(expected)
    assert collect_sorted_rows(membership_df) == sort_rows(
        (doc_id, min_id_by_set.get(sets[doc_id], doc_id)) for doc_id in sets
    )


def crowd(dice: random.Random, original: list[str], n_copies: int) -> list[str]:
    """Return near-duplicates with common words added or words deleted, so many share edits."""
    copies = [original.copy() for _ in range(n_copies)]
    for copy in copies:
        for _ in range(dice.randint(1, 10)):
            pos = dice.randrange(len(copy))
            edit_draw = dice.random()
            copy[pos : pos + (edit_draw > 0.1)] = words(dice, edit_draw < 0.9)
    return [" ".join(copy) for copy in copies]


def crowd_of_own_edits(
    dice: random.Random, original: list[str], n_copies: int
) -> list[str]:
    copies = [original.copy() for _ in range(n_copies)]
    for i, copy in enumerate(copies):
        for pos in dice.sample(range(len(copy)), dice.randint(1, 10)):
            copy[pos] = str(i)
    return [" ".join(copy) for copy in copies]


@pytest.mark.parametrize(
    ("make_crowd", "most_growth"), [(crowd_of_own_edits, 7), (crowd, 10)]
)
def test_join_cost_grows_subquadratically_with_near_duplicate_count(
    spark, monkeypatch, make_crowd, most_growth
):
    original_compare = jaccard_join._compare
    metrics = Counter()

    def count_and_compare(build_df, sets_df, probe_df, *args):
        probe_df = materialize(probe_df)
        signatures_df = build_df.selectExpr(
            "node AS other", "tile", "explode(signatures) AS signature"
        )
        candidates_df = probe_df.join(signatures_df, ["tile", "signature"]).select(
            "node", "other", "tile"
        )
        metrics["join rows", n_copies] += probe_df.count()
        metrics["visits", n_copies] += (
            probe_df.select("node", "tile").distinct().count()
        )
        metrics["comparisons", n_copies] += candidates_df.distinct().count()
        return original_compare(build_df, sets_df, probe_df, *args)

    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 4000)
    monkeypatch.setattr(jaccard_join, "_compare", count_and_compare)
    rng = random.Random(14)
    original = words(rng, 200)
    for n_copies in (500, 2500):
        texts = [" ".join(original), *make_crowd(rng, original, n_copies)]
        clusters_df = cluster_near_duplicates(make_corpus_df(spark, enumerate(texts)))
        assert clusters_df.filter("doc_id = component_id").count() > n_copies / 5
    for metric in ("join rows", "visits", "comparisons"):
        assert metrics[metric, 2500] < most_growth * metrics[metric, 500], metrics


def test_overlapping_near_duplicate_groups_match_reference(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 4000)
    rng = random.Random(15)
    base = words(rng, 150)
    variants = [
        base,
        base[:120] + words(rng, 30),
        base[:105],
        apply_random_edits(rng, base, 5),
    ]
    texts = [text for variant in variants for text in crowd(rng, variant, 150)]
    rows = list(
        enumerate([*texts, *(" ".join(base[start:]) for start in range(20, 140, 3))])
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(make_corpus_df(spark, rows))
    ) == reference_duplicate_groups(rows, 5, 75)


def test_duplicate_id_with_equal_length_texts_resolves_to_one_text(spark):
    texts = [random_text(random.Random(seed), 30) for seed in (1, 2)]
    rows = [
        *enumerate(texts),
        *((2, text) for text in texts),
        *((3, text) for text in texts[::-1]),
    ]
    actual = dict(
        collect_sorted_rows(
            cluster_near_duplicates(make_corpus_df(spark, rows)),
            "doc_id",
            "component_id",
        )
    )
    assert actual in ({0: 0, 1: 1, 2: 0, 3: 0}, {0: 0, 1: 1, 2: 1, 3: 1})


def test_rejects_out_of_range_similarity_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        cluster_near_duplicates(make_corpus_df(spark, []), percent=0)
