"""Test the distributed algorithms against brute-force reference implementations."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from sheetmill.operators import similarity
from sheetmill.operators.components import connected_components
from sheetmill.operators.numbering import BLOCK_LINES, gather_blocks, number_candidates
from sheetmill.operators.placement import (
    SHEETS_PER_CHUNK,
    list_sheets,
    sheet_for_candidate,
)
from sheetmill.operators.sections import number_sections
from sheetmill.operators.similarity import fuzzy_join, fuzzy_self_join
from sheetmill.operators.versions import pair_consecutive_versions
from tests.support import collect_sorted_rows, settings_changed


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def test_candidate_number_is_dense_rank_of_line_number(spark):
    rng = random.Random(2)
    line_pool = [-(2**63), -1, 0, 2**63 - 1, *range(BLOCK_LINES - 40, BLOCK_LINES + 40)]
    shifts = (13, 29, 30, 37, 38, 40, 47, 48, 60)
    line_pool += [step << shift for step in (-2, 1, 2, 3) for shift in shifts]
    rows = [(rng.randrange(3), rng.choice(line_pool)) for _ in range(600)]
    expected = []
    for roster_id in range(3):
        line_nos = sorted(
            {no for row_roster_id, no in rows if row_roster_id == roster_id}
        )
        expected += [
            (roster_id, no, rank, len(line_nos)) for rank, no in enumerate(line_nos, 1)
        ]
    numbered_df = number_candidates(
        spark.createDataFrame(rows, "roster_id long, line_no long")
    )
    actual = collect_sorted_rows(
        numbered_df, "roster_id", "line_no", "candidate_no", "roster_total"
    )
    assert sorted(actual) == expected


def test_block_size_is_bounded_for_large_roster_with_duplicate_lines(spark):
    df = spark.range(90_000).selectExpr(
        "1L AS roster_id", "if(id < 60000, id * 2, 0) AS line_no"
    )
    assert gather_blocks(df).agg(F.max(size("lines"))).first()[0] <= BLOCK_LINES
    correct_df = number_candidates(df).filter(
        "candidate_no = line_no / 2 + 1 AND roster_total = 60000"
    )
    assert correct_df.count() == 60_000


def test_section_numbering_continues_across_block_boundaries(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for roster_id in range(40):
        section, previous = 1, None
        gap = rng.choice([1, 1, 2**18, 2**36])
        for rank, line_no in enumerate(
            sorted(rng.sample(range(8 * BLOCK_LINES * gap), 20)), 1
        ):
            raw_number = rng.choice(["1", "02", " 3", "4", None, None, "x", "3.0"])
            if raw_number and raw_number.strip().isdigit():
                section += previous is not None and int(raw_number) <= previous
                previous = int(raw_number)
            rows += [(roster_id, line_no, raw_number)] * rng.choice([1, 2])
            expected.append((roster_id, line_no, rank, section))
    df = spark.createDataFrame(
        rows, "roster_id long, line_no long, service_row_number string"
    )
    actual = collect_sorted_rows(
        number_sections(df), "roster_id", "line_no", "candidate_no", "section_no"
    )
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("first", "later", "expected"),
    [
        (8, 8, [0, 1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 3]),
        (10, 10, [0, 1, 1, 1, 1, 2, 2, 2, 2, 2, 3, 3]),
        (13, 13, [0, 1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 2]),
        (9, 6, [0, 1, 1, 1, 2, 2, 2, 2, 2, 3, 3, 4]),
    ],
)
def test_sheet_counts_at_capacity_boundaries(spark, first, later, expected):
    totals_df = spark.range(1).selectExpr(
        f"{first} AS first_capacity",
        f"{later} AS next_capacity",
        "explode(array(0, 1, 8, 9, 10, 11, 13, 14, 15, 16, 21, 22)) AS n",
    )
    assert [
        row[0] for row in totals_df.select(sheet_for_candidate("n")).collect()
    ] == expected


def test_sheets_are_listed_once_across_chunks(spark):
    n_sheets = 2 * SHEETS_PER_CHUNK + 1
    request_df = spark.sql(
        f"""SELECT 1L roster_id, {2 * n_sheets - 1}L roster_total, {n_sheets}L n_sheets,
            2 first_capacity, 2 next_capacity, 1 next_first_slot, false drop_front_page,
            '' file_pattern"""
    )
    expected = [(sheet_no, 2) for sheet_no in range(1, n_sheets)] + [(n_sheets, 1)]
    assert (
        sorted(collect_sorted_rows(list_sheets(request_df), "sheet_no", "n_candidates"))
        == expected
    )


def test_versions_are_paired_across_range_partitions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(3), version_id)
        for version_id in range(300)
    ]
    sorted_rows = sorted(rows)
    expected = {
        (b[2], a[2]) for a, b in zip(sorted_rows, sorted_rows[1:]) if a[0] == b[0]
    }
    versions_df = spark.createDataFrame(rows, "series string, at int, id long")
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(
            collect_sorted_rows(
                pair_consecutive_versions(versions_df, "series", "at", "id")
            )
        ) == sorted(expected)


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(300, 600), 2) for _ in range(160)),
    ]
    edges += [(999, leaf) for leaf in range(600, 700)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert sorted(collect_sorted_rows(connected_components(edges_df))) == sorted(
        expected
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def words() -> list[str]:
    rng = random.Random(6)
    alphabet = "ab\xe9\N{WATER WAVE}"
    unique_words = {""}
    for length in (1, 3, 5, 9, 14, 30):
        base = rng.choices(alphabet, k=length)
        for _ in range(25):
            word = list(base)
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(word) + 1)
                inserted = rng.choices(alphabet, k=rng.randrange(2))
                word[position : position + rng.randrange(2)] = inserted
            unique_words.add("".join(word))
    return sorted(unique_words)


@pytest.mark.parametrize("n_segments", [3, 4, 7, 12])
def test_fuzzy_self_join_matches_brute_force(spark, words, n_segments):
    rows = [(0, word, n_segments) for word in words] + [(1, words[1], n_segments)]
    texts_df = spark.createDataFrame(rows, "place int, text string, n_segments int")
    expected = [
        (a, b, n) for a, b in combinations(words, 2) if (n := edit_distance(a, b)) <= 2
    ]
    actual = collect_sorted_rows(
        fuzzy_self_join(texts_df, ["place"]), "left.text", "right.text", "distance"
    )
    assert sorted(actual) == expected


@pytest.mark.parametrize("crowd", [2, 64])
def test_fuzzy_join_matches_brute_force(spark, words, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    sides = (words[::2], words[::3])
    left_df, right_df = (
        spark.createDataFrame(
            [(0, word, 4) for word in side], "place int, text string, n_segments int"
        )
        for side in sides
    )
    expected = [
        (a, b, n) for a, b in product(*sides) if (n := edit_distance(a, b)) <= 2
    ]
    actual = collect_sorted_rows(
        fuzzy_join(left_df, right_df, ["place"]), "left.text", "right.text", "distance"
    )
    assert sorted(actual) == expected


def test_fuzzy_self_join_prunes_comparisons_for_names_with_common_suffix(
    spark, monkeypatch
):
    rng = random.Random(7)
    lengths = (rng.choice([5, 6, 6]) for _ in range(500))
    first_names = sorted(
        {"".join(rng.choices("abcdefgh", k=length)) for length in lengths}
    )
    rows = [(0, f"{name} van der berghe", 4) for name in first_names]
    texts_df = spark.createDataFrame(rows, "place int, text string, n_segments int")
    original_compare = similarity._compare
    compared_pairs = set()

    def compare_spy(probes, index, *args):
        pairs_df = probes.join(
            index.selectExpr("signature", "item.text AS other"), "signature"
        )
        compared_pairs.update(
            map(frozenset, pairs_df.select("item.text", "other").distinct().collect())
        )
        return original_compare(probes, index, *args)

    monkeypatch.setattr(similarity, "_compare", compare_spy)
    actual = collect_sorted_rows(
        fuzzy_self_join(texts_df, ["place"]), "left.text", "right.text", "distance"
    )
    assert sorted((a.split()[0], b.split()[0], n) for a, b, n in actual) == [
        (a, b, n)
        for a, b in combinations(first_names, 2)
        if (n := edit_distance(a, b)) <= 2
    ]
    assert len(compared_pairs) < math.comb(len(first_names), 2) / 5
