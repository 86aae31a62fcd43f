"""Tests for column expressions against known examples and Python reference implementations."""

import random
import sys
from datetime import date, datetime
from pathlib import PurePosixPath

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, arrays_zip, col, concat, transform

from sheetmill.functions.contacts import (
    format_address,
    email_key,
    phone_key,
    postal_key,
)
from sheetmill.functions.dates import (
    birth_date,
    split_date_parts,
    classify_date_parse,
    format_iso_date,
)
from sheetmill.functions.names import display_name, first_name, last_name, name_key
from sheetmill.functions.paths import path_segment
from sheetmill.functions.text import (
    MISSING_MARKERS,
    normalize_cell,
    single_spaced,
    trimmed,
)
from sheetmill.functions.trees import build_node_paths, classify_nodes


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column function on each input value."""

    def evaluate(column_func, values, data_type=pa.string()):
        df = spark.createDataFrame(pa.table({"x": pa.array(list(values), data_type)}))
        return df.select(column_func(col("x")).alias("y")).toArrow()["y"].to_pylist()

    return evaluate


def test_missing_markers_require_exact_match(apply):
    non_markers = ["N/A ", "none", "0", "007", " "]
    assert apply(lambda _: normalize_cell("x"), [None, *MISSING_MARKERS]) == [""] * 19
    assert apply(lambda _: normalize_cell("x"), non_markers) == non_markers


def test_missing_markers_are_configurable(apply):
    markers = ["don't know", "\\N", '"-"']
    assert apply(lambda _: normalize_cell("x", markers), [*markers, "NA"]) == [
        "",
        "",
        "",
        "NA",
    ]


def test_whitespace_handling_matches_python(apply):
    texts = [
        f"{chr(code)}a{chr(code)}{chr(code)}b{chr(code)}" for code in range(0x3100)
    ]
    assert not any(chr(code).isspace() for code in range(0x3100, sys.maxunicode))
    assert apply(trimmed, texts) == [text.strip() for text in texts]
    assert apply(single_spaced, texts) == [" ".join(text.split()) for text in texts]


def test_names_are_reordered_and_split(apply):
    cases = {
        "Okafor, Ada": ["Ada Okafor", "Okafor", "Ada"],
        "Okafor , Ada": ["Ada Okafor", "Okafor", "Ada"],
        "Okafor, Ada, Jr": ["Ada Okafor", "Okafor", "Ada"],
        "Okafor,\tAda\xa0": ["Ada Okafor", "Okafor", "Ada"],
        "Ada Mae Okafor": ["Ada Mae Okafor", "Okafor", "Ada Mae"],
        "Ada  Okafor": ["Ada  Okafor", "Okafor", "Ada "],
        " Ada Okafor ": [" Ada Okafor ", "Okafor", "Ada"],
        "Ada\tOkafor": ["Ada\tOkafor", "Ada\tOkafor", ""],
        "Ada\nMae Okafor": ["Ada\nMae Okafor", "Okafor", "Ada\nMae"],
        "Okafor": ["Okafor", "Okafor", ""],
        "Okafor,": [" Okafor", "Okafor", ""],
        ", Ada": ["Ada ", "", "Ada"],
        ",": [" ", "", ""],
        "": ["", "", ""],
    }
    actual = apply(lambda x: array(display_name(x), last_name(x), first_name(x)), cases)
    assert dict(zip(cases, actual)) == cases


def test_match_keys_are_normalized(apply):
    assert apply(name_key, ["Okafor,  ADA", " ada\xa0okafor"]) == ["ada okafor"] * 2
    assert apply(name_key, [",", ""]) == [None] * 2
    assert apply(email_key, [" Ada@Example.org", "see parent"]) == [
        "ada@example.org",
        None,
    ]
    assert apply(phone_key, ["(555) 0100", "555-010"]) == ["5550100", None]
    assert apply(postal_key, ["a1a-1a1 ", "--"]) == ["A1A1A1", None]


def test_address_strips_only_leading_and_trailing_separators(apply):
    cases = {
        ("1 Elm St", "Ajax", "A1A 1A1"): "1 Elm St, Ajax A1A 1A1",
        ("", "Ajax", "A1A 1A1"): "Ajax A1A 1A1",
        ("1 Elm St", "", "A1A 1A1"): "1 Elm St,  A1A 1A1",
        ("1 Elm St", "", ""): "1 Elm St",
        ("", "", ""): "",
    }
    actual = apply(
        lambda x: format_address(x[0], x[1], x[2]), cases, pa.list_(pa.string())
    )
    assert dict(zip(cases, actual)) == cases


def test_birth_dates_are_parsed_day_first(apply):
    june_dates = [
        "13/06/2007",
        "06/13/2007",
        "13-06-2007",
        "13.06.2007",
        "13 JUN 2007",
        "June 13, 2007",
    ]
    invalid = [
        "29/02/2007",
        "31/04/2010",
        "junk",
        "",
        "13/06/07",
        "13/06/2007 10:30",
        "1/1/0000",
        "6.13.2007",
        "1/2-2008",
        "3 Sept 2008",
        "1/2/20089",
        None,
    ]
    assert apply(birth_date, june_dates) == [date(2007, 6, 13)] * len(june_dates)
    assert apply(birth_date, [" 2/1/2008\xa0", "2008-01-02"]) == [date(2008, 1, 2)] * 2
    assert apply(birth_date, invalid) == [None] * len(invalid)
    assert apply(lambda x: birth_date(x, ["M/d/yyyy"]), ["2/1/2008"]) == [
        date(2008, 2, 1)
    ]


def test_birth_date_parsing_matches_strptime(apply):
    formats = [
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%d-%m-%Y",
        "%m-%d-%Y",
        "%d.%m.%Y",
        "%Y-%m-%d",
        "%Y/%m/%d",
    ]

    def parse_with_strptime(text):
        for date_format in formats:
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
        return None

    numbers = ["0", "1", "02", "4", "12", "13", "28", "29", "30", "31", "32"]
    texts = [
        separator.join(parts)
        for a in numbers
        for b in numbers
        for year in ("0001", "1582", "1900", "2000", "9999")
        for separator in "/-."
        for parts in ((a, b, year), (year, a, b))
    ]
    assert apply(birth_date, texts) == [parse_with_strptime(text) for text in texts]


def test_date_parts_are_zero_padded_or_blank(apply):
    dates = [date(2007, 6, 3), date(9, 1, 1), None]
    assert apply(
        lambda x: array(*split_date_parts(format_iso_date(x)).values()),
        dates,
        pa.date32(),
    ) == [
        ["03", "06", "2007", "07", "07/06/03"],
        ["01", "01", "0009", "09", "09/01/01"],
        [""] * 5,
    ]


def test_classifies_date_parse_results(apply):
    cases = {
        " ": "blank",
        "31/02/2000": "unreadable",
        "13/1/2000": "day_first",
        "1-13-2000": "month_first",
        "1/2/2000": "ambiguous",
        "02/2/2000": "plain",
        "1.2.2000": "plain",
        "2000-1-2": "plain",
    }
    assert apply(lambda x: classify_date_parse(x, birth_date(x)), cases) == list(
        cases.values()
    )


def test_path_segments_are_safe_and_distinct(apply):
    names = [
        "",
        ".",
        "..",
        "../x",
        "/",
        "a/b",
        "a%2Fb",
        "a b",
        "a+b",
        "_x",
        "%5Fx",
        "%",
        "\\",
        "*",
        "\x00",
        "\xe9" * 300,
        "a" * 400,
        "b" + "a" * 399,
    ]
    segments = apply(path_segment, names)
    assert len(set(segments)) == len(names)
    for segment in segments:
        assert PurePosixPath(segment).parts == (segment,)
        assert segment[0] not in "._" and len(segment.encode()) <= 255
    assert apply(path_segment, ["Sheet_1.pdf"]) == ["Sheet_1.pdf"]


def test_tree_traversal_matches_python_reference(apply):
    def trace_to_root(parents, node):
        path = [node]
        while (parent := parents[path[-1]]) is not None:
            if not 0 <= parent < len(parents):
                return "dangling", None
            if len(path) > len(parents):
                return "cyclic", None
            path.append(parent)
        return "rooted", path[::-1]

    rng = random.Random(1)
    forests = [
        [rng.choice([None, -1, n, 2**40, *range(n), *range(n)]) for _ in range(n)]
        for n in range(30)
        for _ in range(8)
    ]
    forests += [
        [*range(1, n), last_parent]
        for n in (1, 2, 3, 4, 7, 8, 9, 1100)
        for last_parent in (None, 0, n)
    ]

    def build_states_and_paths(parents):
        initial_paths = transform(parents, lambda _, i: array(i))
        states = classify_nodes(parents)
        return arrays_zip(
            states, build_node_paths(parents, states, initial_paths, concat)
        )

    for parents, actual in zip(
        forests, apply(build_states_and_paths, forests, pa.list_(pa.int64()))
    ):
        assert [tuple(node.values()) for node in actual] == [
            trace_to_root(parents, n) for n in range(len(parents))
        ]
