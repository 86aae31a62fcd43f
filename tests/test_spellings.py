"""Test date format inference against a reference greedy set cover that tries every format."""

import calendar
import random
import re
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import explode, lit, split

from sheetmill.functions.dates import birth_date
from sheetmill.learning.spellings import induce_date_spellings
from sheetmill.plans.filling.values import fill_requested_forms
from sheetmill.sinks.tables import read_table
from sheetmill.sources.tables import SCHEMAS
from tests.support import (
    add_rows,
    assert_matches_sql,
    make_card_config_tables,
    make_form,
    make_roster_rows,
    make_roster,
    collect_sorted_rows,
    stems,
)

STANDARD_DATE_FORMATS = [
    "d/M/y",
    "M/d/y",
    "d-M-y",
    "M-d-y",
    "d.M.y",
    "y-M-d",
    "y/M/d",
    "d N y",
    "N d, y",
]
SEPARATORS = [("", ""), *product(["/", "-", " ", ":", ", ", "年$\\"], repeat=2)]
MONTHS = {
    name.lower()[:length]: month_no
    for month_no, name in enumerate(calendar.month_name)
    for length in (3, 9)
}


def reference_parse_date(date_format: str, text: str) -> date | None:
    width = "{2}" if re.match("[dMNy]{3}", date_format) else "{1,2}"
    token_patterns = {
        "d": f"(?P<d>[0-9]{width})",
        "M": f"(?P<m>[0-9]{width})",
        "N": "(?P<m>[A-Za-z]+)",
        "y": "(?P<y>[0-9]{4})",
        "yy": "(?P<y>[0-9]{2})",
        "HH": "([01][0-9]|2[0-3])",
        "mm": "[0-5][0-9]",
        "ss": "[0-5][0-9]",
    }
    tokens = re.findall("yy|HH|mm|ss|.", date_format)
    if not (
        match := re.fullmatch(
            "".join(token_patterns.get(t, re.escape(t)) for t in tokens), text
        )
    ):
        return None
    year = int(match["y"]) if "y" in tokens else 1930 + (int(match["y"]) - 30) % 100
    try:
        return date(
            year, MONTHS.get(match["m"].lower()) or int(match["m"]), int(match["d"])
        )
    except ValueError:
        return None


def find_matching_formats(text: str) -> set[tuple[int, str]]:
    candidate_formats = (
        (order_no, f"{first}{left}{second}{right}{third}{time}")
        for left, right in SEPARATORS
        if left in text and right in text
        for month, year, time in product("MN", ("y", "yy"), ("", " HH:mm", " HH:mm:ss"))
        for order_no, (first, second, third) in enumerate(
            [("d", month, year), (month, "d", year), (year, month, "d")]
        )
    )
    return {
        candidate
        for candidate in candidate_formats
        if reference_parse_date(candidate[1], text)
    }


def reference_format_cover(texts: list[str]) -> list[tuple]:
    uncovered = [
        find_matching_formats(text)
        for text in (cell.strip() for cell in texts if cell not in (None, "N/A"))
        if text
        and not any(reference_parse_date(fmt, text) for fmt in STANDARD_DATE_FORMATS)
    ]
    selected = []
    while counts := Counter(fmt for formats in uncovered for fmt in formats):
        best = min(counts, key=lambda fmt: (-counts[fmt], fmt))
        uncovered = [formats for formats in uncovered if best not in formats]
        selected.append((len(selected) + 1, best[1], counts[best], len(uncovered)))
    return selected


def random_date_string(rng: random.Random) -> str:
    day_month_values = [
        "01",
        "02",
        "07",
        "12",
        "13",
        "29",
        "30",
        "31",
        "3",
        "00",
        "Feb",
        "JUNE",
        "Sept",
    ]
    parts = [
        *rng.choices(day_month_values, k=2),
        rng.choice(["04", "11", "99", "2004", "1900", "0000"]),
    ]
    first, second, third = parts if rng.random() < 0.7 else parts[::-1]
    left, right = rng.choice([*SEPARATORS[:2], rng.choice(SEPARATORS)])
    time = rng.choice(["", "", "", " 23:59", " 00:00:59", " 24:00", "\xa0"])
    return f"{first}{left}{second}{right}{third}{time}"


def write_birth_date_rosters(data_dir, dates_by_host: dict[int, list]) -> str:
    rows = [
        row
        for host_id, texts in dates_by_host.items()
        for line_no, text in enumerate(texts)
        for row in make_roster_rows(host_id, {line_no: "a"}, date_of_birth=text)
    ]
    orphan_rows = make_roster_rows(99, {1: "a"}, date_of_birth="1/2/03")
    rosters = [
        make_roster(host_id, "dated", host_id=host_id) for host_id in dates_by_host
    ]
    return add_rows(
        data_dir, rosters=rosters, roster_rows=rows + rows[::5] + orphan_rows
    )


def test_inferred_formats_match_reference_greedy_set_cover(spark, data_dir):
    rng = random.Random(41)
    dates_by_host = {
        host_id: [random_date_string(rng) for _ in range(10**host_id)]
        for host_id in range(4)
    }
    dates_by_host |= {
        4: ["unknown", "N/A", " ", None, "13/06/2007"],
        5: ["1/2/03", "1/2/03 ", "soon"],
    }
    actual_df = induce_date_spellings(
        spark, write_birth_date_rosters(data_dir, dates_by_host)
    )
    expected = [
        (host_id, *choice)
        for host_id, texts in dates_by_host.items()
        for choice in reference_format_cover(texts)
    ]
    assert len(expected) > 80 and sorted(collect_sorted_rows(actual_df)) == expected
    empty_tables = dict.fromkeys(SCHEMAS.keys() - {"rosters", "roster_rows"}, [])
    assert_matches_sql(
        actual_df.toArrow(), induce_date_spellings, add_rows(data_dir, **empty_tables)
    )


def test_known_formats_are_inferred_and_applied_per_host(spark, data_dir, out):
    dates_by_host = {
        1: ["12/25/07", "1/2/03", "19990613", "5-Mar-29 08:15", "31/31/31"],
        2: ["25/12/07", "1/2/03", "13/06/2007"],
        3: ["unknown", "unknown"],
    }
    input_dir = write_birth_date_rosters(data_dir, dates_by_host)
    induce_date_spellings(spark, input_dir, out)
    assert collect_sorted_rows(read_table(spark, out / "proposals")) == [
        (1, ["M/d/yy", "d-N-yy HH:mm", "yMd"]),
        (2, ["d/M/yy"]),
    ]
    assert collect_sorted_rows(read_table(spark, out / "unreadable")) == [
        (1, "31/31/31", 1),
        (3, "unknown", 2),
    ]

    dated_form_tables = {
        "forms": [make_form("dated", 1, 1)],
        "form_stems": stems("dated", dob="Born"),
    }
    add_rows(data_dir, **make_card_config_tables() | dated_form_tables)
    values_df = fill_requested_forms(spark, input_dir, spellings_dir=out)
    assert [
        row[2]
        for row in collect_sorted_rows(values_df, "roster_id", "sheet_no", "value")
    ] == [
        "07/12/25",
        "03/01/02",
        "99/06/13",
        "29/03/05",
        "",
        "07/12/25",
        "03/02/01",
        "07/06/13",
        "",
        "",
    ]


@pytest.mark.parametrize(
    "spelling", ["yMd", "dNyy", "Mdyy HH:mm:ss", "yy/N/d", "d年$\\M:y"]
)
def test_proposed_format_passed_explicitly_matches_reference_parser(spark, spelling):
    rng = random.Random(42)
    texts = [random_date_string(rng) for _ in range(3000)] + ["1年$\\2:2004"]
    texts_df = spark.range(1).select(
        explode(split(lit("|".join(texts)), "[|]")).alias("text")
    )
    actual = [
        row[0] for row in texts_df.select(birth_date("text", [spelling])).collect()
    ]
    assert any(actual) and actual == [
        reference_parse_date(spelling, text.strip()) for text in texts
    ]
