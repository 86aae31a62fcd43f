"""Missing-value and whitespace normalization shared by the other text functions."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    isnotnull,
    lit,
    ltrim,
    regexp_replace,
    translate,
    trim,
    when,
)

# Placeholders that spreadsheets and exports use for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace characters. Spark's trim() only strips the ASCII space by default.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)


def is_missing_marker(
    col_name: str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return whether the column exactly matches a missing-value marker, or null if it is null."""
    # Use a single SQL expression, since one JVM call per marker per column adds up.
    if markers == MISSING_MARKERS:
        return expr(f"`{col_name}` IN {MISSING_MARKERS}")
    return when(isnotnull(col_name), col(col_name).isin(*markers))


def normalize_cell(col_name: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace nulls and missing-value markers in the column with ``''`` for use in forms."""
    return when(~is_missing_marker(col_name, markers), col(col_name)).otherwise("")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def single_spaced(text: Column | str) -> Column:
    """Trim ``text`` and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, r"[\p{IsWhite_Space}\x1c-\x1f]+", " "))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
