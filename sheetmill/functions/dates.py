"""Birth dates: reading the spellings that exports use, and cutting them into printed pieces."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    timestamp_micros,
    trunc,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

from sheetmill.functions.text import trimmed

# The standard spellings, most preferred first.
DATE_FORMATS = (
    "d/M/yyyy",
    "M/d/yyyy",
    "d-M-yyyy",
    "M-d-yyyy",
    "d.M.yyyy",
    "yyyy-M-d",
    "yyyy/M/d",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)

# What each part of a spelling looks like. A time of day is checked and then ignored.
_DATE_PART_PATTERNS = {
    "d": "(?<day>0?[1-9]|[12][0-9]|3[01])",
    "dd": "(?<day>0[1-9]|[12][0-9]|3[01])",
    "M": "(?<month>0?[1-9]|1[0-2])",
    "MM": "(?<month>0[1-9]|1[0-2])",
    "MMM": "(?<month>[A-Za-z]{3})",
    "MMMM": "(?<month>[A-Za-z]{3,9})",
    "y": "(?<year>(?!0000)[0-9]{4})",
    "yy": "(?<year>[0-9]{2})",
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "T": "T",
}
_YEAR_LAST_DATE_PATTERN = r"\A([0-9]{1,2})([/-])[0-9]{1,2}\2[0-9]{4}\z"


def birth_date(
    written: Column | str, spellings: Sequence[str] = DATE_FORMATS
) -> Column:
    """The date in the first spelling that gives a real one; null, never an error, if none does.

    A spelling has one day (``d``, ``dd``), month (``M`` to ``MMMM``, or ``N`` for either name) and
    year (``y``, ``yyyy``, or ``yy`` for 1930 to 2029), and may have a time (``H``, ``HH``, ``mm``,
    ``ss``). Any other is refused. Without separators, day and month take two digits. The parser
    sees only text of the right shape, as each failure costs it an exception.
    """
    text = trimmed(written)
    named = (
        spelling.replace("N", month)
        for spelling in spellings
        for month in ("MMM", "MMMM")
    )
    return coalesce(
        *(_try_parse_date(text, spelling) for spelling in dict.fromkeys(named))
    )


def format_iso_date(date: Column) -> Column:
    """The date as ``yyyy-mm-dd``, or ``''`` if there is none."""
    return coalesce(date.cast("string"), lit(""))


def split_date_parts(iso: Column) -> dict[str, Column]:
    """The printed pieces of an ``iso_text``: ``dd``, ``mm``, ``yyyy``, ``yy`` and ``dob``."""
    return {
        "dd": substring(iso, 9, 2),
        "mm": substring(iso, 6, 2),
        "yyyy": substring(iso, 1, 4),
        "yy": substring(iso, 3, 2),
        "dob": replace(substring(iso, 3, 8), lit("-"), lit("/")),
    }


def classify_date_parse(written: Column, date: Column) -> Column:
    """How safely the cell ``written`` was read as ``date``.

    Two numbers before the year are ``day_first`` or ``month_first`` if only one can be the month,
    and ``ambiguous`` if exchanging them gives another date. Every other date is ``plain``, and a
    cell without one is ``blank`` or ``unreadable``.
    """
    text = trimmed(written)
    first = regexp_extract(text, _YEAR_LAST_DATE_PATTERN, 1).try_cast("int")
    day, month = F.day(date), F.month(date)
    return (
        when(text == "", "blank")
        .when(date.isNull(), "unreadable")
        .when(first.isNull() | (day == month), "plain")
        .when(day <= 12, "ambiguous")
        .when(first == day, "day_first")
        .otherwise("month_first")
    )


def utc_month(timestamp: Column | str) -> Column:
    """The first day of the UTC month, whatever the session's time zone."""
    days = floor(unix_seconds(timestamp) / 86_400).cast("int")
    return trunc(date_from_unix_date(days), "month")


def hours_after(timestamp: Column | str, hours: int) -> Column:
    """Elapsed hours, which a change of clocks in the session's time zone does not stretch."""
    return timestamp_micros(unix_micros(timestamp) + hours * 3_600_000_000)


def _try_parse_date(text: Column, spelling: str) -> Column:
    parts = [run[0] for run in re.finditer(r"(?s)([A-Za-z])\1*|.", spelling)]
    named = [part for part in parts if part.isascii() and part.isalpha()]
    date_parts = sorted(part for part in named if part[0] in "Mdy")
    if not _DATE_PART_PATTERNS.keys() >= set(named) or [
        part[0] for part in date_parts
    ] != list("Mdy"):
        raise ValueError(f"{spelling!r} is no usable date spelling")
    if len(re.findall("[Mdy]+", spelling)) == 1:
        parts = [part * 2 if part in ("d", "M") else part for part in parts]
    shape = rf"\A{''.join(_DATE_PART_PATTERNS.get(part, re.escape(part)) for part in parts)}\z"
    if spelling in DATE_FORMATS:
        return when(text.rlike(shape), try_to_date(text, spelling))

    month, _, year = date_parts
    plain = regexp_replace(text, shape, "${year} ${month} ${day}")
    if year == "yy":
        plain = concat(when(plain < "30", "20").otherwise("19"), plain)
    return when(text.rlike(shape), try_to_date(plain, f"yyyy {month} d"))
