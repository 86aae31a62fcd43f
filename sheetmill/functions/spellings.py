"""Infer the date formats that match a string, without a predefined list of formats.

A format has a day ``d``, a month ``M`` or its English name ``N``, and a year ``y`` or ``yy``, in one
of ``DATE_PART_ORDERS``. The two separators may contain anything but ASCII letters and digits. Without
separators, day and month must have two digits. A format may end in `` HH:mm`` or `` HH:mm:ss``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    try_make_timestamp_ntz,
    when,
)

# Supported orderings of day, month and year, highest priority first.
DATE_PART_ORDERS = ("dMy", "Mdy", "yMd")
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_TIME_PATTERN = "( (?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"


def infer_date_formats(text: Column) -> Column:
    """Return an (``order_no``, ``spelling``, ``date``) struct per format that fully parses ``text``.

    Separators and field widths are taken from the text, so at most one format matches per ordering.
    """
    parts_by_order = (
        coalesce(
            _extract_date_parts(text, i, "([^0-9A-Za-z]++)", "1,2"),
            _extract_date_parts(text, i, "()", "2"),
        )
        for i in range(len(DATE_PART_ORDERS))
    )
    candidates = transform(
        array_compact(array(*parts_by_order)), _build_parse_candidate
    )
    return F.filter(candidates, lambda candidate: candidate["date"].isNotNull())


def parse_date_with_formats(text: Column, formats: Column) -> Column:
    """Parse ``text`` with the first match in the per-row ``formats``, or return null if none."""

    def rank_candidate(candidate: Column) -> Column:
        rank = array_position(formats, candidate["spelling"])
        return when(rank > 0, struct(rank, candidate["date"].alias("date")))

    return array_min(transform(infer_date_formats(text), rank_candidate))["date"]


def _extract_date_parts(
    text: Column, order_no: int, separator: str, n_digits: str
) -> Column:
    """Extract the date parts and inferred format, or return null if ``text`` does not match."""
    number_pattern = f"[0-9]{{{n_digits}}}"
    part_patterns = {
        "d": f"({number_pattern})",
        "M": f"({number_pattern}|[A-Za-z]++)",
        "y": "([0-9]{4}|[0-9]{2})",
    }
    pattern = rf"\A{separator.join(map(part_patterns.get, DATE_PART_ORDERS[order_no]))}{_TIME_PATTERN}\z"
    first, left_sep, second, right_sep, third, time = (
        regexp_extract(text, pattern, group) for group in range(1, 7)
    )
    parts = dict(zip(DATE_PART_ORDERS[order_no], (first, second, third)))
    format_tokens = {
        "d": lit("d"),
        "M": when(parts["M"] < "A", "M").otherwise("N"),
        "y": when(length(parts["y"]) == 4, "y").otherwise("yy"),
    }
    first, second, third = map(format_tokens.get, DATE_PART_ORDERS[order_no])
    time_format = left(lit(" HH:mm:ss"), length(time))
    parts_struct = struct(
        lit(order_no).alias("order_no"),
        concat(first, left_sep, second, right_sep, third, time_format).alias(
            "spelling"
        ),
        *(
            parts[letter].alias(name)
            for letter, name in zip("dMy", ("day", "month", "year"))
        ),
    )
    return when(text.rlike(pattern), parts_struct)


def _build_parse_candidate(cut: Column) -> Column:
    month_names = lit([variant for name in MONTH_NAMES for variant in (name, name[:3])])
    month_from_name = (array_position(month_names, lower(cut["month"])) + 1) / 2
    day = cut["day"].cast("int")
    month = coalesce(cut["month"].try_cast("int"), month_from_name.cast("int"))
    year = cut["year"].cast("int")
    year += when(length(cut["year"]) == 4, 0).when(year < 30, 2000).otherwise(1900)
    is_in_range = (year > 0) & month.between(1, 12) & day.between(1, 31)
    timestamp = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return struct(
        cut["order_no"].alias("order_no"),
        cut["spelling"].alias("spelling"),
        when(is_in_range, timestamp.cast("date")).alias("date"),
    )
