"""Parse the text of a CSV export into records and fields.

Spark's CSV source applies one header to all the files it reads and silently repairs malformed
records. Exports each have their own header, may arrive as column values, and must be rejected
entirely if malformed, so they are parsed with these expressions instead.

Fields are delimited by commas, and lines by LF, CRLF or CR. A field that starts with a quote is
quoted up to the next unescaped quote, with ``""`` as the escape; any other quote is literal. Blank
lines and a byte order mark are skipped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    transform,
    when,
)

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_VALUE = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}(?![ \t]*+\z)({_VALUE}(?:,{_VALUE})*+)(?:[\r\n]|\z)"


def is_blank_csv(text: Column) -> Column:
    return text.rlike(_anchor_pattern(r"[ \t\r\n]*+"))


def has_balanced_quotes(text: Column) -> Column:
    return text.rlike(_anchor_pattern(rf"{_VALUE}(?:[,\r\n]{_VALUE})*+"))


def fits_column_count(text: Column, max_fields: Column) -> Column:
    """Return whether quotes are balanced and no record has more than ``max_fields`` fields."""
    record_pattern = rf"{_VALUE}(?:,{_VALUE}){{0,%1$d}}+"
    return rlike(
        text,
        format_string(
            _anchor_pattern(rf"{record_pattern}(?:[\r\n]{record_pattern})*+"),
            max_fields - 1,
        ),
    )


def records(text: Column) -> Column:
    """Split the text into raw records in file order, starting with the header."""
    return regexp_extract_all(text, lit(_NEXT_RECORD))


def extract_first_record(text: Column) -> Column:
    """Return the first raw record, or ``''`` if there is none or it has an unclosed quote."""
    return regexp_extract(text, _NEXT_RECORD, 1)


def header_names(text: Column) -> Column:
    return transform(split_raw_fields(extract_first_record(text)), unquoted)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_VALUE}),"))


def unquoted(value: Column) -> Column:
    """Unquote a raw field. Any text after the closing quote is appended unchanged."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(value, pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(value, pattern, 2)
    return when(value.startswith('"'), concat(unescaped, suffix)).otherwise(value)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{_BYTE_ORDER_MARK}{pattern}\z"
