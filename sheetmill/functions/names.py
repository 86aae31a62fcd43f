"""Parse personal names, which exports format as either "Last, First" or "First Last"."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from sheetmill.functions.text import single_spaced, trimmed


def display_name(name: Column) -> Column:
    """Return the name in "First Last" order. Names without a comma are returned unchanged."""
    reordered = concat_ws(" ", _after_comma(name), _before_comma(name))
    return when(name.contains(","), reordered).otherwise(name)


def last_name(name: Column) -> Column:
    """Return the text before the first comma, or the last word if there is no comma."""
    last_word = substring_index(trimmed(name), " ", -1)
    return when(name.contains(","), _before_comma(name)).otherwise(last_word)


def first_name(name: Column) -> Column:
    """Return the text after the first comma, or all but the last word if there is no comma."""
    leading_words = regexp_extract(trimmed(name), r"(?s)\A(.*) ", 1)
    return when(name.contains(","), _after_comma(name)).otherwise(leading_words)


def name_key(name: Column) -> Column:
    """Normalize the name's order, case and whitespace for matching. Return null if it is blank."""
    return nullif(lower(single_spaced(display_name(name))), lit(""))


def _before_comma(name: Column) -> Column:
    return trimmed(substring_index(name, ",", 1))


def _after_comma(name: Column) -> Column:
    """Return the text after the first comma, up to any second one, to drop suffixes like ", Jr"."""
    return trimmed(substring_index(substring_index(name, ",", 2), ",", -1))
