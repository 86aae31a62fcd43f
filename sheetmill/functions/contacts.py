"""Formatting and normalization of postal addresses, email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    upper,
    when,
)

from sheetmill.functions.text import trimmed

MIN_PHONE_DIGITS = 7


def format_address(
    street: Column | str, city: Column | str, postal: Column | str
) -> Column:
    """Format as ``street, city postal``, stripping leading and trailing separators."""
    return btrim(concat(street, lit(", "), city, lit(" "), postal), lit(", "))


def email_key(email: Column) -> Column:
    """Return the trimmed, lowercased email address, or null if it has no ``@``."""
    return when(email.contains("@"), lower(trimmed(email)))


def phone_key(phone: Column) -> Column:
    """Return the phone number's digits, or null if there are fewer than ``MIN_PHONE_DIGITS``."""
    digits = array_join(regexp_extract_all(phone, lit("[0-9]+"), 0), "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def postal_key(postal: Column) -> Column:
    """Return the postal code's ASCII letters and digits in uppercase, or null if it has none."""
    return nullif(upper(regexp_replace(postal, "[^A-Za-z0-9]+", "")), lit(""))
