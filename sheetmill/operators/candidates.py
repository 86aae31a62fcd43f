"""Candidates and the attributes printed for them on forms.

A candidate is one line of one roster. Rows with the same roster and line are exact duplicates.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, elt, expr, struct, when

from sheetmill.execution import with_columns_no_inline, repartition_if_small
from sheetmill.functions.contacts import format_address
from sheetmill.functions.dates import (
    DATE_FORMATS,
    birth_date,
    split_date_parts,
    format_iso_date,
)
from sheetmill.functions.names import display_name, first_name, last_name
from sheetmill.functions.text import normalize_cell

CANDIDATE_KEY = ("roster_id", "line_no")
STORED_NUMBERING_COLUMNS = ("block", "candidate_no", "roster_total")
DEFAULT_PROVINCE = "ON"

# Maps each printed field to its source column in roster_rows.
STORED_COLUMNS = {
    "name_raw": "attendee_name",
    "dob_raw": "date_of_birth",
    "street": "street",
    "city": "city",
    "prov": "province",
    "postal": "postal_code",
    "email": "email",
    "phone": "attendee_phone",
}
# Columns that every export should include and populate. Province is excluded as it has a default.
PII_COLUMNS = [source for name, source in STORED_COLUMNS.items() if name != "prov"]

# Attributes a layout can print. Layouts may declare others, such as "apt", which are never written.
ATTRIBUTES = (
    "name_raw",
    "name",
    "last",
    "first",
    "street",
    "city",
    "prov",
    "postal",
    "address",
    "email",
    "phone",
    "dd",
    "mm",
    "yyyy",
    "yy",
    "dob",
    "number",
)
ATTRIBUTE_SOURCES = (
    "candidate_no",
    "name_raw",
    "born",
    "street",
    "city",
    "prov",
    "postal",
    "email",
    "phone",
)


def with_non_null_key(df: DataFrame) -> DataFrame:
    """Filter out null candidate keys so that the optimizer knows the key is non-null.

    Otherwise, joins infer these filters on only one branch of a shared plan, which prevents Spark
    from reusing the same exchange across branches.
    """
    return df.filter("roster_id IS NOT NULL AND line_no IS NOT NULL")


def deduplicate_candidates(roster_rows: DataFrame, **columns: Column) -> DataFrame:
    """Return one row per candidate, with only its key and ``columns`` to minimize shuffle size."""
    projection = struct(*(column.alias(name) for name, column in columns.items()))
    projected = with_columns_no_inline(
        repartition_if_small(with_non_null_key(roster_rows)), wanted=projection
    )
    return projected.select(*CANDIDATE_KEY, "wanted.*").distinct()


def get_line_columns(roster_rows: DataFrame) -> list[str]:
    """Return the names of the key and stored numbering columns present in ``roster_rows``."""
    return [
        name
        for name in (*CANDIDATE_KEY, *STORED_NUMBERING_COLUMNS)
        if name in roster_rows.columns
    ]


def select_printed_columns(roster_rows: DataFrame, *names: str) -> DataFrame:
    """Select the candidate key and the named printed fields (all by default), normalized."""
    columns = (
        normalize_cell(STORED_COLUMNS[name]).alias(name)
        for name in names or STORED_COLUMNS
    )
    return roster_rows.select(*CANDIDATE_KEY, *columns)


def with_default_province(
    candidates: DataFrame, default: Column | str = DEFAULT_PROVINCE
) -> DataFrame:
    """Set ``prov`` to ``default`` where the export has no province column. Blanks stay blank."""
    province = when(col("has_province"), col("prov")).otherwise(default)
    return candidates.withColumn("prov", province)


def with_birth_text(candidates: DataFrame) -> DataFrame:
    """Add the default ``birth_date_text`` as ``born``, unless that column already exists."""
    if "born" in candidates.columns:
        return candidates
    return candidates.withColumn("born", birth_date_text())


def birth_date_text(extra_formats: Sequence[str] = ()) -> Column:
    """Return the birth date string that ``attribute_value`` splits into date parts.

    The standard date formats are tried before ``extra_formats``.
    """
    return _format_birth_date((*DATE_FORMATS, *extra_formats))


def attribute_value(
    attr_no: Column, get_column: Callable[[str], Column] = col
) -> Column:
    """Return the candidate's attribute at 1-based position ``attr_no`` in ``ATTRIBUTES``.

    ``get_column`` resolves the names in ``ATTRIBUTE_SOURCES``. Only the requested attribute is
    evaluated, which saves work because no form prints more than about half of them.
    """
    name = get_column("name_raw")
    derived = {
        "name": display_name(name),
        "last": last_name(name),
        "first": first_name(name),
        "address": format_address(
            get_column("street"), get_column("city"), get_column("postal")
        ),
        "number": get_column("candidate_no").cast("string"),
        **split_date_parts(get_column("born")),
    }
    return elt(
        attr_no,
        *(
            derived[attr] if attr in derived else get_column(attr)
            for attr in ATTRIBUTES
        ),
    )


def attribute_position(attr_col: str) -> Column:
    """Return the 1-based position of ``attr_col``'s value in ``ATTRIBUTES``, or null if absent."""
    return expr(f"nullif(find_in_set({attr_col}, '{','.join(ATTRIBUTES)}'), 0)")


@cache
def _format_birth_date(spellings: tuple[str, ...]) -> Column:
    return format_iso_date(birth_date("dob_raw", spellings))
