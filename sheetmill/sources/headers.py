"""Standard export header names and header alias resolution.

``header_names`` maps a standard name to a user-defined alias, such as ``{"E-mail": "Email"}``. The
alias is only used when an export lacks the standard name.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_contains, array_position, when

HeaderNames = Mapping[str, str]

# Maps each text column of roster_rows to its header name in an export.
EXPORT_HEADER = {
    "calendar_name": "CalendarName",
    "supervisor": "Supervisor",
    "event_status": "EventStatus",
    "text_box4": "textBox4",
    "text_box12": "textBox12",
    "alert": "Alert",
    "service_row_number": "ServiceRowNumber",
    "attendee_name": "AttendeeName",
    "attendee_phone": "AttendeePhone",
    "date_of_birth": "DateOfBirth",
    "email": "E-mail",
    "street": "Street",
    "city": "City",
    "state_provicne": "State/Provicne",
    "postal_code": "PostalCode",
    "province": "Province",
}
_COLUMN_BY_HEADER = {name: column for column, name in EXPORT_HEADER.items()}


def header_index(name: str, header_names: HeaderNames | None = None) -> Column:
    """Return the first 0-based index of ``name`` (or its alias) in ``header``, or -1 if absent."""
    position = array_position("header", name)
    if alias := validate_header_names(header_names).get(name):
        position = when(position > 0, position).otherwise(
            array_position("header", alias)
        )
    return position.cast("int") - 1


def uses_header_alias(name: str, alias: str) -> Column:
    """Return whether a roster's ``header_names`` contain the alias but not the standard name."""
    names = array_compact("header_names")
    return array_contains(names, alias) & ~array_contains(names, name)


def get_stored_column(name: str) -> str:
    """Return the roster_rows column for a header name. Only ``EXPORT_HEADER`` names are loaded."""
    if name not in _COLUMN_BY_HEADER:
        raise ValueError(
            f"roster_rows has no column {name!r}; give such names when loading"
        )
    return _COLUMN_BY_HEADER[name]


def validate_header_names(header_names: HeaderNames | None) -> HeaderNames:
    if unknown := sorted((header_names or {}).keys() - _COLUMN_BY_HEADER.keys()):
        raise ValueError(f"no standard header name: {unknown}")
    return header_names or {}
