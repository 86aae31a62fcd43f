"""Build file paths from column values, preventing path traversal out of the output directory."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    sha2,
    url_encode,
    when,
)

MAX_SEGMENT_CHARS = 255
_DIGEST_CHARS = 64


def path_segment(name: Column) -> Column:
    """Encode ``name`` as a single path segment that is unique for each distinct value.

    Separators are percent-encoded, as is a leading dot or underscore, which could refer to a parent
    directory or hide the file from Spark. Overlong names are truncated to their suffix and prefixed
    with a hash of the full name.
    """
    name = name.cast("string")
    encoded = replace(url_encode(name), lit("*"), lit("%2A"))
    encoded = regexp_replace(regexp_replace(encoded, r"^\.", "%2E"), "^_", "%5F")
    suffix = right(encoded, lit(MAX_SEGMENT_CHARS - _DIGEST_CHARS - 1))
    return (
        when(name == "", "%")
        .when(
            length(encoded) > MAX_SEGMENT_CHARS, concat_ws("~", sha2(name, 256), suffix)
        )
        .otherwise(encoded)
    )


def build_relative_path(*col_names: str) -> Column:
    """Build a relative path with one encoded segment per column in ``col_names``."""
    return concat_ws("/", *(path_segment(col(name)) for name in col_names))
