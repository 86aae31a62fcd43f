"""Data quality profiles that find roster values that would print incorrectly or not at all."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from sheetmill.execution import join_skewed
from sheetmill.functions.contacts import format_address, email_key, phone_key
from sheetmill.functions.dates import birth_date, classify_date_parse
from sheetmill.functions.names import display_name, first_name, last_name
from sheetmill.functions.text import (
    ascii_lower,
    normalize_cell,
    is_blank,
    is_missing_marker,
    trimmed,
)
from sheetmill.operators.candidates import (
    CANDIDATE_KEY,
    PII_COLUMNS,
    deduplicate_candidates,
    select_printed_columns,
)
from sheetmill.sources.tables import Tables
from sheetmill.sources.uploads import HEADER_NAMES

DATE_PARSE_CATEGORIES = (
    "blank",
    "unreadable",
    "day_first",
    "month_first",
    "ambiguous",
    "plain",
)
QUANTILES_PER_MILLE = (500, 900, 990, 999)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers in each host's exports, flagging near misses that would print as blanks.

    ``kind`` is ``read`` if forms use the header, ``near_miss`` if it matches an expected header
    only after ignoring case and non-letters, or ``unused``. ``meant`` is the expected header.
    """
    headers = (
        Tables(spark, data_dir)
        .rosters.groupBy("host_id", "header_names")
        .agg(
            count("*").alias("n_rosters"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
    )
    exploded_headers = headers.selectExpr(
        "*", "explode(array_distinct(header_names)) AS header_name"
    )
    is_duplicate = (
        "size(header_names) - size(array_remove(header_names, header_name)) > 1"
    )
    header_usage = (
        exploded_headers.filter("header_name IS NOT NULL")
        .groupBy("host_id", "header_name")
        .agg(
            F.sum("n_rosters").alias("n_rosters"),
            expr(f"sum(if({is_duplicate}, n_rosters, 0))").alias("n_repeating"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    name = col("header_name")
    matching_headers = F.filter(
        lit(list(HEADER_NAMES.values())),
        lambda expected: _normalize_name(expected) == _normalize_name(name),
    )
    return header_usage.withColumn("meant", get(matching_headers, 0)).selectExpr(
        "host_id",
        "header_name",
        """CASE WHEN meant IS NULL THEN 'unused' WHEN meant = header_name THEN 'read'
           ELSE 'near_miss' END AS kind""",
        "meant",
        "n_rosters",
        "n_repeating",
        "first_seen",
        "last_seen",
    )


def cell_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, missing-marker, blank and filled values per host and printed column.

    Also reports how many filled values are padded, and the maximum length of a filled value.
    """
    tables = Tables(spark, data_dir)
    # Reduce each string to a kind code and a length to keep the deduplication shuffle small.
    null_kind, marker_kind, blank_kind, padded_kind, clean_kind = range(5)

    def profile_cell(column: str) -> Column:
        value = col(column)
        kind = (
            when(value.isNull(), null_kind)
            .when(is_missing_marker(column), marker_kind)
            .when(is_blank(value), blank_kind)
            .when(trimmed(value) != value, padded_kind)
            .otherwise(clean_kind)
        )
        return struct(kind.alias("kind"), length(value).alias("n_chars"))

    candidates = deduplicate_candidates(
        tables.roster_rows, **{name: profile_cell(name) for name in PII_COLUMNS}
    )
    candidates_with_host = candidates.join(
        tables.rosters.select("roster_id", "host_id"), "roster_id"
    )
    cells = candidates_with_host.unpivot("host_id", PII_COLUMNS, "column_name", "cell")
    kind = col("cell.kind")
    is_filled = kind.isin(padded_kind, clean_kind)
    return cells.groupBy("host_id", "column_name").agg(
        count_if(kind == null_kind).alias("n_null"),
        count_if(kind == marker_kind).alias("n_marker"),
        count_if(kind == blank_kind).alias("n_blank"),
        count_if(is_filled).alias("n_filled"),
        count_if(kind == padded_kind).alias("n_padded"),
        F.max(when(is_filled, col("cell.n_chars"))).alias("max_chars"),
    )


def birth_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each roster's birth dates that are blank, unparseable, ambiguous or safe to parse."""
    counts = (
        count_if(col("reading") == category).alias(f"n_{category}")
        for category in DATE_PARSE_CATEGORIES
    )
    return (
        _classify_dates(Tables(spark, data_dir).roster_rows)
        .groupBy("roster_id")
        .agg(*counts)
    )


def swapped_birth_dates(
    spark: SparkSession, data_dir: str, min_evidence: int = 2
) -> DataFrame:
    """Find candidates whose birth date probably prints with day and month swapped.

    Returns the ambiguous dates in month-first rosters. A roster is month-first if at least
    ``min_evidence`` of its dates parse only as month-first, and fewer parse only as day-first.
    """
    dates = _classify_dates(Tables(spark, data_dir).roster_rows)
    format_counts = dates.groupBy("roster_id").agg(
        expr("count_if(reading = 'month_first') AS n_month_first"),
        expr("count_if(reading = 'day_first') AS n_day_first"),
    )
    month_first_rosters = format_counts.filter(
        f"n_month_first >= {min_evidence:d} AND n_month_first > n_day_first"
    )
    likely_swapped = join_skewed(
        dates.filter("reading = 'ambiguous'"), month_first_rosters, ["roster_id"]
    )
    return likely_swapped.selectExpr(
        *CANDIDATE_KEY,
        "birth_date AS printed_date",
        "make_date(year(birth_date), day(birth_date), month(birth_date)) AS likely_date",
        "n_month_first",
        "n_day_first",
    )


def approx_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length quantiles of printed values so that form designers can size the boxes.

    Lengths have low cardinality, so a full histogram is as small as a sketch would be and gives
    exact quantiles.
    """
    name = col("name_raw")
    printed_values = {
        "name": display_name(name),
        "last": last_name(name),
        "first": first_name(name),
        "address": format_address("street", "city", "postal"),
        **{attr: col(attr) for attr in ("street", "city", "postal", "email", "phone")},
    }
    lengths = deduplicate_candidates(
        select_printed_columns(Tables(spark, data_dir).roster_rows),
        **{attr: length(value) for attr, value in printed_values.items()},
    )
    unpivoted_lengths = lengths.unpivot([], list(printed_values), "attr", "n_chars")
    histogram = unpivoted_lengths.groupBy("attr", "n_chars").count()
    attr_window = Window.partitionBy("attr")
    cumulative = histogram.filter("n_chars > 0").withColumns(
        {
            "n_no_longer": F.sum("count").over(attr_window.orderBy("n_chars")),
            "n_values": F.sum("count").over(attr_window),
            "max_chars": F.max("n_chars").over(attr_window),
        }
    )
    return (
        cumulative.withColumn("per_mille", explode(lit(list(QUANTILES_PER_MILLE))))
        .filter("n_no_longer * 1000 >= n_values * per_mille")
        .groupBy("attr", "per_mille", "n_values", "max_chars")
        .agg(F.min("n_chars").alias("n_chars"))
    )


def frequent_contact_values(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.001,
    min_candidates: int = 5,
) -> DataFrame:
    """Find placeholder email addresses, phone numbers and birth dates shared by many candidates.

    A value is reported if it occurs at least ``min_candidates`` times and makes up at least
    ``min_share`` of the non-null values of its kind (``n_known``). The counts are exact.
    """
    normalized_cols = {
        "email": email_key(normalize_cell("email")),
        "phone": phone_key(normalize_cell("attendee_phone")),
        "birth_date": birth_date("date_of_birth").cast("string"),
    }
    candidates = deduplicate_candidates(
        Tables(spark, data_dir).roster_rows, **normalized_cols
    )
    values = candidates.unpivot([], list(normalized_cols), "kind", "value").filter(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy("kind", "value").agg(count("*").alias("n_estimated"))
    totals_by_kind = values.groupBy("kind").agg(count("*").alias("n_known"))
    threshold = greatest(col("n_known") * min_share, lit(min_candidates))
    return (
        value_counts.join(broadcast(totals_by_kind), "kind")
        .filter(col("n_estimated") >= threshold)
        .select("kind", "value", "n_known", "n_estimated")
    )


def _normalize_name(name: Column) -> Column:
    return ascii_lower(regexp_replace(name, "[^A-Za-z]+", ""))


def _classify_dates(roster_rows: DataFrame) -> DataFrame:
    candidates = deduplicate_candidates(
        roster_rows,
        written=normalize_cell("date_of_birth"),
        birth_date=birth_date("date_of_birth"),
    )
    return candidates.withColumn(
        "reading", classify_date_parse(col("written"), col("birth_date"))
    )
