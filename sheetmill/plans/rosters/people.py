"""Entity resolution for people, who have no ID, by name, birth date and contact details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    struct,
    when,
    xxhash64,
)

from sheetmill.execution import (
    with_columns_no_inline,
    join_skewed,
    materialize,
    bitmap_prefilter,
)
from sheetmill.functions.contacts import postal_key
from sheetmill.functions.dates import birth_date
from sheetmill.functions.names import name_key
from sheetmill.functions.text import normalize_cell, is_blank
from sheetmill.operators.candidates import (
    CANDIDATE_KEY,
    PII_COLUMNS,
    deduplicate_candidates,
)
from sheetmill.operators.linking import link_people
from sheetmill.operators.numbering import line_block_id, count_lines
from sheetmill.operators.requests import get_all_requests
from sheetmill.operators.similarity import fuzzy_self_join, choose_segment_count
from sheetmill.sources.tables import Tables

ALL_FORMS = "*"
# 2^14 registers give a standard error of 0.8%, and nearly exact counts up to about 1,500.
SKETCH_PRECISION = 14


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate lines of people who appear more than once in the same roster.

    Lines with the same name and birth date belong to one person. ``same_contact`` indicates
    whether email, phone and street also match the person's first line.
    """
    person_key = ["roster_id", "name_key", "birth_date"]
    contact = array(
        normalize_cell("email"),
        normalize_cell("attendee_phone"),
        normalize_cell("street"),
    )
    lines = _filter_identifiable(Tables(spark, data_dir).roster_rows, contact=contact)
    people = lines.groupBy(*person_key).agg(
        F.min("line_no").alias("first_line_no"),
        count("*").alias("n_lines"),
        min_by("contact", "line_no").alias("first_contact"),
    )
    return (
        join_skewed(lines, people.filter("n_lines > 1"), person_key)
        .filter("line_no > first_line_no")
        .selectExpr(
            *CANDIDATE_KEY,
            "first_line_no",
            "n_lines",
            "contact = first_contact AS same_contact",
        )
    )


def misspelt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names within edit distance 2 that share a birth date and postal code.

    ``n_a`` and ``n_b`` count the candidates with each spelling, which suggests the correct one.
    """
    blocking_key = ["birth_date", "postal_key"]
    rows = Tables(spark, data_dir).roster_rows
    spellings = materialize(
        _filter_identifiable(rows, postal_key=postal_key(normalize_cell("postal_code")))
        .groupBy(*blocking_key, col("name_key").alias("text"))
        .agg(count("*").alias("n"))
    )
    block_sizes = spellings.groupBy(*blocking_key).count().filter("count > 1")
    segment_counts = block_sizes.select(
        *blocking_key, choose_segment_count(col("count")).alias("n_segments")
    )
    return fuzzy_self_join(
        join_skewed(spellings, segment_counts, blocking_key), blocking_key
    ).selectExpr(
        *blocking_key,
        "left.text AS name_a",
        "right.text AS name_b",
        "distance",
        "left.n AS n_a",
        "right.n AS n_b",
    )


def link_returning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each candidate to a person across rosters, tolerating typos and changed contacts.

    Candidates are linked if three of name, birth date, email and phone are non-null and equal.
    Each connected component is one person, identified by its minimum candidate key.
    """
    linked_candidates = link_people(Tables(spark, data_dir).roster_rows)
    person_rosters = linked_candidates.groupBy("person", "roster_id").agg(
        F.min("line_no").alias("line_no"), count("*").alias("n_lines")
    )
    people = person_rosters.groupBy("person").agg(
        F.min("roster_id").alias("person_roster_id"),
        min_by("line_no", "roster_id").alias("person_line_no"),
        F.sum("n_lines").alias("n_candidates"),
        count("*").alias("n_rosters"),
    )
    return join_skewed(linked_candidates, people, ["person"]).drop("person")


def suggest_missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a value for each blank cell from the same person's records for other courses.

    People are linked as in ``link_returning_candidates``. The ``suggestion`` comes from the
    person's most recently loaded line with a value in that column. The key of that line is
    included so staff can verify it.
    """
    rows = Tables(spark, data_dir).roster_rows
    candidate_key = list(CANDIDATE_KEY)
    detail_key = ["person", "column_name"]
    normalized_cols = {column: normalize_cell(column) for column in PII_COLUMNS}
    blank_col_names = (
        when(is_blank(value), column) for column, value in normalized_cols.items()
    )
    lines = with_columns_no_inline(rows, blanks=array_compact(array(*blank_col_names)))
    incomplete = deduplicate_candidates(
        lines.filter("size(blanks) > 0"),
        blanks=col("blanks"),
        loaded_at=col("loaded_at"),
        **normalized_cols,
    )
    # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
    linked_candidates = materialize(link_people(rows)).hint("merge")
    missing_cells = materialize(
        incomplete.select(*candidate_key, "blanks").join(
            linked_candidates, candidate_key
        )
    )
    missing_cells = missing_cells.select(
        *candidate_key, "person", explode("blanks").alias("column_name")
    )

    # Shuffle only the lines of people with missing values, and then only the cells they need.
    missing_by_person = missing_cells.groupBy("person").agg(
        collect_set("column_name").alias("needed")
    )
    line_hash = xxhash64(*candidate_key).alias("line_hash")
    source_keys = materialize(
        join_skewed(linked_candidates, missing_by_person, ["person"]).select(
            "*", line_hash
        )
    )
    source_rows = bitmap_prefilter(
        rows.select("*", line_hash), source_keys, "line_hash"
    ).withColumns(normalized_cols)
    latest = F.max(struct("loaded_at", *candidate_key, "value")).alias("latest")
    latest_values = (
        source_rows.join(source_keys.drop("line_hash").hint("merge"), candidate_key)
        .unpivot(
            ["person", "needed", "loaded_at", *candidate_key],
            PII_COLUMNS,
            "column_name",
            "value",
        )
        .filter(expr("array_contains(needed, column_name)") & ~is_blank(col("value")))
        .groupBy(*detail_key)
        .agg(latest)
    )
    return join_skewed(
        missing_cells, latest_values.hint("merge"), detail_key
    ).selectExpr(
        *CANDIDATE_KEY,
        "column_name",
        "latest.value AS suggestion",
        "latest.roster_id AS source_roster_id",
        "latest.line_no AS source_line_no",
    )


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per host, for each form and for all forms (``*``).

    A person is identified by name and birth date. Each roster is aggregated to one HyperLogLog
    sketch before the join with its requests, so candidate rows are read once and never joined.
    """
    tables = Tables(spark, data_dir)
    person_key = concat(
        birth_date("date_of_birth").cast("string"),
        name_key(normalize_cell("attendee_name")),
    )
    merge_aggs = (
        F.sum("n_candidates").alias("n_candidates"),
        hll_union_agg("people").alias("people"),
    )
    roster_sketches = (
        tables.roster_rows.select(*CANDIDATE_KEY, person_key.alias("person"))
        .groupBy("roster_id", line_block_id())
        .agg(
            count_lines().alias("n_candidates"),
            hll_sketch_agg("person", SKETCH_PRECISION).alias("people"),
        )
        .groupBy("roster_id")
        .agg(*merge_aggs)
    )
    form_ids = array_append(collect_list("form_id"), ALL_FORMS).alias("form_ids")
    requests = (
        get_all_requests(tables)
        .groupBy("roster_id")
        .agg(F.max("host_id").alias("host_id"), form_ids)
    )
    return (
        roster_sketches.join(requests, "roster_id")
        .withColumn("form_id", explode("form_ids"))
        .groupBy("host_id", "form_id")
        .agg(*merge_aggs)
        .select(
            "host_id",
            "form_id",
            "n_candidates",
            hll_sketch_estimate("people").alias("n_people"),
        )
    )


def _filter_identifiable(roster_rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return candidates whose ``name_key``, ``birth_date`` and extra columns are all non-null."""
    name_key_col = name_key(normalize_cell("attendee_name"))
    birth_date_col = birth_date("date_of_birth")
    return deduplicate_candidates(
        roster_rows, name_key=name_key_col, birth_date=birth_date_col, **extra_cols
    ).dropna()
