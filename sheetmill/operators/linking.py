"""Entity resolution: link candidate records to people, who have no id in the source data.

Two candidates match if at least three of name, birth date, e-mail and phone are non-null and
equal. Matching is transitive: a person is a connected component of the match graph.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    stack,
    substring,
    unhex,
)

from sheetmill.execution import join_skewed, materialize
from sheetmill.functions.contacts import email_key, phone_key
from sheetmill.functions.dates import birth_date
from sheetmill.functions.names import name_key
from sheetmill.functions.text import normalize_cell
from sheetmill.operators.candidates import CANDIDATE_KEY, deduplicate_candidates
from sheetmill.operators.components import connected_components

MIN_MATCHING_KEYS = 3


def link_people(roster_rows: DataFrame) -> DataFrame:
    """Return each candidate's key and a ``person`` id, which is not stable across runs."""
    match_keys = {
        "name_key": name_key(normalize_cell("attendee_name")),
        "birth_key": birth_date("date_of_birth").cast("string"),
        "email_key": email_key(normalize_cell("email")),
        "phone_key": phone_key(normalize_cell("attendee_phone")),
    }
    candidates = deduplicate_candidates(roster_rows, **match_keys)
    # Materialize so that the nondeterministic node ids stay the same in all later steps.
    nodes = materialize(candidates.withColumn("node", monotonically_increasing_id()))
    people = nodes.join(
        connected_components(_build_match_edges(nodes, list(match_keys))),
        "node",
        "left",
    )
    return people.selectExpr(*CANDIDATE_KEY, "coalesce(component, node) AS person")


def _build_match_edges(nodes: DataFrame, match_keys: list[str]) -> DataFrame:
    """Connect nodes that share enough keys to their group's minimum node, avoiding all pairs."""
    group_cols = ["choice", *(f"key_{i}" for i in range(MIN_MATCHING_KEYS))]
    stack_args = [
        arg
        for combination_id, combination in enumerate(
            combinations(match_keys, MIN_MATCHING_KEYS)
        )
        for arg in (lit(combination_id), *combination)
    ]
    stacked_keys = stack(lit(len(stack_args) // len(group_cols)), *stack_args).alias(
        *group_cols
    )
    # Join on a SHA-256 truncated to 128 bits. Length prefixes keep the key boundaries unambiguous.
    hash_input = concat_ws(":", *map(octet_length, group_cols[1:]), *group_cols)
    digest = unhex(substring(sha2(hash_input, 256), 1, 32)).alias("digest")
    memberships = nodes.select("node", stacked_keys).dropna().select("node", digest)
    groups = memberships.groupBy("digest").agg(
        F.min("node").alias("low"), count("*").alias("n")
    )
    edges = join_skewed(memberships, groups.filter("n > 1"), ["digest"]).filter(
        "node > low"
    )
    return edges.selectExpr("node AS high", "low")
