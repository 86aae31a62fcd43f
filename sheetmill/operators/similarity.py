"""Fuzzy joins that find all string pairs within edit distance 2 without a cross join.

Each string is split into segments. Two edits affect at most two segments, so the rest appears
unchanged in the other string: the part before them as its prefix, the part after them as its
suffix, and the part between them shifted by at most one position. Each way of omitting two
segments produces a signature, which serves as the blocking key: only strings that share one are
compared. There are no false negatives, and the signature count is independent of string length.

More segments produce more signatures, but each covers more of the string and so yields fewer
candidate pairs. Strings that differ only within two segments still share a signature, causing
skew. For skewed signatures, the omitted text is split again into finer segments, and any
remaining skew is spread across tasks by salting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    levenshtein,
    lit,
    log,
    struct,
    xxhash64,
)

from sheetmill.execution import materialize, repartition_if_small

MAX_EDIT_DISTANCE = 2
# A signature shared by more than this many strings is treated as skewed.
CROWD = 64
_MAX_FINER_SEGMENTS = 8
_GAP_COLUMNS = ["start_1", "end_1", "start_2", "end_2"]


def choose_segment_count(group_size: Column) -> Column:
    """Return a segment count that limits candidate pairs in a group of ``group_size`` strings."""
    return greatest(lit(MAX_EDIT_DISTANCE + 1), ceil(log(6.0, group_size)).cast("int"))


def fuzzy_join(left: DataFrame, right: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return distinct fuzzy matches within each group, with their edit ``distance``.

    Both inputs need the ``group`` columns, ``text`` and ``n_segments``, which must be constant
    within a group. The result has the group columns, plus each side's other columns in the
    ``left`` and ``right`` structs.
    """
    return _join_on_signatures(
        left, right, group, range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    ).distinct()


def fuzzy_self_join(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Fuzzy join a table to itself, returning each pair once with the lesser text on the left."""
    pairs = _join_on_signatures(
        df, df, group, range(MAX_EDIT_DISTANCE + 1), expr("left.text != right.text")
    )
    return pairs.selectExpr(
        *group,
        "least(left, right) AS left",
        "greatest(left, right) AS right",
        "distance",
    ).distinct()


def _join_on_signatures(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    length_diffs: range,
    condition: Column | None = None,
) -> DataFrame:
    """Return matches whose length difference (left minus right) is in ``length_diffs``."""
    probes = _signatures(
        _segment_texts(left, group, length_diffs), group, shifts=(-1, 0, 1)
    )
    index = _signatures(_segment_texts(right, group, range(1)), group, shifts=(0,))
    skewed_keys = _find_skewed_signatures(index)
    if skewed_keys.isEmpty():
        return _compare(probes, index, group, condition)
    unskewed_matches = _compare(
        probes, index.join(skewed_keys, "signature", "left_anti"), group, condition
    )

    probes = _signatures(
        _refine_skewed_signatures(probes, skewed_keys), group, shifts=(-1, 0, 1)
    )
    index = _signatures(
        _refine_skewed_signatures(index, skewed_keys), group, shifts=(0,)
    )
    salt_counts = _find_skewed_signatures(index).selectExpr(
        "signature", f"int(ceil(n_texts / {CROWD})) AS n_salts"
    )

    def salt_signatures(df: DataFrame, salt_sql: str) -> DataFrame:
        salted = (
            df.join(salt_counts, "signature", "left")
            .fillna({"n_salts": 1})
            .selectExpr("*", salt_sql)
        )
        return salted.withColumn("signature", xxhash64("signature", "salt"))

    probes = salt_signatures(probes, "explode(sequence(0, n_salts - 1)) AS salt")
    index = salt_signatures(index, "pmod(hash(item), n_salts) AS salt")
    return unskewed_matches.union(_compare(probes, index, group, condition))


def _compare(
    probes: DataFrame, index: DataFrame, group: Sequence[str], condition: Column | None
) -> DataFrame:
    join_keys = ["signature", *group]
    # Force a sort-merge join: Spark's size estimate ignores the number of signatures per string,
    # so it might otherwise broadcast them.
    right = index.selectExpr(*join_keys, "item AS right").hint("merge")
    candidate_pairs = probes.selectExpr(*join_keys, "item AS left").join(
        right, join_keys
    )
    if condition is not None:
        candidate_pairs = candidate_pairs.filter(condition)
    distance = levenshtein("left.text", "right.text", MAX_EDIT_DISTANCE)
    scored_pairs = candidate_pairs.select(
        *group, "left", "right", distance.alias("distance")
    )
    return scored_pairs.filter("distance >= 0")


def _find_skewed_signatures(index: DataFrame) -> DataFrame:
    signature_counts = index.groupBy("signature").agg(count("*").alias("n_texts"))
    return materialize(signature_counts.filter(col("n_texts") > CROWD))


def _segment_texts(
    df: DataFrame, group: Sequence[str], length_diffs: range
) -> DataFrame:
    """Emit one span per length difference, covering a match that is ``growth`` characters shorter."""
    payload_cols = [
        name for name in df.columns if name not in (*group, "text", "n_segments")
    ]
    return (
        repartition_if_small(df)
        .withColumn("item", struct("text", *payload_cols))
        .withColumn("growth", explode(lit(list(length_diffs))))
        .selectExpr(
            *group,
            "item",
            "growth",
            "0 AS start_1",
            "length(text) - growth AS end_1",
            "n_segments AS n_1",
            "0 AS start_2",
            "0 AS end_2",
            "0 AS n_2",
        )
    )


def _refine_skewed_signatures(
    signatures: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Split the two spans omitted by each skewed signature into finer segments."""
    skewed_rows = (
        signatures.join(skewed_keys, "signature", "left_semi")
        .drop("signature")
        .distinct()
    )
    return repartition_if_small(materialize(skewed_rows)).selectExpr(
        "*",
        *(
            f"greatest(1, least(end_{span_no} - start_{span_no}, {_MAX_FINER_SEGMENTS})) AS n_{span_no}"
            for span_no in (1, 2)
        ),
    )


def _signatures(
    spans: DataFrame, group: Sequence[str], shifts: Sequence[int]
) -> DataFrame:
    """Generate a signature for each pair of omitted segments, with its ``_GAP_COLUMNS``.

    Two spans of the potential match are split into ``n_1`` and ``n_2`` segments. ``shift`` is the
    offset of the substring between the gaps. If the gaps are adjacent, a single shift is enough.
    """

    def build_boundary_sql(segment: str, offset: int) -> str:
        first_span_sql = (
            f"start_1 + ({segment} + {offset}) * bigint(end_1 - start_1) DIV n_1"
        )
        second_span_sql = (
            f"start_2 + ({segment} - n_1 + {offset}) * bigint(end_2 - start_2) DIV n_2"
        )
        return f"int(if({segment} < n_1, {first_span_sql}, {second_span_sql}))"

    boundaries = (
        build_boundary_sql(segment, offset) for segment in "ij" for offset in (0, 1)
    )
    gap_combinations = (
        spans.selectExpr("*", "explode(sequence(1, n_1 + n_2 - 1)) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .selectExpr(
            *group, "item", "growth", *map("{} AS {}".format, boundaries, _GAP_COLUMNS)
        )
        .withColumn("shift", explode(lit(list(shifts))))
        .filter("if(end_1 = start_2, shift = 0, abs(growth - shift) <= 1)")
    )
    retained_substrings = (
        "left(item.text, start_1)",
        "substr(item.text, end_1 + shift + 1, start_2 - end_1)",
        "right(item.text, length(item.text) - growth - end_2)",
    )
    signature = xxhash64(*group, *_GAP_COLUMNS, *map(expr, retained_substrings)).alias(
        "signature"
    )
    return gap_combinations.select(*group, "item", "growth", *_GAP_COLUMNS, signature)
