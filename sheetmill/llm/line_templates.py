"""Remove boilerplate lines, including lines that differ only in a name, a date or a number.

Lines are parsed like log messages, using the fixed-depth tree of He et al., "Drain" (2017). The
first level is a line's token count and the following levels are its leading tokens, so only lines
in the same leaf can share a template. Tokens containing a digit, an at sign or a URL are masked as
variables up front. Within a leaf, a line keeps the tokens that most documents have at the same
position, and the rest are masked too. The result is the line's template.

Token support is counted per position instead of merging lines one at a time, so templates do not
depend on line order. A small leaf is collected and counted in a single task. A large leaf is
exploded into tokens, which are distributed across the cluster.

Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are always kept. Rows with
identical text count as one document regardless of id, so exact duplicates do not cause each other's
lines to be dropped.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    btrim,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    expr,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    unhex,
    when,
    xxhash64,
)

from sheetmill.execution import (
    with_columns_no_inline,
    join_skewed,
    materialize,
    bitmap_prefilter,
    small_arrow_batches,
    repartition_if_small,
)

WILDCARD = "<*>"
# Maximum total token count across the distinct lines of a small leaf.
SMALL_LEAF_TOKENS = 100_000
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*+"
# A token also counts as constant if it has at least this fraction of a constant token's support.
_CONSTANT_SUPPORT_RATIO = 0.9


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 5,
    n_leading: int = 2,
    constant_percent: int = 60,
    distinctive_tokens: int = 5,
    passage_tokens: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with recurring lines removed, and ``n_dropped``.

    Lines come from ``find_recurring_lines``. Those that are content rather than boilerplate are
    kept in the first document that contains them. This covers any line in fewer than ``min_docs``
    documents, and all lines that first occur in a document if they total at least
    ``passage_tokens`` tokens or three quarters of its tokens. The first of a group of
    near-duplicates therefore keeps its text.

    Remaining lines keep their content and order, regardless of text length. Null text stays null,
    and text that loses every line becomes empty. Other columns are ignored, and empty input gives
    an empty result.
    """
    recurring = find_recurring_lines(
        docs, min_docs, n_leading, constant_percent, distinctive_tokens
    )
    first_occurrence = when(col("is_first"), struct("line_no", "n_docs", "n_tokens"))
    by_doc = materialize(
        recurring.groupBy("doc").agg(
            expr("collect_set(line_no) FILTER (WHERE NOT is_first) AS repeats"),
            collect_set(first_occurrence).alias("firsts"),
        )
    )
    n_first_tokens = "aggregate(firsts.n_tokens, 0L, (total, n) -> total + n)"
    n_doc_tokens = r"regexp_count(text, r'\S+')"
    is_original = f"({n_first_tokens} >= {passage_tokens} OR {n_first_tokens} >= 0.75 * {n_doc_tokens})"
    dropped_sql = f"""if(size(firsts) > 0 AND NOT {is_original},
        repeats || filter(firsts, line -> line.n_docs >= {min_docs}).line_no, repeats)"""
    texts = docs.select(_build_doc_key(), "text")
    candidates = bitmap_prefilter(texts, by_doc, "doc").join(by_doc, "doc", "left")
    unaffected = bitmap_prefilter(texts, by_doc, "doc", passing=False)
    rows = candidates.unionByName(unaffected, allowMissingColumns=True)
    # The outer transform binds the lines to a lambda variable, so the text is split only once.
    cleaned_sql = """transform(array(split(text, '\n')), lines -> array_join(transform(
        array_except(sequence(0, size(lines) - 1), dropped), no -> lines[no]), '\n'))[0]"""
    return with_columns_no_inline(
        rows, dropped=expr(f"nvl2(firsts, {dropped_sql}, NULL)")
    ).selectExpr(
        "doc.doc_id",
        f"if(array_size(dropped) > 0, {cleaned_sql}, text) AS text",
        "coalesce(array_size(dropped), 0) AS n_dropped",
    )


def find_recurring_lines(
    docs: DataFrame,
    min_docs: int = 5,
    n_leading: int = 2,
    constant_percent: int = 60,
    distinctive_tokens: int = 5,
) -> DataFrame:
    """Return the lines whose ``template`` occurs in ``n_docs`` >= ``min_docs`` documents.

    A distinctive template only needs to occur in two distinct texts. It is distinctive if it has at
    least ``distinctive_tokens`` constant tokens and they make up at least ``constant_percent``
    percent of it.

    Each line is keyed by ``doc`` (``doc_id`` and a hash of the text) and a zero-based ``line_no``.
    It also has ``n_tokens``, and ``is_first``, which is true if no document with a lower id
    contains its template. The parse tree has ``n_leading`` token levels, and a template keeps at
    least ``constant_percent`` percent of the tokens. A line made up entirely of variable tokens,
    such as a row of numbers, is compared without masking.
    """
    if min_docs < 2 or n_leading < 0 or not 0 < constant_percent <= 100:
        raise ValueError(
            "needs min_docs >= 2, n_leading >= 0 and constant_percent from 1 to 100"
        )
    lines = _parse_lines(docs, n_leading)
    required_docs = when(col("n_tokens") >= distinctive_tokens, 2).otherwise(min_docs)
    is_frequent = (count("*") >= F.min(required_docs)) & (
        F.min("doc.text_hash") != F.max("doc.text_hash")
    )
    frequent_leaves = materialize(
        lines.groupBy("leaf").agg(is_frequent.alias("is_busy")).filter("is_busy")
    )
    normalized = col("spelled")
    has_constant = (
        btrim(replace(_mask_variable_tokens(normalized), lit(WILDCARD))) != ""
    )
    should_mask = normalized.rlike("[0-9@:]") & has_constant
    shape = when(should_mask, _mask_variable_tokens(normalized)).otherwise(normalized)
    # Prefilter false positives cannot reach the document threshold and are filtered out below.
    candidates = materialize(
        bitmap_prefilter(lines, frequent_leaves, "leaf")
        .select("doc", "line_no", "n_tokens", "leaf", shape.alias("shape"))
        .withColumn("shape_id", _hash_to_id("shape"))
    )

    n_docs = count_distinct("doc.text_hash").alias("n_docs")
    shapes = candidates.select("shape_id", "leaf", "n_tokens", "shape").dropDuplicates(
        ["shape_id"]
    )
    shape_counts = materialize(
        shapes.join(candidates.groupBy("shape_id").agg(n_docs), "shape_id")
    )
    is_distinctive = _is_distinctive(distinctive_tokens, constant_percent).alias(
        "is_distinctive"
    )
    with small_arrow_batches(docs.sparkSession):
        templates = materialize(
            _infer_templates(shape_counts, constant_percent).select("*", is_distinctive)
        )
    occurrences = candidates.select("doc", "line_no", "shape_id").join(
        templates, "shape_id"
    )
    template_stats = occurrences.groupBy("template_id").agg(
        n_docs,
        bool_or("is_distinctive").alias("from_two"),
        F.min("doc.doc_id").alias("first_id"),
    )
    recurring = template_stats.filter(f"n_docs >= if(from_two, 2, {min_docs})")
    return join_skewed(occurrences, recurring, ["template_id"]).selectExpr(
        "doc",
        "line_no",
        "template",
        "n_docs",
        "n_tokens",
        "doc.doc_id <=> first_id AS is_first",
    )


def _parse_lines(docs: DataFrame, n_leading: int) -> DataFrame:
    """Explode documents into non-blank lines with their ``n_tokens`` and parse tree ``leaf``.

    ``spelled`` holds the line with normalized whitespace. Tokenization is deferred because most
    lines are the only one in their leaf.
    """
    text, normalized = col("text"), col("spelled")
    needs_normalizing = reduce(operator.or_, map(text.contains, ("  ", *"\t\v\f\r")))
    single_spaced = when(
        needs_normalizing, regexp_replace(text, r"[ \t\x0B\f\r]+", " ")
    ).otherwise(text)
    lines = (
        repartition_if_small(docs.select("doc_id", "text"))
        .select(_build_doc_key(), "text")
        .select("doc", posexplode(split(single_spaced, "\n")).alias("line_no", "line"))
    )
    non_blank = lines.withColumn("spelled", trim("line")).filter(normalized != "")
    n_spaces = octet_length(normalized) - octet_length(replace(normalized, lit(" ")))
    leaf = xxhash64(
        "n_tokens", _mask_variable_tokens(substring_index(normalized, " ", n_leading))
    )
    return with_columns_no_inline(
        with_columns_no_inline(non_blank, n_tokens=n_spaces + 1), leaf=leaf
    )


def _infer_templates(shapes: DataFrame, constant_percent: int) -> DataFrame:
    """Infer each distinct line's ``template`` from the document support of its tokens."""
    leaf_sizes = shapes.groupBy("leaf").agg(F.sum("n_tokens").alias("n"))
    large_leaves = materialize(leaf_sizes.filter(col("n") > SMALL_LEAF_TOKENS))
    n_constant = ceil(col("n_tokens").cast("bigint") * constant_percent / 100).cast(
        "int"
    )
    by_leaf = _count_support_by_leaf(
        bitmap_prefilter(shapes, large_leaves, "leaf", passing=False), n_constant
    )
    by_token = _count_support_by_token(
        bitmap_prefilter(shapes, large_leaves, "leaf"), n_constant
    )
    with_supports = by_leaf.union(by_token.select(by_leaf.columns))

    cutoff_support = element_at(sort_array("supports", asc=False), n_constant)
    tokens_sql = f"""zip_with(supports, split(shape, ' '),
        (n, token) -> if(n >= needed, token, '{WILDCARD}'))"""
    return (
        with_columns_no_inline(
            with_supports, needed=cutoff_support * _CONSTANT_SUPPORT_RATIO
        )
        .selectExpr(
            "shape_id",
            "n_tokens",
            f"coalesce(array_join({tokens_sql}, ' '), shape) AS template",
        )
        .withColumn("template_id", _hash_to_id("template"))
    )


def _count_support_by_leaf(shapes: DataFrame, n_constant: Column) -> DataFrame:
    """Compute ``supports``: per token, the number of documents in the leaf with it at that position.

    ``supports`` is null for a line that shares fewer than ``n_constant`` tokens with other lines.
    """
    line = struct(
        "shape_id", "n_tokens", "shape", "n_docs", n_constant.alias("n_constant")
    )
    leaves = (
        shapes.repartition("leaf")
        .groupBy("leaf")
        .agg(collect_list(line).alias("lines"))
    )
    schema = "shape_id binary, n_tokens int, shape string, supports array<bigint>"
    return leaves.select("lines").mapInArrow(_count_supports, schema)


def _count_supports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, n_lines = (
            batch["lines"].flatten(),
            batch["lines"].value_lengths().to_numpy(),
        )
        tokens = pc.split_pattern(lines.field("shape"), " ")
        lengths = tokens.value_lengths().to_numpy()
        starts = tokens.offsets.to_numpy()[:-1]
        # Identify each (leaf, position) by the flat index of that token in the leaf's first line.
        offsets_in_leaf = starts - np.repeat(
            starts[np.cumsum(n_lines) - n_lines], n_lines
        )
        position_ids = np.arange(lengths.sum(), dtype=np.int64) - np.repeat(
            offsets_in_leaf, lengths
        )
        token_keys = _dictionary_encode(
            pa.array(position_ids << 32 | _dictionary_encode(tokens.flatten()))
        )
        own_support = np.repeat(lines.field("n_docs").to_numpy(), lengths)
        supports = np.bincount(token_keys, own_support).astype(np.int64)[token_keys]

        n_shared = np.add.reduceat(supports > own_support, starts, dtype=np.int64)
        has_enough_shared = n_shared >= lines.field("n_constant").to_numpy()
        support_lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(lengths * has_enough_shared)), pa.int32()),
            supports[np.repeat(has_enough_shared, lengths)],
            mask=pa.array(~has_enough_shared),
        )
        passthrough_cols = {
            name: lines.field(name) for name in ("shape_id", "n_tokens", "shape")
        }
        yield pa.record_batch(passthrough_cols | {"supports": support_lists})


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _count_support_by_token(shapes: DataFrame, n_constant: Column) -> DataFrame:
    """Compute ``supports`` like ``_count_support_by_leaf``, but for leaves of any size."""
    multi_shape_leaves = materialize(shapes.groupBy("leaf").count().filter("count > 1"))
    tokens = (
        bitmap_prefilter(shapes, multi_shape_leaves, "leaf")
        .selectExpr(
            "shape_id",
            "leaf",
            "n_docs",
            "posexplode(split(shape, ' ')) AS (place, token)",
        )
        .withColumn("field", xxhash64("leaf", "place", "token"))
    )
    token_counts = tokens.groupBy("field").agg(
        F.sum("n_docs").alias("support"), count("*").alias("n")
    )
    # Most tokens occur in only one distinct line. Their support is its n_docs, so they skip the join.
    shared_tokens = materialize(token_counts.filter("n > 1").drop("n"))
    shared_by_shape = (
        bitmap_prefilter(tokens, shared_tokens, "field")
        .join(shared_tokens, "field")
        .groupBy("shape_id")
        .agg(collect_list(struct("place", "support")).alias("shared"))
    )
    # A line that shares fewer than n_constant tokens is its own template.
    unshared_sql = """transform(array_except(sequence(0, n_tokens - 1), shared.place),
        place -> named_struct('place', place, 'support', n_docs))"""
    ordered_supports = expr(f"sort_array(shared || {unshared_sql}).support")
    supports = when(size("shared") >= n_constant, ordered_supports)
    return with_columns_no_inline(
        shapes.join(shared_by_shape, "shape_id", "left"), supports=supports
    )


def _is_distinctive(min_tokens: int, min_percent: int) -> Column:
    template = col("template")
    n_tokens = col("n_tokens")
    n_unmasked = size(array_remove(split(template, " "), WILDCARD))
    n_constant = when(template.contains(WILDCARD), n_unmasked).otherwise(n_tokens)
    return (n_constant >= min_tokens) & (n_constant * 100.0 / n_tokens >= min_percent)


def _build_doc_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def _mask_variable_tokens(tokens: Column) -> Column:
    return regexp_replace(tokens, _VARIABLE_TOKEN_PATTERN, WILDCARD)


def _hash_to_id(column: str) -> Column:
    return unhex(md5(column))
