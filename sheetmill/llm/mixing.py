"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then rescales the cell weights to each dimension's
targets in turn until they converge. A cell's weight, capped at 1, is the sampling probability of
its documents.

Cells, targets and margins are all DataFrames, so dimensions can have any cardinality. Documents are
shuffled only if the fitted cells are too large to broadcast. A cell table smaller than
``FEW_CELLS_BYTES`` is raked without a shuffle, with several sweeps per job.
"""

import warnings
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sheetmill.execution import broadcast_if_small, is_small, join_skewed, materialize

Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

DIMENSIONS = ("source", "lang", "topic")
FEW_CELLS_BYTES = 1 << 20
SWEEPS_PER_JOB = 4
MAX_WEIGHT = 1e9

# Lowercase keywords for assigning a coarse topic when the corpus has no topic column.
TOPIC_KEYWORDS = {
    "legal": ("licens", "copyright", "rights reserved"),
    "software": ("password", "token", "function", "compiler"),
    "web": ("http", "www."),
    "contact": ("@", "phone"),
    "science": ("theorem", "experiment"),
}


def with_topic_and_tokens(
    docs: DataFrame,
    topic_column: str | None = None,
    tokens_column: str | None = None,
    topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
) -> DataFrame:
    """Set ``topic`` and ``n_tokens`` from the given columns, or estimate them from ``text``.

    The estimates are the topic with the most matching keywords in the full text, and the word
    count. Ties go to the topic listed first. Null text or text with no matches is ``general``.
    """
    text = coalesce("text", lit(""))
    lower_text = lower(text)
    match_counts = (
        sum(lower_text.contains(kw).cast("int") for kw in keywords)
        for keywords in topic_keywords.values()
    )
    scores = array(lit(0), *match_counts)
    best_index = array_position(scores, array_max(scores)).cast("int")
    topic = (
        col(topic_column)
        if topic_column
        else element_at(lit(["general", *topic_keywords]), best_index)
    )
    n_tokens = col(tokens_column) if tokens_column else regexp_count(text, lit(r"\S+"))
    return docs.withColumns({"topic": topic, "n_tokens": n_tokens.cast("bigint")})


def sample_documents(docs: DataFrame) -> DataFrame:
    """Sample rows with the default mix, using estimated topics and tokens. Rows are unchanged."""
    packed = docs.select(struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return mix_sources(with_topic_and_tokens(packed)).filter("kept").select("row.*")


def mix_sources(
    docs: DataFrame,
    targets: Targets | None = None,
    token_share: float = 0.6,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 48,
) -> DataFrame:
    """Return every row with its sampling ``probability`` and a ``kept`` flag.

    ``targets`` maps each column to the relative weights of its values, given as a mapping or as a
    DataFrame with one row per ``value`` and its ``weight``. The value None covers null and all
    unlisted values, which otherwise have weight 0. Targets default to ``compute_tempered_targets``.
    The sample aims for ``token_share`` of the ``n_tokens`` in rows whose values all have positive
    weight. A value with too few tokens is included in full, and the shortfall is redistributed to
    the others. If the targets conflict, the last column's are matched most closely, and a warning
    reports the remaining error.

    The random draw depends only on ``seed`` and ``doc_id``, so rows with the same id, including
    null, get the same draw. Null token counts are treated as 0. Existing ``probability`` or
    ``kept`` columns are replaced, and empty input gives an empty result.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    token_sum = F.sum(coalesce("n_tokens", lit(0))).alias("n_tokens")
    cells = _materialize_cells(docs.groupBy(*(targets or DIMENSIONS)).agg(token_sum))
    targets = targets or compute_tempered_targets(cells)
    keyed_cells = cells.groupBy(_build_cell_key(targets)).agg(token_sum)
    fitted = rake(keyed_cells, targets, token_share, tolerance, max_sweeps)

    probability = coalesce(fitted["probability"], lit(0.0))
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    rows = docs.drop("probability", "kept")
    joined = rows.join(
        broadcast_if_small(fitted), _build_cell_key(targets) == fitted["cell"], "left"
    )
    return joined.select(
        rows["*"],
        probability.alias("probability"),
        (uniform_draw < probability).alias("kept"),
    )


def compute_tempered_targets(
    docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS, exponent: float = 0.7
) -> Targets:
    """Weight each value by its total ``n_tokens`` raised to ``exponent``, flattening the mix.

    Returns one DataFrame per dimension, with every ``value`` (including null) and its ``weight``.
    """
    weight = F.pow(greatest(F.sum("n_tokens"), lit(1)), lit(exponent)).alias("weight")
    return {
        name: docs.groupBy(col(name).cast("string").alias("value")).agg(weight)
        for name in dimensions
    }


def rake(
    cells: DataFrame,
    targets: Targets,
    token_share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit the sampling ``probability`` of each ``cell`` whose values all have positive weight."""
    margins = {name: f"margin_{i}" for i, name in enumerate(targets)}
    for name, margin in margins.items():
        cells = _with_margin(
            cells, name, margin, _weights_to_df(cells.sparkSession, targets[name])
        )
    cells = _materialize_cells(cells)
    fitted = cells.withColumn("weight", lit(float(token_share)))
    for margin in margins.values():
        token_targets = broadcast_if_small(
            _allocate_token_targets(cells, margin, token_share)
        )
        fitted = join_skewed(fitted, token_targets, [margin]).drop(f"{margin}_weight")
    fitted = _materialize_cells(fitted)

    is_single_partition = is_small(fitted, FEW_CELLS_BYTES)
    n_sweeps = SWEEPS_PER_JOB if is_single_partition else 1
    for _ in range(0, max_sweeps, n_sweeps):
        for margin in [*margins.values()] * n_sweeps:
            # The join reads the table twice, so truncate lineage or the plan doubles at each step.
            fitted = (
                _rescale_single_partition(fitted, margin)
                if is_single_partition
                else _materialize_cells(_rescale_weights(fitted, margin))
            )
        fitted = _materialize_cells(fitted) if is_single_partition else fitted
        max_error = max(
            _compute_margin_error(fitted, margin) for margin in margins.values()
        )
        if max_error <= tolerance:
            break
    else:
        warnings.warn(f"the mix misses a target by {max_error:.2%} of its tokens")
    return fitted.select("cell", _weight_to_probability().alias("probability"))


def _materialize_cells(cells: DataFrame) -> DataFrame:
    materialized = materialize(cells)
    return (
        materialized.coalesce(1)
        if is_small(materialized, FEW_CELLS_BYTES)
        else materialized
    )


def _build_cell_key(targets: Targets) -> Column:
    return struct(*(col(name).cast("string").alias(name) for name in targets)).alias(
        "cell"
    )


def _weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights.selectExpr("string(value) AS value", "double(weight) AS weight")
    weight_by_value = {
        None if value is None else str(value): float(w) for value, w in weights.items()
    }
    schema = pa.schema({"value": pa.string(), "weight": pa.float64()})
    return spark.createDataFrame(
        pa.table([list(weight_by_value), list(weight_by_value.values())], schema=schema)
    )


def _with_margin(
    cells: DataFrame, name: str, margin: str, weights: DataFrame
) -> DataFrame:
    """Keep the cells whose ``name`` value has positive weight, and add their ``margin`` key.

    The key is the value, or null if it is unlisted, wrapped in a struct to make joins null-safe.
    """
    listed_values = broadcast_if_small(weights.selectExpr("value", "value AS named"))
    joined = join_skewed(
        cells.withColumn("value", col("cell")[name]), listed_values, ["value"], "left"
    )
    keyed_cells = joined.select(
        *cells.columns, struct(col("named").alias("value")).alias(margin)
    )
    positive_weights = weights.filter("weight > 0").select(
        struct("value").alias(margin), col("weight").alias(f"{margin}_weight")
    )
    return join_skewed(keyed_cells, broadcast_if_small(positive_weights), [margin])


def _allocate_token_targets(
    cells: DataFrame, margin: str, token_share: float
) -> DataFrame:
    """Allocate the token budget by weight, capping each value at its available tokens.

    Uses water-filling: the tokens per unit of weight increase until no further value hits its cap.
    """
    value_totals = cells.groupBy(margin).agg(
        F.sum("n_tokens").alias("supply"), F.max(f"{margin}_weight").alias("weight")
    )
    supply, weight = col("supply"), col("weight")
    rate, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = supply > rate * weight
        n_uncapped, uncapped_weight, remaining_budget = value_totals.agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, weight)),
            token_share * F.sum(supply) - zeroifnull(F.sum(when(~is_uncapped, supply))),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return value_totals.select(
                margin, least(supply, rate * weight).alias(f"{margin}_goal")
            )
        rate = max(rate, remaining_budget / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _rescale_weights(fitted: DataFrame, margin: str) -> DataFrame:
    """Rescale each value's cell weights by the ratio of its target to its expected token count."""
    totals = broadcast_if_small(_totals(fitted, margin).drop("goal"))
    new_weight = _scaled_weight(margin, col("reached"))
    return (
        join_skewed(fitted, totals, [margin])
        .withColumn("weight", new_weight)
        .drop("reached")
    )


def _rescale_single_partition(fitted: DataFrame, margin: str) -> DataFrame:
    """Rescale like ``_rescale_weights``, using a window for cells in a single partition."""
    expected_tokens = F.sum(_weight_to_probability() * col("n_tokens")).over(
        Window.partitionBy(margin)
    )
    return fitted.withColumn("weight", _scaled_weight(margin, expected_tokens))


def _scaled_weight(margin: str, expected_tokens: Column) -> Column:
    factor = coalesce(try_divide(f"{margin}_goal", expected_tokens), lit(1.0))
    return least(col("weight") * factor, lit(MAX_WEIGHT))


def _compute_margin_error(fitted: DataFrame, margin: str) -> float:
    """Return the larger of the total shortfall and total excess, as a fraction of the token budget.

    Errors are summed across values so that small values also contribute.
    """
    error_sql = (
        "greatest(sum(greatest(goal - reached, 0)), sum(greatest(reached - goal, 0)))"
    )
    return (
        _totals(fitted, margin)
        .selectExpr(f"try_divide({error_sql}, sum(goal))")
        .first()[0]
        or 0.0
    )


def _totals(fitted: DataFrame, margin: str) -> DataFrame:
    expected_tokens = F.sum(_weight_to_probability() * col("n_tokens")).alias("reached")
    return fitted.groupBy(margin).agg(
        F.max(f"{margin}_goal").alias("goal"), expected_tokens
    )


def _weight_to_probability() -> Column:
    return least("weight", lit(1.0))
