"""Classify the columns of an upload by their cell values, regardless of their header names."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    flatten,
    length,
    lit,
    map_from_entries,
    max_by,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sheetmill.execution import materialize
from sheetmill.functions.text import trimmed
from sheetmill.learning.classifier import (
    HELD_OUT_FROM,
    make_feature,
    is_recent,
    load_model,
    predict,
    log_scale_bucket,
    train_and_score,
    make_word_features,
)
from sheetmill.sinks.tables import Output
from sheetmill.sources.headers import EXPORT_HEADER
from sheetmill.sources.tables import Tables
from sheetmill.sources.uploads import (
    HEADER_NAMES,
    validate_uploads,
    is_valid,
    get_quarantined_uploads,
    read_uploads,
    explode_upload_cells,
    join_content,
)

OTHER_LABEL = "other"
PRINTED_HEADERS = list(HEADER_NAMES.values())
# The misspelt province column holds printed data, so it is not a valid example of "other".
OTHER_HEADERS = sorted(
    set(EXPORT_HEADER.values()) - {*PRINTED_HEADERS, "State/Provicne"}
)

# Each pattern yields one feature: the fraction of a column's cells that match it.
_CELL_FEATURE_PATTERNS = {
    "at": "@",
    "comma": ",",
    "space": " ",
    "letter": r"\p{L}",
    "digit": "[0-9]",
    "leading_digit": "^[0-9]",
    "year": "(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])",
    "alternating": "[A-Za-z][0-9][A-Za-z]",
}
_N_SAMPLE_VALUES = 3
_COLUMN_KEY = ["file_id", "column_no"]


def learn_column_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Train a column classifier, so that columns with non-standard headers can be printed.

    A column with a standard header uses it as its ``label``, or ``other`` if no form prints it.
    Trains on uploads before ``held_out_from``, and saves the model and its per-label ``accuracy``
    on later uploads. Overwrites ``quarantine`` and ``proposals``, which holds each upload's
    ``header_names`` mapping for its missing printed headers. Pass the output directory to a fill
    job as ``roles_dir``.
    """
    uploads = Tables(spark, data_dir).roster_files
    output = Output(spark, output_dir)
    validated = _validate_uploads(uploads)
    recent = is_recent("uploaded_at", held_out_from)
    columns = materialize(
        _build_labelled_columns(validated, uploads, recent.alias("is_recent"))
    )
    scored = materialize(train_and_score(columns, output))
    output.publish(
        proposals=_build_header_proposals(scored, validated),
        quarantine=get_quarantined_uploads(validated),
    )
    return scored.select(
        *_COLUMN_KEY, "header_name", "label", "is_held_out", "predicted", "confidence"
    )


def propose_header_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build ``proposals`` for new uploads using the model saved by ``learn_column_roles``."""
    uploads = read_uploads(Tables(spark, data_dir), csv_dir)
    output = Output(spark, output_dir)
    validated = _validate_uploads(uploads)
    scored = predict(
        load_model(Output(spark, model_dir)),
        _build_labelled_columns(validated, uploads),
    )
    output.publish(
        proposals=_build_header_proposals(scored, validated),
        quarantine=get_quarantined_uploads(validated),
    )
    return output.read("proposals")


def extract_column_features(cells: DataFrame) -> DataFrame:
    """Return the features (``clues``) of each column that has at least one non-empty cell.

    Cells are aggregated map-side into a fixed-size profile: pattern match rates, mean length, and
    a few values sampled by hash, which provide the word and shape features.
    """
    non_empty = cells.select(*_COLUMN_KEY, trimmed("cell").alias("text")).filter(
        "text != ''"
    )
    text = col("text")
    samples = (
        min_by(text, xxhash64(lit(seed), text)) for seed in range(_N_SAMPLE_VALUES)
    )
    profiles = non_empty.groupBy(*_COLUMN_KEY).agg(
        *(
            avg(text.rlike(pattern).cast("int")).alias(name)
            for name, pattern in _CELL_FEATURE_PATTERNS.items()
        ),
        avg(length(text)).alias("length"),
        when(count("*") > 1, F.min(text) == F.max(text)).alias("is_constant"),
        array(*samples).alias("specimens"),
    )
    features = concat(
        *(
            make_feature(name, F.round(col(name) * 3).cast("int"))
            for name in _CELL_FEATURE_PATTERNS
        ),
        make_feature("length", log_scale_bucket(col("length"))),
        make_feature("constant", col("is_constant").cast("string")),
        flatten(transform("specimens", _extract_sample_features)),
    )
    return profiles.select(*_COLUMN_KEY, features.alias("clues"))


def _extract_sample_features(text: Column) -> Column:
    shape = text
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    return concat(make_feature("shape", shape), make_word_features("word", text))


def _validate_uploads(uploads: DataFrame) -> DataFrame:
    return materialize(validate_uploads(uploads).drop("content", "records"))


def _build_labelled_columns(
    validated: DataFrame, uploads: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return each column's ``clues`` and ``label``. ``is_named`` marks a header's first use."""
    valid = validated.filter(is_valid())
    name = col("header_name")
    is_first_occurrence = array_position("header", name) == col("place") + 1
    label = when(name.isin(PRINTED_HEADERS), name).when(
        name.isin(OTHER_HEADERS), OTHER_LABEL
    )
    headers = valid.selectExpr(
        "*", "posexplode(header) AS (place, header_name)"
    ).select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        name,
        is_first_occurrence.alias("is_named"),
        when(is_first_occurrence, label).alias("label"),
        *extra_cols,
    )
    cells = explode_upload_cells(join_content(valid.select("file_id"), uploads))
    return headers.join(extract_column_features(cells), _COLUMN_KEY)


def _build_header_proposals(scored: DataFrame, validated: DataFrame) -> DataFrame:
    """Map each printed header missing from an upload to its most likely non-standard column."""
    non_standard = scored.filter(
        f"label IS NULL AND is_named AND predicted != '{OTHER_LABEL}'"
    )
    candidates = non_standard.join(validated, "file_id").filter(
        "NOT array_contains(header, predicted)"
    )
    best_header = max_by("header_name", struct("confidence", -col("column_no"))).alias(
        "own_name"
    )
    header_map = map_from_entries(
        sort_array(collect_list(struct("predicted", "own_name")))
    )
    best_matches = candidates.groupBy("file_id", "file_path", "predicted").agg(
        best_header
    )
    return best_matches.groupBy("file_id", "file_path").agg(
        header_map.alias("header_names")
    )
