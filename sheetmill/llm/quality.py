"""A document quality classifier that runs a byte-level CNN over the full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, when

from sheetmill.llm.arrays import slice_by_size
from sheetmill.llm.byte_cnn import ByteCnn, fit
from sheetmill.llm.corpus import sanitize_text
from sheetmill.llm.labelled import sample_training_data

SLAB_BYTES = 1 << 20
_FOUR_LETTERS_PATTERN = r"\p{L}(?:\P{L}*+\p{L}){3}"


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 32 << 20,
    n_steps: int = 800,
    batch_size: int = 16,
    seed: int = 0,
) -> ByteCnn:
    """Train a network on a sample of the documents listed in ``labels`` (``doc_id``, ``label``).

    The sample is collected to the driver and capped by ``max_rows`` and ``max_bytes``. If either
    class has no examples, e.g. with an empty table, the network predicts 0.5 for every text.
    """
    sample = (
        sample_training_data(docs, labels, max_rows, max_bytes)
        .toArrow()
        .sort_by("text")
    )
    negatives, positives = (
        sample.filter(pc.field("label") == label)["text"].cast(pa.binary()).to_pylist()
        for label in (0, 1)
    )
    return fit(negatives, positives, n_steps, batch_size, seed)


def quality_score(network: ByteCnn, column: str = "text") -> Column:
    """Return the probability that a text is high quality. Long texts are not truncated.

    Null texts and texts with fewer than four letters have too little content and score 0. The score
    depends only on the text, so duplicate rows, extra columns and empty tables have no effect.
    """

    @arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        row_slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLAB_BYTES)
        scores = [
            network.predict(texts[row_slice].to_pylist()) for row_slice in row_slices
        ]
        return pa.array(np.concatenate(scores))

    text = sanitize_text(column)
    return when(
        text.rlike(_FOUR_LETTERS_PATTERN), quality(text.cast("binary"))
    ).otherwise(0.0)
