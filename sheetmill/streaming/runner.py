"""Shared runner for the streaming jobs.

Each job turns a micro-batch into an idempotent upsert of the complete result for the affected keys.
If Spark replays a batch after a restart, it rewrites the same rows, so nothing is lost or
duplicated. No job sets a watermark, because late rows must always be processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sheetmill import storage
from sheetmill.execution import cached
from sheetmill.sinks.tables import Output


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    output: Output,
    every_seconds: int | None,
) -> None:
    """Process all available data and return, or run until stopped if ``every_seconds`` is set.

    The checkpoint is stored with the output, so the next run on that directory resumes from it.
    Temporary data is cleaned up after each batch, so a stream can run for months.
    """

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        with storage.short_lived_scratch(output.spark), cached(batch):
            apply_batch(batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    writer.start(checkpointLocation=output.path("checkpoint")).awaitTermination()
