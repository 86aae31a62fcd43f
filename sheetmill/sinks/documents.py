"""Publish a run's documents together with their manifest table.

A run is first staged and committed (see ``staging``). No changes are visible before the commit, so
a failed run leaves the existing documents consistent with their table. After the commit, only
renames remain: executors move the files to their final paths, and the run becomes the table's
current version. These steps are idempotent, so if a job is interrupted, the next one completes
them first.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from sheetmill import storage
from sheetmill.execution import (
    registered,
    run_concurrently,
    small_arrow_batches,
    repartition_if_small,
)
from sheetmill.rendering.files import Folder
from sheetmill.sinks.staging import COMMIT_FILE, StagedDocuments
from sheetmill.sinks.tables import Output, Table, Write

# Metrics for a run of sheets. They are observed during the write, so they need no extra Spark job.
SHEET_AGGREGATES = {
    "n_candidates": "coalesce(sum(n_candidates), 0)",
    "n_sheets": "count(*)",
    "n_failures": "count_if(status != 'written')",
}


@dataclass(frozen=True)
class DocumentRuns:
    """Writes a run's rows to ``table``, and each ``content`` to its ``path`` in ``folder``."""

    table: Table
    folder: str
    totals: Mapping[str, str]

    def commit(self, df: DataFrame) -> Write:
        """Stage and commit a run. Any ``unfinished`` run must be recovered first."""
        spark = df.sparkSession
        observation = Observation()
        with small_arrow_batches(spark):
            df.observe(observation, *_build_aggregates(self.totals)).write.save(
                format=registered(spark, StagedDocuments),
                mode="append",
                table=storage.to_uri(spark, self.table.path),
                prefix=self._prefix(),
                target=storage.to_uri(spark, self.folder),
            )
        return self._committed()._replace(totals=observation.get)

    def unfinished(self) -> Write | None:
        """Return the run that an interrupted job committed but did not publish, if any."""
        if run := self._committed():
            totals = self.table.read(run).agg(*_build_aggregates(self.totals)).first()
            return run._replace(totals=totals.asDict())
        return None

    def move_into_place(self, run: Write) -> None:
        """Move the run's staged files to their final paths, overwriting existing files."""
        spark = self.table.spark
        staging_dir = f"{self.table.path}/{run.name}"
        source_uri, target_uri = (
            storage.to_uri(spark, path) for path in (staging_dir, self.folder)
        )

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            source = Folder(source_uri)
            target = Folder(target_uri)
            for batch in batches:
                for staged_path, path in zip(*batch.to_pydict().values()):
                    if source.details(staged_path):
                        source.move(staged_path, target, path)
                yield batch[:0]

        paths_df = spark.read.schema("staged_as string, path string").parquet(
            staging_dir
        )
        moved_df = repartition_if_small(
            paths_df.filter("staged_as IS NOT NULL")
        ).mapInArrow(move_files, paths_df.schema)
        moved_df.write.save(format="noop", mode="append")

    def _prefix(self) -> str:
        return f"{self.table.next_number():08d}-"

    def _committed(self) -> Write | None:
        spark, prefix = self.table.spark, self._prefix()
        for name in storage.list_names(spark, self.table.path):
            commit_path = f"{self.table.path}/{name}/{COMMIT_FILE}"
            if name.startswith(prefix) and storage.exists(spark, commit_path):
                return Write(
                    name, json.loads(storage.read_text(spark, commit_path)), [name]
                )
        return None


def publish_documents(
    output: Output,
    rendered: DataFrame,
    reports: Mapping[str, DataFrame],
    table: str = "manifest",
    folder: str | None = "documents",
    totals: Mapping[str, str] = SHEET_AGGREGATES,
) -> dict[str, int]:
    """Overwrite ``table`` with the rendered sheets, and overwrite the ``reports`` tables.

    Nothing is published unless every write succeeds. Documents overwrite files of the same name in
    ``folder``, or are stored in the table if ``folder`` is None. Returns the computed ``totals``,
    which are also saved in the table's metadata.
    """
    runs = recover_runs(output, table, folder or "documents", totals)
    stage_run = runs.commit if folder else partial(_prepare_with_totals, runs)
    run, *report_versions = run_concurrently(
        output.spark,
        partial(stage_run, rendered),
        *(partial(output.table(name).prepare, df) for name, df in reports.items()),
    )
    if folder:
        runs.move_into_place(run)
    runs.table.adopt(run)
    for name, version in zip(reports, report_versions):
        output.table(name).adopt(version)
    return run.totals


def recover_runs(
    output: Output,
    table: str,
    folder: str,
    totals: Mapping[str, str] = SHEET_AGGREGATES,
) -> DocumentRuns:
    """Return an output's ``DocumentRuns``, first publishing any run interrupted after commit."""
    runs = DocumentRuns(output.table(table), output.path(folder), totals)
    if interrupted_run := runs.unfinished():
        runs.move_into_place(interrupted_run)
        runs.table.adopt(interrupted_run)
    return runs


def _prepare_with_totals(runs: DocumentRuns, rendered: DataFrame) -> Write:
    observation = Observation()
    with small_arrow_batches(rendered.sparkSession):
        version = runs.table.prepare(
            rendered.observe(observation, *_build_aggregates(runs.totals))
        )
    return version._replace(totals=observation.get)


def _build_aggregates(totals: Mapping[str, str]) -> list[Column]:
    return [expr(expression).alias(name) for name, expression in totals.items()]
