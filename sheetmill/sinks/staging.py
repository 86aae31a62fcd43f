"""A data source that stages a run's documents and commits them atomically.

Input rows have a ``path`` and a nullable ``content``. Each task attempt writes the contents to its
own staging files, validates their destination paths, and saves the remaining columns along with
the staging path in ``staged_as``. The commit exposes the rows of the attempts that Spark accepted
as Parquet files, then writes a commit marker. Failed or duplicate attempts therefore never affect
the result.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from sheetmill.rendering.files import Folder

# The commit marker, which contains the row schema.
COMMIT_FILE = "_committed.json"
_ROW_GROUP_BYTES = 4 << 20


class StagedDocuments(DataSource):
    """Writes to a new directory under the ``table`` URI, with a name starting with ``prefix``.

    The ``target`` option is the URI of the documents' destination directory.
    """

    @classmethod
    def name(cls) -> str:
        return "sheetmill_documents"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _RunWriter(
            *(self.options[name] for name in ("table", "prefix", "target")), schema
        )


@dataclass
class _TaskCommitMessage(WriterCommitMessage):
    rows_file: str | None


class _RunWriter(DataSourceArrowWriter):
    def __init__(
        self, table_uri: str, prefix: str, target_uri: str, schema: StructType
    ) -> None:
        self._own_uri = f"{table_uri}/{prefix}{uuid.uuid4().hex[:8]}"
        self._target_uri = target_uri
        self._record = StructType(
            [field for field in schema if field.name != "content"]
        ).json()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        folder = Folder(self._own_uri)
        target = Folder(self._target_uri)
        attempt_dir = f"_staged/{uuid.uuid4().hex}"
        file_counter = count()

        def stage_document(
            path: pa.StringScalar, content: pa.BinaryScalar
        ) -> str | None:
            if not content.is_valid:
                return None
            target.make_way(path.as_py())
            with folder.create(
                staged_path := f"{attempt_dir}/{next(file_counter)}"
            ) as stream:
                stream.write(content.as_buffer())
            return staged_path

        def stage_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            staged_paths = pa.array(
                map(stage_document, batch["path"], batch["content"]), pa.string()
            )
            metadata = batch.drop_columns("content").append_column(
                "staged_as", staged_paths
            )
            # A batch's columns share one buffer, so a copy is needed to free the contents.
            return metadata.take(pa.array(range(len(metadata)), pa.int32()))

        row_groups = _buffer_row_groups(map(stage_batch, iterator))
        if (first_group := next(row_groups, None)) is None:
            return _TaskCommitMessage(None)
        with folder.create(rows_file := f"{attempt_dir}/rows") as stream:
            with pq.ParquetWriter(
                stream, first_group.schema, compression="zstd"
            ) as writer:
                for row_group in chain([first_group], row_groups):
                    writer.write(row_group)
        return _TaskCommitMessage(rows_file)

    def commit(self, messages: list[_TaskCommitMessage]) -> None:
        folder = Folder(self._own_uri)
        for index, message in enumerate(messages):
            if message.rows_file:
                folder.move(message.rows_file, folder, f"part-{index:05d}.parquet")
        folder.write(COMMIT_FILE, self._record.encode())

    def abort(self, messages: list[_TaskCommitMessage | None]) -> None:
        """Delete the staging directory created by this writer."""
        Folder(self._own_uri).remove()


def _buffer_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches, as a Parquet writer keeps every row group's metadata in memory."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
