"""A streaming source for new and overwritten files in a folder.

Spark's built-in file source tracks files by path only, so it misses re-uploads, and it also skips
hidden and empty files. This source instead scans the folder once per micro-batch and deduplicates
file versions against the stream's checkpointed state. It does not depend on timestamp order, so it
also detects files that arrive with old modification times or as part of a moved folder.

If the folder has an inventory (see ``folders``), its row groups are split across tasks instead of
listing the folder, so no task holds every file name, regardless of the subfolder layout.
"""

import time
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, struct
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sheetmill import storage
from sheetmill.execution import registered
from sheetmill.rendering.files import FileEntry, Folder
from sheetmill.sources.folders import (
    BATCH_NAMES,
    ENTRY_SCHEMA,
    FILE_VERSION_COLUMNS,
    INVENTORY,
    batch_entries,
)

MAX_SCAN_TASKS = 64
INVENTORY_TASK_BYTES = 16 << 20


def watch_folder(spark: SparkSession, folder: str, ending: str = "") -> DataFrame:
    """Stream one ``list_files`` row per file version, without opening the files.

    A batch retried after a restart rescans the folder's current state and emits every version that
    completed batches have not. The sink must be idempotent, as it may receive the same files again.
    """
    if not storage.exists(spark, str(folder)):
        raise FileNotFoundError(folder)
    uri = storage.to_uri(spark, str(folder))
    scans = spark.readStream.load(
        format=registered(spark, FolderScanDataSource),
        folder=uri,
        n_tasks=min(spark.sparkContext.defaultParallelism, MAX_SCAN_TASKS),
        task_bytes=INVENTORY_TASK_BYTES,
    )
    versions = scans.where(lower("file_path").endswith(ending)).distinct()
    return versions.select(*FILE_VERSION_COLUMNS, lit(uri).alias("folder"))


def get_latest_versions(batch_df: DataFrame) -> DataFrame:
    """Return the latest version of each file in a batch, since an inventory may list several."""
    latest = F.max(struct("modified_at", "n_bytes", "folder")).alias("newest")
    return batch_df.groupBy("file_path").agg(latest).select("file_path", "newest.*")


class FolderScanDataSource(DataSource):
    """A data source that lists every file under the ``folder`` URI in each micro-batch.

    A listing is split across ``n_tasks`` tasks; an inventory uses one task per ``task_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "sheetmill_folder_scans"

    def schema(self) -> StructType:
        return from_arrow_schema(ENTRY_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        sizes = (int(self.options[name]) for name in ("n_tasks", "task_bytes"))
        return _FolderScanReader(self.options["folder"], *sizes)


@dataclass
class _ScanPartition(InputPartition):
    """One of ``n_shares`` partitions of ``inventory_file``, or of the folder listing if unset."""

    no: int
    n_shares: int
    inventory_file: str | None = None


class _FolderScanReader(DataSourceStreamReader):
    def __init__(self, uri: str, n_tasks: int, task_bytes: int) -> None:
        self._uri = uri
        self._n_tasks = n_tasks
        self._task_bytes = task_bytes

    def initialOffset(self) -> dict:
        return {"scan": 0}

    def latestOffset(self) -> dict:
        """Return a new offset to trigger a scan. It is never compared with file timestamps."""
        return {"scan": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[_ScanPartition]:
        folder = Folder(self._uri)
        if not folder.has(INVENTORY):
            return [_ScanPartition(i, self._n_tasks) for i in range(self._n_tasks)]
        partitions = []
        for entry in _list_inventory_files(folder):
            n_splits = 1 + entry.n_bytes // self._task_bytes
            partitions += (
                _ScanPartition(i, n_splits, entry.file_path) for i in range(n_splits)
            )
        return partitions

    def read(self, share: _ScanPartition | None) -> Iterator[pa.RecordBatch]:
        if share is None:
            return iter(())
        scan = _scan_inventory if share.inventory_file else _scan_listing
        return batch_entries(filter(None, scan(Folder(self._uri), share)))


def _scan_listing(folder: Folder, share: _ScanPartition) -> Iterator[FileEntry | None]:
    """Recursively list the top-level entries that hash to this partition."""
    partition_entries = (
        entry
        for entry in folder.entries("")
        if zlib.crc32(entry.file_path.encode()) % share.n_shares == share.no
    )
    return _walk_files(partition_entries, folder)


def _walk_files(
    entries: Iterable[FileEntry], folder: Folder
) -> Iterator[FileEntry | None]:
    for entry in entries:
        if entry.is_folder:
            with suppress(FileNotFoundError):
                yield from _walk_files(folder.entries(entry.file_path), folder)
        else:
            yield folder.details(entry.file_path) if entry.n_bytes is None else entry


def _list_inventory_files(folder: Folder) -> list[FileEntry]:
    """List the inventory's data files, skipping hidden ones. It may be one file or a folder."""
    root = folder.details(INVENTORY) or FileEntry(INVENTORY, is_folder=True)
    parts = filter(None, _walk_files([root], folder))
    return [
        part
        for part in parts
        if not any(marker in part.file_path for marker in ("/_", "/."))
    ]


def _scan_inventory(
    folder: Folder, share: _ScanPartition
) -> Iterator[FileEntry | None]:
    """Yield the files listed in this partition's row groups, looking up any missing metadata.

    If the inventory has been replaced since the scan began, the next scan reads the new one.
    """
    with suppress(FileNotFoundError), folder.open(share.inventory_file) as stream:
        parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
        if row_groups := range(share.no, parquet_file.num_row_groups, share.n_shares):
            for batch in parquet_file.iter_batches(
                BATCH_NAMES, row_groups, FILE_VERSION_COLUMNS
            ):
                for path, n_bytes, modified_at in zip(*_extract_version_columns(batch)):
                    if (
                        path
                        and modified_at is not None
                        and n_bytes is not None
                        and n_bytes >= 0
                    ):
                        yield FileEntry(path, False, n_bytes, modified_at)
                    elif path:
                        yield folder.details(path)


def _extract_version_columns(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield paths, sizes and microsecond timestamps, filling missing columns with nulls."""
    for name in FILE_VERSION_COLUMNS:
        column = batch[name] if name in batch.column_names else pa.nulls(len(batch))
        values = column.cast(ENTRY_SCHEMA.field(name).type, safe=False)
        yield (values.cast(pa.int64()) if name == "modified_at" else values).to_pylist()
