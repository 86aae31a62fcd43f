"""List and read individual files as DataFrame rows.

Executors list and open the files directly. Spark's built-in file sources would skip empty files
and names that start with a dot or an underscore, and hold the whole listing in one process.

Local listings are streamed in batches, and file metadata is fetched in parallel. On other file
systems, Arrow loads a directory's listing all at once. For a very large flat directory, provide a
Parquet table named ``INVENTORY.parquet`` with each file's ``file_path`` and, if known, its
``n_bytes`` and ``modified_at``. The inventory is then used instead of listing the directory.
"""

import gzip
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from sheetmill import storage
from sheetmill.execution import materialize
from sheetmill.rendering.files import COMPRESSION_SUFFIXES, FileEntry, Folder

TASK_BYTES = 128 << 20
BATCH_BYTES = 2 << 20
BATCH_NAMES = 4096
INVENTORY = "INVENTORY.parquet"
# Change detection: a file is considered unchanged if these columns match.
FILE_VERSION_COLUMNS = ["file_path", "n_bytes", "modified_at"]
ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "changed_at": pa.timestamp("us", "UTC"),
    }
)


def list_files(spark: SparkSession, location: str, ending: str = "") -> DataFrame:
    """List files recursively as ``folder``, relative ``file_path``, ``n_bytes``, ``modified_at``.

    ``location`` is a directory or a single file, and must exist. ``ending`` is a lowercase suffix
    that is matched case-insensitively.
    """
    if not storage.exists(spark, str(location)):
        raise FileNotFoundError(location)
    uri = storage.to_uri(spark, str(location))
    single_row_df = spark.range(1, numPartitions=1)
    if storage.is_file(spark, str(location)):
        uri, _, name = uri.rpartition("/")
        listing_df = single_row_df.select(lit(unquote(name)).alias("file_path"))
    elif storage.exists(spark, inventory_path := f"{location}/{INVENTORY}"):
        listing_df = _read_inventory(spark, inventory_path)
    else:
        listing_df = level_df = _list_folders(single_row_df.select(lit("")), uri)
        n_partitions = spark.sparkContext.defaultParallelism
        while not (
            subfolders_df := level_df.where("is_folder").select("file_path")
        ).isEmpty():
            level_df = _list_folders(subfolders_df.repartition(n_partitions), uri)
            listing_df = listing_df.union(level_df)
        listing_df = listing_df.where("NOT is_folder")
    files_df = _with_file_metadata(
        listing_df.where(lower("file_path").endswith(ending)), uri
    )
    return files_df.withColumn("folder", lit(uri))


def find_files(wanted: DataFrame, folder: str) -> DataFrame:
    """Like ``list_files``, but for the distinct ``file_path`` values in ``wanted`` only.

    The directory is not listed.
    """
    spark = wanted.sparkSession
    files_df = wanted.select("file_path")
    if not storage.exists(spark, str(folder)):
        raise FileNotFoundError(folder)
    if storage.exists(spark, inventory_path := f"{folder}/{INVENTORY}"):
        files_df = _read_inventory(spark, inventory_path).join(
            files_df, "file_path", "left_semi"
        )
    uri = storage.to_uri(spark, str(folder))
    return _with_file_metadata(files_df, uri).withColumn("folder", lit(uri))


def read_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``content`` and drop ``folder``, skipping files deleted since the listing."""
    n_bytes = files_df.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(
        n_bytes // TASK_BYTES, files_df.sparkSession.sparkContext.defaultParallelism
    )
    fetched_df = fetch_files(
        files_df.repartition(n_partitions, "file_path"), "file_path", must_exist=False
    )
    # Materialize so that the files are read once and every step of a job sees the same bytes.
    return materialize(fetched_df.where("content IS NOT NULL").drop("folder"))


def batch_entries(entries: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
    entries = iter(entries)
    while batch := list(islice(entries, BATCH_NAMES)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=ENTRY_SCHEMA)


def fetch_files(
    files_df: DataFrame, path: str, must_exist: bool = True, unpack: bool = False
) -> DataFrame:
    """Add each file's ``content``. ``path`` names the column of paths relative to ``folder``.

    If ``unpack`` is set, files ending in ``.gz`` are decompressed.
    """

    def read_file(folder: Folder, name: str) -> bytes | None:
        try:
            content = folder.read(name)
        except FileNotFoundError:
            if must_exist:
                raise
            return None
        return (
            gzip.decompress(content)
            if unpack and name.endswith(COMPRESSION_SUFFIXES["gzip"])
            else content
        )

    def fetch_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folders = {uri: Folder(uri) for uri in batch["folder"].unique().to_pylist()}
            contents, n_bytes = [], 0
            for end, row in enumerate(batch.select(["folder", path]).to_pylist(), 1):
                contents.append(read_file(folders[row["folder"]], row[path]))
                n_bytes += len(contents[-1] or b"")
                if n_bytes >= BATCH_BYTES or end == len(batch):
                    batch_slice = batch[end - len(contents) : end]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    schema = StructType([*files_df.schema, StructField("content", BinaryType())])
    return files_df.mapInArrow(fetch_contents, schema)


def _read_inventory(spark: SparkSession, path: str) -> DataFrame:
    inventory_df = spark.read.schema(from_arrow_schema(ENTRY_SCHEMA)).parquet(path)
    latest_metadata = F.max(struct("modified_at", "n_bytes")).alias("newest")
    return (
        inventory_df.groupBy("file_path")
        .agg(latest_metadata)
        .select("file_path", "newest.*")
    )


def _list_folders(subfolders_df: DataFrame, uri: str) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        paths = (path for batch in batches for path in batch[0].to_pylist())
        return batch_entries(entry for path in paths for entry in folder.entries(path))

    return materialize(
        subfolders_df.mapInArrow(list_entries, from_arrow_schema(ENTRY_SCHEMA))
    )


def _with_file_metadata(files_df: DataFrame, uri: str) -> DataFrame:
    """Fetch missing sizes and modification times, dropping any file the lookup cannot find."""

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch[0].to_pylist())
        return batch_entries(filter(None, map(Folder(uri).details, paths)))

    files_df = files_df.to(from_arrow_schema(ENTRY_SCHEMA))
    has_metadata = "n_bytes >= 0 AND isnotnull(modified_at)"
    missing_metadata_df = files_df.where(f"({has_metadata}) IS NOT TRUE").select(
        "file_path"
    )
    partitioned_df = missing_metadata_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    enriched_df = files_df.where(has_metadata).union(
        partitioned_df.mapInArrow(fetch_metadata, from_arrow_schema(ENTRY_SCHEMA))
    )
    return materialize(enriched_df.select(FILE_VERSION_COLUMNS))
