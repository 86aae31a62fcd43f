"""Versioned output tables in plain Parquet or JSON. Data files are never modified or deleted.

Each write goes to a new numbered subdirectory of the table, and becomes visible only once the
``_CURRENT`` file points to it. Readers never see a partial write, and an interrupted job leaves
the table unchanged. Concurrent writers are not supported.

A keyed table is partitioned by a hash bucket of its key. A lookup reads only the buckets of the
requested keys, and an upsert rewrites only those buckets, like a dynamic partition overwrite that
keeps the old files. A table starts with one bucket per core, and is rebucketed whenever the average
bucket exceeds ``BUCKET_BYTES``, so the cost per key does not grow with the table.
"""

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import nullcontext, suppress
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from sheetmill import storage
from sheetmill.execution import (
    cached,
    join_skewed,
    run_concurrently,
    source_bytes,
    concurrent_output_writers,
    prefiltered_anti_join,
)

BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 100_000
MAX_BUCKET_FILES = 8
# Each open file buffers a row group in memory, and a task may write to many partitions at once.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 << 20}
_WRITE_NAME_PATTERN = re.compile(r"\d{8}-[0-9a-f]{8}")
_METADATA_FILE = "_write.json"
_POINTER_FILE = "_CURRENT"
_COMPRESSION = {"parquet": "zstd", "json": "none"}


class Write(NamedTuple):
    """Metadata for one table version, including its data ``folders`` and optional ``totals``."""

    name: str
    schema: dict
    folders: list[str]
    format: str = "parquet"
    n_buckets: int = 0
    n_bytes: int = 0
    totals: dict | None = None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of an output table."""
    return Table(spark, str(path)).read()


@dataclass(frozen=True)
class Table:
    """A versioned table. Rows that share a ``key`` are looked up and replaced as a group."""

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    compression: str | None = None

    def exists(self) -> bool:
        return storage.exists(self.spark, f"{self.path}/{_POINTER_FILE}")

    def current(self) -> Write:
        if not self.exists():
            raise FileNotFoundError(f"no finished table at {self.path}")
        metadata_path = f"{self.path}/{self._current_name()}/{_METADATA_FILE}"
        return Write(**json.loads(storage.read_text(self.spark, metadata_path)))

    def next_number(self) -> int:
        return int(self._current_name()[:8]) + 1 if self.exists() else 1

    def new_name(self) -> str:
        return f"{self.next_number():08d}-{uuid.uuid4().hex[:8]}"

    def read(self, version: Write | None = None) -> DataFrame:
        version = version or self.current()
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return self._no_rows(schema)
        folders = [f"{self.path}/{folder}" for folder in version.folders]
        df = self.spark.read.load(folders, version.format, schema)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else self._no_rows(schema)

    def lookup(self, wanted: DataFrame, schema: StructType | str) -> DataFrame:
        """Like ``read_or_empty``, but return only the rows whose key appears in ``wanted``."""
        if not self.exists():
            return self._no_rows(schema)
        version = self.current()
        keys = self._keys_of(wanted, version).distinct()
        pruned_df = self.read(version._replace(folders=self._folders_of(keys, version)))
        return join_skewed(pruned_df, keys, self.key, "left_semi").select(
            pruned_df.columns
        )

    def settle_buckets(self, expected_bytes: int) -> int:
        """Return the bucket count for the next write, rebucketing the table if needed.

        For a new table, the count is estimated from ``expected_bytes``.
        """
        if self.exists():
            return self._with_enough_buckets(self.current()).n_buckets
        return max(
            _estimate_bucket_count(expected_bytes),
            self.spark.sparkContext.defaultParallelism,
        )

    def deal(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Add ``key_bucket`` and repartition to one partition per bucket.

        Call this while the rows are still narrow. Derived DataFrames can then be joined on bucket
        and key, and written, without another shuffle.
        """
        bucket = self._bucket(n_buckets).cast("int")
        return df.withColumn("key_bucket", bucket).repartitionById(
            n_buckets, col("key_bucket")
        )

    def replace(self, df: DataFrame, n_input_buckets: int = 0) -> None:
        """Overwrite the table with ``df``. Pass ``n_input_buckets`` if it is already bucketed."""
        empty_version = (
            Write("", {}, [], n_buckets=n_input_buckets) if n_input_buckets else None
        )
        self.adopt(self.prepare(df, empty_version, is_dealt=bool(n_input_buckets)))

    def append(self, df: DataFrame) -> None:
        self.adopt(self.prepare(df, self.current() if self.exists() else None))

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, is_dealt: bool = False
    ) -> None:
        """Delete the existing rows for all keys in ``df`` or ``clear``, and insert ``df``.

        Set ``is_dealt`` if ``df`` was bucketed with ``deal`` and then materialized, to rewrite the
        buckets without a shuffle. This adds files to each bucket, so they are still compacted once
        they average ``MAX_BUCKET_FILES`` files.
        """
        if not self.exists():
            self.replace(df)
            return
        version = self._with_enough_buckets(self.current())
        keys = self._keys_of(df, version)
        if clear is not None:
            keys = keys.union(self._keys_of(clear, version))
        with nullcontext() if is_dealt else cached(df), cached(keys.distinct()) as keys:
            affected_folders = self._folders_of(keys, version)
            existing_df = self.read(version._replace(folders=affected_folders))
            if skip_shuffle := is_dealt and len(
                existing_df.inputFiles()
            ) < MAX_BUCKET_FILES * len(affected_folders):
                retained_df = prefiltered_anti_join(
                    existing_df, keys, partial(self.deal, n_buckets=version.n_buckets)
                )
            else:
                retained_df = prefiltered_anti_join(existing_df, keys)
            base_version = version._replace(
                folders=sorted(set(version.folders) - set(affected_folders)),
                n_bytes=version.n_bytes
                - (source_bytes(existing_df) if affected_folders else 0),
            )
            self.adopt(
                self.prepare(df.unionByName(retained_df), base_version, skip_shuffle)
            )

    def prepare(
        self, df: DataFrame, base_version: Write | None = None, is_dealt: bool = False
    ) -> Write:
        """Stage ``df`` as a new version, appended to ``base_version`` if one is given.

        The version is not visible to readers until it is passed to ``adopt``.
        """
        name = self.new_name()
        folder = f"{self.path}/{name}"
        version = Write(name, df.schema.jsonValue(), [name], self.format)
        if self.key:
            n_buckets = (
                base_version.n_buckets
                if base_version
                else self.spark.sparkContext.defaultParallelism
            )
            bucketed_df = df.withColumn("key_bucket", self._bucket(n_buckets))
            partitioned_df = (
                bucketed_df if is_dealt else bucketed_df.hint("rebalance", "key_bucket")
            )
            self._save(partitioned_df, folder, ["key_bucket"])
            bucket_dirs = [
                entry
                for entry in storage.list_names(self.spark, folder)
                if "=" in entry
            ]
            version = version._replace(
                folders=[f"{name}/{bucket_dir}" for bucket_dir in bucket_dirs],
                n_buckets=n_buckets,
                n_bytes=source_bytes(self.read(version))
                + (base_version.n_bytes if base_version else 0),
            )
        else:
            self._save(df, folder, self.partition_by)
        return (
            version._replace(folders=base_version.folders + version.folders)
            if base_version
            else version
        )

    def adopt(self, version: Write) -> None:
        """Publish a staged version by writing its metadata and updating the pointer file."""
        metadata = json.dumps(version._asdict())
        storage.write_text(
            self.spark, f"{self.path}/{version.name}/{_METADATA_FILE}", metadata
        )
        storage.write_text(self.spark, f"{self.path}/{_POINTER_FILE}", version.name)

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        options = {"compression": self.compression or _COMPRESSION[self.format]}
        if partition_by:
            options |= _SMALL_ROW_GROUP_OPTIONS
        with (
            concurrent_output_writers(df.sparkSession)
            if partition_by
            else nullcontext()
        ):
            df.write.save(folder, self.format, "append", list(partition_by), **options)

    def _current_name(self) -> str:
        """Return the current version name, listing the table only if the pointer is mid-write."""
        with suppress(Py4JJavaError):
            name = storage.read_text(self.spark, f"{self.path}/{_POINTER_FILE}")
            if _WRITE_NAME_PATTERN.fullmatch(name):
                return name
        return max(
            name
            for name in filter(
                _WRITE_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
            )
            if storage.exists(self.spark, f"{self.path}/{name}/{_METADATA_FILE}")
        )

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    def _with_enough_buckets(self, version: Write) -> Write:
        """Rebucket if needed. New buckets are 25% full, so this happens once per 4x growth."""
        if (
            version.n_bytes > BUCKET_BYTES * version.n_buckets
            and version.n_buckets < MAX_BUCKETS
        ):
            empty_version = version._replace(
                folders=[], n_buckets=_estimate_bucket_count(version.n_bytes), n_bytes=0
            )
            version = self.prepare(self.read(version), empty_version)
            self.adopt(version)
        return version

    def _keys_of(self, df: DataFrame, version: Write) -> DataFrame:
        """Select the key columns, cast to their stored types because the hash is type-dependent."""
        schema = StructType.fromJson(version.schema)
        return df.select(*(col(name).cast(schema[name].dataType) for name in self.key))

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), n_buckets)

    def _folders_of(self, keys: DataFrame, version: Write) -> list[str]:
        bucket_ids = {
            bucket_id
            for (bucket_id,) in keys.select(self._bucket(version.n_buckets))
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in version.folders
            if int(folder.rpartition("=")[2]) in bucket_ids
        ]


class Output:
    """A job's output directory. Defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else storage.new_shared_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, **table_options) -> Table:
        return Table(self.spark, self.path(name), **table_options)

    def tables(self) -> list[Table]:
        """List the published tables in this directory."""
        candidates = map(self.table, storage.list_names(self.spark, self.folder))
        return [table for table in candidates if table.exists()]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def publish(self, **tables: DataFrame) -> None:
        """Overwrite the given tables concurrently."""
        write_tasks = (
            partial(self.table(name).replace, df) for name, df in tables.items()
        )
        run_concurrently(self.spark, *write_tasks)


def _estimate_bucket_count(n_bytes: int) -> int:
    return min(4 * n_bytes // BUCKET_BYTES, MAX_BUCKETS)
