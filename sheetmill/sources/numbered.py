"""Persisted, pre-numbered roster lines that downstream jobs can read without a shuffle.

The lines are stored as a bucketed, sorted Parquet table. Bucketing by roster and candidate block
spreads a consolidated export across all buckets, and joins shuffle only the request side.

Each write records its source files. If the source changes are append-only, only the new files are
read and only their rosters are renumbered. All other lines are copied within their buckets.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sheetmill import storage
from sheetmill.execution import materialize, source_bytes
from sheetmill.operators.numbering import (
    BLOCK_KEY,
    join_stored,
    number_candidates,
    stored_block_id,
)
from sheetmill.sinks.tables import Output, Table, Write
from sheetmill.sources.tables import Tables

BUCKET_BYTES = 64 << 20
# Limits the size of the file path filter. More new files than this trigger a full rebuild.
MAX_ADDED_FILES = 10_000
_SOURCE_FILE_COLUMNS = [
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
]
_SORT_KEY = [*BLOCK_KEY, "candidate_no"]


def write_numbered_lines(tables: Tables, table: Table) -> None:
    """Overwrite ``table`` with the deduplicated lines, their numbers and their roster totals."""
    spark = tables.spark
    n_bytes = source_bytes(tables.roster_rows)
    n_buckets = min(
        max(n_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows = tables.roster_rows
    unchanged_lines = None
    write_name = table.new_name()
    rows.select(_SOURCE_FILE_COLUMNS).distinct().write.parquet(
        _sources_folder(table, write_name)
    )
    # Rebucket once the buckets have doubled in size, which requires a full rebuild.
    if table.exists() and n_buckets < 2 * (previous := table.current()).n_buckets:
        if (
            added_files := _find_added_files(table, previous.name, write_name)
        ) is not None:
            new_rows = rows.filter(col("_metadata.file_path").isin(added_files))
            rows, unchanged_lines = _split_affected_rosters(
                _read_bucketed_table(table, previous), new_rows
            )
            n_buckets = previous.n_buckets

    lines = number_candidates(rows).withColumn("block", stored_block_id())
    location = storage.qualify_path(spark, f"{table.path}/{write_name}")
    # Repartition by the bucket key so that one task writes each bucket as a single file.
    lines = lines.repartition(n_buckets, *BLOCK_KEY)
    if unchanged_lines is not None:
        lines = lines.unionByName(unchanged_lines)
    lines.write.bucketBy(n_buckets, *BLOCK_KEY).sortBy(*_SORT_KEY).saveAsTable(
        _catalog_name(location), "parquet", path=location, compression="zstd"
    )
    write = Write(
        write_name,
        lines.schema.toNullable().jsonValue(),
        [write_name],
        n_buckets=n_buckets,
    )
    table.adopt(write._replace(totals=_fingerprint(tables.roster_rows)))


def is_up_to_date(tables: Tables, table: Table) -> bool:
    return table.exists() and table.current().totals == _fingerprint(tables.roster_rows)


def with_numbered_lines(tables: Tables, numbered_dir: str | None) -> Tables:
    """Return ``tables``, using the stored lines as ``roster_rows`` if ``numbered_dir`` is set.

    Raises ``ValueError`` if the stored lines are stale.
    """
    if numbered_dir is None:
        return tables
    table = Output(tables.spark, numbered_dir).table("numbered")
    write = table.current()
    if not is_up_to_date(tables, table):
        raise ValueError(
            f"roster_rows has changed since it was numbered into {numbered_dir}"
        )
    return tables.replace(roster_rows=_read_bucketed_table(table, write))


def _read_bucketed_table(table: Table, write: Write) -> DataFrame:
    """Read the table, registering it if needed: Spark gets bucket specs only from the catalog."""
    spark = table.spark
    location = storage.qualify_path(spark, f"{table.path}/{write.name}")
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {_catalog_name(location)}
            ({StructType.fromJson(write.schema).toDDL()}) USING parquet
            CLUSTERED BY ({", ".join(BLOCK_KEY)}) SORTED BY ({", ".join(_SORT_KEY)})
            INTO {write.n_buckets} BUCKETS LOCATION '{escaped_location}'""")
    return spark.table(_catalog_name(location))


def _sources_folder(table: Table, write_name: str) -> str:
    return f"{table.path}/sources/{write_name}"


def _find_added_files(table: Table, *write_names: str) -> list[str] | None:
    """Return the source files added between two writes, or None if a full rebuild is needed."""
    folders = [_sources_folder(table, name) for name in write_names]
    if not storage.exists(table.spark, folders[0]):
        return None
    previous, current = map(table.spark.read.parquet, folders)
    if not previous.subtract(current).isEmpty():
        return None
    added = [
        source.file_path
        for source in current.subtract(previous).take(MAX_ADDED_FILES + 1)
    ]
    return added if len(added) <= MAX_ADDED_FILES else None


def _split_affected_rosters(
    stored: DataFrame, new_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all rows of the rosters in ``new_rows``, and the stored lines of all other rosters."""
    affected_ids = materialize(new_rows.select("roster_id").distinct())
    affected_rows = join_stored(stored, affected_ids, "left_semi").select(
        new_rows.columns
    )
    return affected_rows.union(new_rows), join_stored(stored, affected_ids, "left_anti")


def _fingerprint(df: DataFrame) -> dict:
    """Fingerprint a table by its total size and file names, without running a Spark job."""
    names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    return {"source_bytes": source_bytes(df), "source_files": _digest("/".join(names))}


def _catalog_name(location: str) -> str:
    return f"sheetmill_numbered_{_digest(location)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
