"""Spark execution helpers for broadcast joins, data skew, lineage and parallelism."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    explode,
    expr,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.datasource import DataSource

from sheetmill import storage

BROADCAST_LIMIT_BYTES = 10 << 20
MIN_SPLIT_BYTES = 4 << 20
MAX_SALTS = 256
MAX_BITMAP_BITS = 1 << 28
MAX_OPEN_FILES = 32
PYTHON_BATCH_BYTES = 4 << 20
SORT_SPLIT_BYTES = 16 << 20
MAX_SORT_TASKS = 50_000
_BITMAP_ROW_WORDS = 8
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[SparkSession, str], str | None] = {}
_CONF_LOCK = threading.Lock()


def materialize(
    frame: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so the result survives executor loss."""
    spark = frame.sparkSession
    scratch_dir = storage.create_scratch_folder(spark)
    frame.write.parquet(scratch_dir, "append", list(partition_by), compression)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost partitions are recomputed."""
    was_cached = frame.is_cached
    try:
        yield frame if was_cached else frame.persist()
    finally:
        if not was_cached:
            frame.unpersist()


def source_bytes(frame: DataFrame) -> int:
    """Return the total on-disk size of the sources of ``frame``. Unknown sizes count as 2^63."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(frame: DataFrame, limit_bytes: int | None = None) -> bool:
    """Return whether the total source size of ``frame`` is within the limit."""
    return source_bytes(frame) <= (
        BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table's sources are known to be small.

    Spark's own estimate multiplies the sizes of joined tables, so it would shuffle all
    candidates just to join them to a layout of a few hundred rows.
    """
    return broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def collect_if_small(lookup_df: DataFrame) -> list[Row] | None:
    """Collect a string or binary table, or return None if too large to broadcast uncompressed."""
    n_bytes = sum(zeroifnull(F.sum(octet_length(name))) for name in lookup_df.columns)
    if (
        is_small(lookup_df)
        and lookup_df.coalesce(1).agg(n_bytes).first()[0] <= BROADCAST_LIMIT_BYTES
    ):
        return lookup_df.collect()
    return None


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Join rows to a lookup table with few keys but large values, such as form templates.

    If the lookup is too large to broadcast, a plain join would run only one task per key. In that
    case, rows are salted by a hash of ``salt_by`` and the lookup is replicated for each salt.
    """
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), key)
    n_salts = min(rows.sparkSession.sparkContext.defaultParallelism, MAX_SALTS)
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted_df = rows.withColumn("salt", pmod(xxhash64(*salt_by), n_salts).cast("int"))
    return salted_df.join(replicated_df.hint("shuffle_hash"), [key, "salt"]).drop(
        "salt"
    )


def join_skewed(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate in a way that lets AQE split skewed partitions.

    AQE only splits a partition if both sides come directly from a shuffle, which an aggregate just
    grouped by ``keys`` does not. Adding a derived column to the join key forces that shuffle.
    """
    key_hash = F.hash(*keys)
    joined_df = rows.withColumn("key_hash", key_hash).join(
        summary_df.withColumn("key_hash", key_hash), ["key_hash", *keys], how
    )
    return joined_df.drop("key_hash")


def bitmap_prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, passing: bool = True
) -> DataFrame:
    """Filter out most rows whose ``key`` is not in ``wanted``, map-side, before any shuffle.

    The keys of ``wanted`` are hashed into a broadcast bitmap of at most 32 MiB. Like a Bloom filter,
    it allows false positives but no false negatives, so an exact join must follow. The key type must
    match on both sides. With ``passing=False``, return the rejected rows instead.
    """
    bits_per_row = 64 * _BITMAP_ROW_WORDS
    bit = pmod(
        xxhash64(key), min(bits_per_row + 8 * source_bytes(wanted), MAX_BITMAP_BITS)
    )
    words = (
        expr(
            f"bit_or(if(bit % {bits_per_row} DIV 64 = {i}, shiftleft(1L, int(bit % 64)), 0))"
        )
        for i in range(_BITMAP_ROW_WORDS)
    )
    bitmap = (
        wanted.select(bit.alias("bit"))
        .groupBy(expr(f"bit DIV {bits_per_row}").alias("bitmap_row"))
        .agg(array(*words).alias("bitmap_words"))
    )
    word = bitmap["bitmap_words"][(bit % bits_per_row / 64).cast("int")]
    is_set = (bitmap["bitmap_row"] == floor(bit / bits_per_row)) & (
        bit_get(word, bit % 64) == 1
    )
    return rows.join(broadcast(bitmap), is_set, "left_semi" if passing else "left_anti")


def exclude_matching_keys(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``other_df``, shuffling only the keys of the rest."""
    unmatched_keys = rows.select(key).join(
        other_df.select(key).distinct(), key, "left_anti"
    )
    return bitmap_prefilter(rows, unmatched_keys, key).join(
        unmatched_keys, key, "left_semi"
    )


def prefiltered_anti_join(
    rows: DataFrame,
    keys: DataFrame,
    deal: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Anti join on all columns of ``keys`` while shuffling as few wide rows as possible.

    A bitmap prefilter lets most rows bypass the join. The remaining candidates are joined on their
    keys first, so that rows are not shuffled just to be dropped. ``deal`` is applied to the few rows
    that are shuffled. Both sides are scanned several times, and their key types must match.
    """

    def exact_anti_join(df: DataFrame) -> DataFrame:
        return join_skewed(df, keys, keys.columns, "left_anti")

    if is_small(rows):
        return deal(exact_anti_join(rows)).select(rows.columns)
    fingerprint = xxhash64(*keys.columns).alias("fingerprint")
    hashed_df = rows.select("*", fingerprint)
    excluded_hashes = keys.select(fingerprint)
    unmatched_df = bitmap_prefilter(
        hashed_df, excluded_hashes, "fingerprint", passing=False
    )
    candidates_df = bitmap_prefilter(hashed_df, excluded_hashes, "fingerprint")
    shuffled_df = deal(
        exact_anti_join(
            bitmap_prefilter(
                candidates_df, exact_anti_join(candidates_df), "fingerprint"
            )
        )
    )
    return unmatched_df.select(rows.columns).union(shuffled_df.select(rows.columns))


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input too small for one split per core, to parallelize costly per-row work.

    Without ``keys``, rows are distributed round-robin.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *keys)
        if is_small(frame, cores * MIN_SPLIT_BYTES)
        else frame
    )


def distribute(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by all of ``keys``, even if already partitioned by a skewed one among them."""
    repartitioned_df = repartition_if_small(frame, *keys)
    return frame.repartition(*keys) if repartitioned_df is frame else repartitioned_df


def with_columns_no_inline(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins don't recompute them.

    The optimizer inlines a projected expression into every filter on it, but not generator output.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", inline(array(values)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to a few megabytes within the context.

    Spark's default batches hold thousands of rows, which is too many when each row is a whole file.
    A limit already set on the session is therefore only respected if it is smaller.
    """
    return _temporary_conf(
        spark,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        PYTHON_BATCH_BYTES,
        own_will_do=lambda: 0
        < spark._jconf.arrowMaxBytesPerBatch()
        <= PYTHON_BATCH_BYTES,
    )


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep one writer open per output partition within the context, to avoid sorting and spilling.

    A task that writes more than ``MAX_OPEN_FILES`` partitions sorts its remaining rows.
    """
    return _temporary_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    )


@contextmanager
def small_sorts(rows: DataFrame) -> Iterator[None]:
    """Size partitions within the context so that tasks can sort ``rows`` without spilling.

    Rows are many times larger in memory than on disk, so they are read in small splits and shuffled
    into the same number of partitions. AQE coalesces any that turn out to be tiny.
    """
    spark = rows.sparkSession
    n_tasks = min(source_bytes(rows) // SORT_SPLIT_BYTES, MAX_SORT_TASKS)
    split_conf = _temporary_conf(
        spark,
        "spark.sql.files.maxPartitionBytes",
        SORT_SPLIT_BYTES,
        own_will_do=lambda: spark._jconf.filesMaxPartitionBytes() <= SORT_SPLIT_BYTES,
    )
    shuffle_conf = _temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", n_tasks
    )
    with split_conf, (
        shuffle_conf if n_tasks > spark._jconf.numShufflePartitions() else nullcontext()
    ):
        yield


def create_counts_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    columns = (lit(count).cast("bigint").alias(name) for name, count in counts.items())
    return spark.range(1, numPartitions=1).select(*columns)


def registered(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for this session and thread, and return its format name."""
    # Spark resolves the name through the thread's active session, which a new thread lacks.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    registered_key = f"spark.sheetmill.registered.{source.name()}"
    if not spark.conf.get(registered_key, None):
        spark.dataSource.register(source)
        spark.conf.set(registered_key, "true")
    return source.name()


@contextmanager
def _temporary_conf(
    spark: SparkSession,
    name: str,
    value: int,
    own_will_do: Callable[[], bool] = lambda: True,
) -> Iterator[None]:
    """Override a Spark config until the last thread exits the context.

    A value set by the user is left in place if ``own_will_do()`` returns True.
    """
    conf_key = spark, name
    with _CONF_LOCK:
        current_value = spark.conf.get(name, None)
        if (
            should_override := conf_key in _CONF_REF_COUNTS
            or current_value is None
            or not own_will_do()
        ):
            _ORIGINAL_CONF_VALUES.setdefault(conf_key, current_value)
            spark.conf.set(name, value)
            _CONF_REF_COUNTS[conf_key] += 1
    try:
        yield
    finally:
        if should_override:
            with _CONF_LOCK:
                _CONF_REF_COUNTS[conf_key] -= 1
                if not _CONF_REF_COUNTS[conf_key]:
                    del _CONF_REF_COUNTS[conf_key]
                    if (original_value := _ORIGINAL_CONF_VALUES.pop(conf_key)) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, original_value)
