"""Streaming jobs that monitor the render log of running fill jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, shiftright, size

from sheetmill.execution import join_skewed
from sheetmill.functions.dates import hours_after
from sheetmill.operators.numbering import BLOCK_BITS
from sheetmill.operators.requests import get_requested_forms, join_form_settings
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables
from sheetmill.streaming.history import union_with_history
from sheetmill.streaming.runner import run_stream

PROGRESS_SCHEMA = """form_id string, hour_start timestamp, n_written bigint, n_failed bigint,
    n_rosters bigint"""
ALERTS_SCHEMA = """form_id string, roster_id bigint, host_id bigint, due_at timestamp,
    n_failed bigint"""
_REQUEST_KEY = ["form_id", "roster_id"]


def stream_render_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain written and failed sheet counts per form and UTC hour in the ``progress`` table.

    All three metrics are distinct ID counts: written entries, failed entries and rosters. The
    streaming state is the set of IDs seen in each ID block, which deduplicates before the shuffle
    and limits per-key state to one block. Per-block counts are stored in ``blocks``.
    """
    output = Output(spark, output_dir)
    progress = output.table("progress", key=["form_id", "hour_start"])
    block_sizes = output.table("blocks", key=["form_id", "hour_no"])
    ids = (
        Tables(spark, data_dir)
        .stream("render_log")
        .selectExpr(
            "form_id",
            "floor(unix_seconds(logged_at) / 3600) AS hour_no",
            """stack(2, if(status = 'written', 'written', 'failed'), log_id, 'rosters', roster_id)
           AS (figure, id)""",
        )
    )
    block_key = ["hour_no", "form_id", "figure", "block"]
    by_block = ids.withColumn("block", shiftright("id", BLOCK_BITS)).groupBy(*block_key)
    counts = by_block.agg(size(collect_set("id")).alias("n_ids"))

    def apply_batch(batch: DataFrame) -> None:
        latest_counts = (
            union_with_history(block_sizes, batch)
            .groupBy(*block_key)
            .agg(F.max("n_ids").alias("n_ids"))
        )
        by_hour = latest_counts.groupBy(
            "form_id", expr("timestamp_seconds(hour_no * 3600) AS hour_start")
        )
        metrics = (
            expr(f"sum(if(figure = '{metric}', n_ids, 0)) AS n_{metric}")
            for metric in ("written", "failed", "rosters")
        )
        progress.upsert(by_hour.agg(*metrics))
        block_sizes.upsert(latest_counts)

    run_stream(counts, apply_batch, output, every_seconds)
    return progress.read_or_empty(PROGRESS_SCHEMA)


def stream_overdue_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
    due_after_hours: int = 24,
) -> DataFrame:
    """Maintain the ``alerts`` table of requests with no sheet written between export and deadline.

    A request is added on arrival and is overdue once its ``due_at`` has passed. It is removed when
    a log entry shows a sheet written on time. That entry may arrive before its roster or long
    after, so both streams are stored in the ``events`` table.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    alerts = output.table("alerts", key=_REQUEST_KEY)
    event_history = output.table("events", key=_REQUEST_KEY)
    requested_forms = get_requested_forms(tables.stream("rosters"))
    requests = join_form_settings(requested_forms, tables.forms).select(
        *_REQUEST_KEY, "host_id", "exported_at"
    )
    entries = tables.stream("render_log").selectExpr(
        *_REQUEST_KEY, "log_id", "logged_at", "status = 'written' AS is_written"
    )

    def apply_batch(batch: DataFrame) -> None:
        events = union_with_history(event_history, batch)
        request_windows = (
            events.filter("log_id IS NULL")
            .select(*_REQUEST_KEY, "host_id", "exported_at")
            .distinct()
            .withColumn("due_at", hours_after("exported_at", due_after_hours))
        )
        alerts.upsert(
            _get_unserved_requests(
                request_windows, events.filter("log_id IS NOT NULL")
            ),
            clear=request_windows,
        )
        event_history.upsert(events.distinct())

    events = requests.unionByName(entries, allowMissingColumns=True)
    run_stream(events, apply_batch, output, every_seconds)
    return alerts.read_or_empty(ALERTS_SCHEMA)


def _get_unserved_requests(request_windows: DataFrame, entries: DataFrame) -> DataFrame:
    distinct_entries = entries.drop("host_id", "exported_at").distinct()
    on_time_entries = join_skewed(
        distinct_entries, request_windows, _REQUEST_KEY
    ).filter("logged_at >= exported_at AND logged_at <= due_at")
    outcomes = on_time_entries.groupBy(*_REQUEST_KEY).agg(
        F.max("is_written").alias("is_served"), count("*").alias("n_entries")
    )
    return (
        request_windows.join(outcomes, _REQUEST_KEY, "left")
        .filter("is_served IS NOT TRUE")
        .selectExpr(
            *_REQUEST_KEY, "host_id", "due_at", "coalesce(n_entries, 0) AS n_failed"
        )
    )
