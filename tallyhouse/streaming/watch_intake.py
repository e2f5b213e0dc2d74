"""Clean and deduplicate a stream of viewing sessions, and maintain daily watch time totals."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import round_money_or_zero
from tallyhouse.plans.viewing import strict
from tallyhouse.plans.viewing.reports import MINUTES_COLUMN
from tallyhouse.plans.viewing.schema import WATCH_HISTORY
from tallyhouse.sources.layouts import by_day
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.streaming.runner import start_incremental_load

DAILY_WATCH_TIME = "daily_watch_time"


def start_watch_ingestion(
    warehouse: Warehouse,
    raw_sessions: DataFrame,
    checkpoint_path: str,
    interval: str | None = None,
    layout: Callable[[str], str] = by_day,
) -> StreamingQuery:
    """Maintain a typed ``watch_history`` and its ``DAILY_WATCH_TIME`` rollup from a raw stream.

    Args:
        layout: The date partitioning of the typed table. Use ``by_month`` if daily partitions
            would produce small files.
    """
    apply_batch = partial(take_in_sessions, partition_by=layout("watch_date"))
    return start_incremental_load(
        warehouse, raw_sessions, apply_batch, checkpoint_path, interval
    )


def take_in_sessions(load: Load, raw: DataFrame, partition_by: str) -> None:
    """Append previously unseen sessions and add them to the totals per date and device type.

    Rows are deduplicated by a SHA-256 ``fingerprint`` of all their raw values. Duplicates have the
    same date, so only the batch's date partitions are scanned.
    """
    table_name = WATCH_HISTORY.name
    fingerprint = unhex(sha2(to_json(array(*WATCH_HISTORY.columns)), 256))
    cleaned = strict.clean(table_name, raw.withColumn("fingerprint", fingerprint))
    new_rows = load.append_new(
        table_name, cleaned, ["fingerprint"], partition_by, by_digest=True
    )
    increments = new_rows.select(
        "watch_date",
        "device_type",
        lit(1).cast("bigint").alias("session_rows"),
        round_money_or_zero(col(MINUTES_COLUMN)).alias("total_watch_time_minutes"),
    )
    load.add_to_sums(DAILY_WATCH_TIME, increments, ["watch_date", "device_type"])
