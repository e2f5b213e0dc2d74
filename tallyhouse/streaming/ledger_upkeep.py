"""Maintain a restaurant ledger from a stream of order line and payment changes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.restaurant import ledger
from tallyhouse.plans.restaurant.schema import LEDGER_CHANGES
from tallyhouse.sources.files import read_exports
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start_incremental_load, read_stream


def start_ledger_maintenance(
    spark: SparkSession,
    input_folder: str,
    changes_folder: str,
    output_folder: str,
    checkpoint_path: str,
    run_time: datetime,
    keep: Collection[str] = ledger.LEDGER_TABLES,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize the ledger on the first run, then apply changes as they arrive.

    Lines, payments and orders are committed atomically after each batch. The result is independent
    of arrival order, duplicate deliveries, batch boundaries and restarts.

    Args:
        input_folder: The folder of exports for the initial load.
        changes_folder: The landing folder for ``ledger_changes`` files.
        run_time: The completion time for orders that are already fully paid in the initial load.
        keep: The tables to maintain: lines and orders for totals only, or payments and orders for
            settlement only.
    """
    warehouse = Warehouse(spark, output_folder)
    if not ledger.is_initialized(warehouse.latest()):
        tables = read_exports(spark, input_folder, ledger.INITIAL_LOAD_TABLES)
        ledger.initialize_ledger(warehouse, tables, run_time, keep)
    changes = read_stream(spark, changes_folder, LEDGER_CHANGES, files_per_batch)
    return start_incremental_load(
        warehouse, changes, ledger.post_changes, checkpoint_path, interval
    )
