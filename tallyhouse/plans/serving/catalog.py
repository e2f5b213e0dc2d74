"""SQL access to published warehouses from any later session, without a server.

Each job publishes metadata with its tables that lists the views and lookups defined over them and
their settings. These are bound to the latest tables at query time, so they never go stale.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.restaurant import jobs as restaurant
from tallyhouse.plans.retail import jobs as retail
from tallyhouse.sources.warehouse import Snapshot, Warehouse


def register_snapshot(snapshot: Snapshot) -> None:
    """Register a snapshot's tables, views and lookups in its Spark session."""
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)
    if definition := snapshot.marks.get(restaurant.KPI_VIEWS):
        restaurant.register_kpi_views(
            snapshot, datetime.fromisoformat(definition["run_time"])
        )
    if definition := snapshot.marks.get(retail.LOOKUPS):
        retail.register_lookups(snapshot.read(definition["lines"]))


class Catalog:
    """A single SQL namespace over warehouse folders. On name conflicts, the later folder wins."""

    def __init__(self, spark: SparkSession, folders: Iterable[str]):
        self._spark = spark
        self._warehouses = [Warehouse(spark, folder) for folder in folders]
        self._attached: list[Snapshot] = []

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the latest published snapshots."""
        latest_snapshots = [warehouse.latest() for warehouse in self._warehouses]
        if latest_snapshots != self._attached:
            for snapshot in latest_snapshots:
                register_snapshot(snapshot)
            self._attached = latest_snapshots
        return self._spark.sql(statement)
