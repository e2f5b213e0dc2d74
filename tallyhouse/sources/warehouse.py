"""Versioned Parquet tables with atomic multi-table commits.

Parquet files are immutable, and overwriting a folder exposes partial writes to readers. A load
therefore only writes new folders, and commits atomically by publishing a small manifest that lists
the folders of each table::

    <root>/<table>/<write id>/[_partition=<label>/]part-*.parquet
    <root>/_versions/0000000001.json

A failed or interrupted load leaves orphaned folders that no manifest references. They affect
neither readers nor later loads. This module never deletes data and assumes a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, split_part
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.combining import anti_join, semi_join
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import materialize, create_scratch_folder

MAX_FOLDERS = 64

# Up to this batch size, it is worth broadcasting the batch's keys to avoid shuffling the table's.
SMALL_BATCH_ROWS = 400_000

# Maps each partition label to its data folders, relative to the warehouse root.
PartitionFolders = dict[str, list[str]]

_PARTITION = "_partition"
_SLICES_PER_PARTITION = 16


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest.

    Attributes:
        schema: The table schema as a DDL string.
        partition_by: The SQL expression for a row's partition label, or None if unpartitioned.
        folders: The data folders of each partition.
        is_ordered: Whether reads preserve write order.
    """

    schema: str
    partition_by: str | None = None
    folders: PartitionFolders = field(default_factory=dict)
    is_ordered: bool = False

    def label(self) -> Column:
        if self.partition_by is None:
            return lit("")
        return coalesce(expr(self.partition_by).cast("string"), lit("none"))


@dataclass
class Snapshot:
    """A view of the warehouse at one version, isolated from later loads.

    Attributes:
        version: The number of loads published so far.
        marks: Metadata committed with the tables, such as a stream's last batch ID.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def columns(self, name: str) -> list[str]:
        return StructType.fromDDL(self.tables[name].schema).fieldNames()

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partition labels."""
        table = self.tables[name]
        paths = [
            f"{self.root}/{folder}"
            for label, folders in table.folders.items()
            if partitions is None or label in partitions
            for folder in folders
        ]
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        df = self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return sort_by_write_order(df) if table.is_ordered else df

    def partitions_of(self, name: str, df: DataFrame) -> set[str]:
        """Return the labels of the stored partitions that may contain matches for ``df``."""
        table = self.tables[name]
        # With so few partitions, a full scan is faster than computing which ones to prune.
        if len(table.folders) <= 2:
            return set(table.folders)
        return _collect_partition_labels(table, df) & set(table.folders)

    def matching(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``df`` on ``keys``, using partition pruning."""
        candidates = self.read(name, self.partitions_of(name, df))
        return semi_join(candidates, df, keys, nulls_match=True)


class Load(Snapshot):
    """A transaction on top of a snapshot. Only the load sees its changes until it is published."""

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create or overwrite a table."""
        table = StoredTable(_schema_ddl(df), partition_by)
        self.tables[name] = replace(table, folders=self._store(name, table, df))

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Create or overwrite several tables concurrently."""
        partition_exprs = partition_by or {}
        writes = (
            partial(self.write, n, df, partition_exprs.get(n))
            for n, df in tables.items()
        )
        run_concurrently(self.spark, writes)

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Like ``write_all``, but preserve row order on read, for reports that will be exported."""
        self.write_all(reports)
        for name in reports:
            self.tables[name] = replace(self.tables[name], is_ordered=True)

    def create(
        self, name: str, template_df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create an empty table with the schema of ``template_df``, unless the table exists."""
        self.tables.setdefault(
            name, StoredTable(_schema_ddl(template_df), partition_by)
        )

    def copy(self, source: str, name: str) -> None:
        """Shallow-clone a table under another name, without rewriting its data."""
        self.tables[name] = self.tables[source]

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to a table, creating it if needed, and return a scan of the appended rows."""
        self.create(name, df, partition_by)
        table = self.tables[name]
        added = self._store(name, table, df)
        self.tables[name] = replace(
            table, folders=_merge_partition_folders(table.folders, added)
        )
        appended_tables = {name: replace(table, folders=added)}
        return Snapshot(self.spark, self.root, tables=appended_tables).read(name)

    def append_new(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        by_digest: bool = False,
    ) -> DataFrame:
        """Like ``append``, but skip rows whose keys already exist, so reruns are idempotent.

        Only the batch's partitions are scanned. For a small batch, the existing keys are first
        semi-joined with it, so the batch is broadcast and the table isn't shuffled every time.
        A batch too large to broadcast is matched against the existing keys in a single join.

        Args:
            by_digest: Whether the key is a hash of the whole row, and thus never null. If so, the
                batch is also deduplicated, reusing the shuffle that the join requires.
        """
        if name not in self:
            return self.append(
                name, df.dropDuplicates(keys) if by_digest else df, partition_by
            )
        partition_counts = dict(df.groupBy(self.tables[name].label()).count().collect())
        existing_keys = self.read(name, partition_counts.keys()).select(*keys)
        if sum(partition_counts.values()) <= SMALL_BATCH_ROWS:
            df = materialize(df, "arrivals")
            existing_keys = semi_join(existing_keys, df, keys, nulls_match=True)
        if by_digest:
            new_rows = df.dropDuplicates(keys).join(
                existing_keys, list(keys), "left_anti"
            )
            return self.append(name, new_rows.select(*df.columns))
        return self.append(
            name, anti_join(df, existing_keys, keys, nulls_match=True, unique=True)
        )

    def add_to_sums(
        self,
        name: str,
        amounts: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        """Add each non-key column of ``amounts`` to the table's running totals per key."""
        sums = [
            F.sum(c).cast(dtype).alias(c)
            for c, dtype in amounts.dtypes
            if c not in keys
        ]
        increments = amounts.groupBy(*keys).agg(*sums)
        if name not in self:
            self.write(name, increments, partition_by)
            return
        increments = materialize(increments, "increments")
        existing_totals = self.matching(name, increments, keys)
        totals = existing_totals.unionByName(increments).groupBy(*keys).agg(*sums)
        self.upsert(name, totals, keys, replacing=increments)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert rows into a table, matching keys with null-safe equality.

        Args:
            keys: The columns to match on. They must determine a row's partition.
            replacing: All the keys to remove, if some are deleted without a replacement row.

        Only partitions that contain a matching key are rewritten. Rows are appended to the others.
        """
        replacing = df if replacing is None else replacing
        table = self.tables[name]
        affected_labels = _collect_partition_labels(
            table, self.matching(name, replacing, keys)
        )
        retained = anti_join(
            self.read(name, affected_labels), replacing, keys, nulls_match=True
        )
        self._swap(name, affected_labels, self._store(name, table, df, retained))

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Rewrite partitions that appends have fragmented into over ``max_folders`` folders."""
        for name, table in list(self.tables.items()):
            fragmented = [
                label for label, f in table.folders.items() if len(f) > max_folders
            ]
            if fragmented:
                self._swap(
                    name,
                    fragmented,
                    self._store(name, table, self.read(name, fragmented)),
                )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of this load's current state, isolated from its later changes."""
        return Snapshot(
            self.spark, self.root, self.version, dict(self.tables), dict(self.marks)
        )

    def publish(self) -> Snapshot:
        """Commit all changes atomically.

        Raises:
            FileExistsError: If another load was published after this one began.
        """
        version = self.version + 1
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        manifest = json.dumps(
            {"tables": tables, "marks": self.marks}, separators=(",", ":")
        )
        _manifest_folder(self.spark, self.root).create_text(
            _manifest_name(version), manifest
        )
        return replace(self.snapshot(), version=version)

    def _swap(
        self, name: str, labels: Collection[str], new_folders: PartitionFolders
    ) -> None:
        table = self.tables[name]
        retained = {
            label: paths
            for label, paths in table.folders.items()
            if label not in labels
        }
        self.tables[name] = replace(
            table, folders=_merge_partition_folders(retained, new_folders)
        )

    def _store(
        self,
        name: str,
        table: StoredTable,
        df: DataFrame,
        retained: DataFrame | None = None,
    ) -> PartitionFolders:
        """Write ``df`` to a new folder, along with any rows retained from the existing table."""
        if _schema_ddl(df) != table.schema:
            raise ValueError(f"{name} holds ({table.schema}), not ({_schema_ddl(df)})")
        folder = f"{name}/{uuid4().hex}"
        path = f"{self.root}/{folder}"
        if table.partition_by is None:
            (df if retained is None else df.union(retained)).write.parquet(path)
            return {"": [folder]}
        # Retained rows are already clustered by partition, so they skip the shuffle.
        labelled = _repartition_for_write(df.withColumn(_PARTITION, table.label()))
        if retained is not None:
            labelled = labelled.union(retained.withColumn(_PARTITION, table.label()))
        labelled.write.partitionBy(_PARTITION).parquet(path)
        prefix = f"{_PARTITION}="
        entries = [
            entry
            for entry in Folder(self.spark, path).names()
            if entry.startswith(prefix)
        ]
        return {entry.removeprefix(prefix): [f"{folder}/{entry}"] for entry in entries}


@dataclass(frozen=True)
class Warehouse:
    """A collection of versioned tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def latest(self) -> Snapshot:
        """Return the latest published snapshot, or an empty one if nothing has been published."""
        return self.at(self._latest_version())

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version."""
        if version == 0:
            return Snapshot(self.spark, self.root)
        text = _manifest_folder(self.spark, self.root).read_text(
            _manifest_name(version)
        )
        manifest = json.loads(text)
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["marks"])

    def begin(self) -> Load:
        """Start a load on top of the latest snapshot."""
        return Load(**vars(self.latest()))

    def replace(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Create or overwrite the given tables in a single commit."""
        load = self.begin()
        load.write_all(tables)
        return load.publish()

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders referenced only by older versions, so callers can reclaim storage."""
        if keep_versions < 1:
            raise ValueError("the latest version is always kept")
        history = range(self._latest_version(), 0, -1)

        def get_folders(versions: range) -> set[str]:
            tables = (
                table
                for version in versions
                for table in self.at(version).tables.values()
            )
            return {
                path
                for table in tables
                for paths in table.folders.values()
                for path in paths
            }

        unused = get_folders(history[keep_versions:]) - get_folders(
            history[:keep_versions]
        )
        return [f"{self.root}/{folder}" for folder in sorted(unused)]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list a long-running stream's manifests.
        """
        manifests = _manifest_folder(self.spark, self.root)
        low, high = 0, 1
        while manifests.has(_manifest_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if manifests.has(_manifest_name(mid)):
                low = mid
            else:
                high = mid
        return low


def sort_by_write_order(scan: DataFrame) -> DataFrame:
    """Restore a single write's row order. Spark numbers files in order but scans them by size."""
    part_number = split_part("_metadata.file_name", lit("-"), lit(2)).cast("int")
    return scan.orderBy(part_number, "_metadata.file_name", "_metadata.row_index")


def _collect_partition_labels(table: StoredTable, df: DataFrame) -> set[str]:
    return {label for (label,) in df.select(table.label()).distinct().collect()}


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance each table partition into a few tasks to limit the number of output files.

    Salting keeps the write parallel even for a single partition. Spark coalesces small shuffle
    partitions and splits skewed ones.
    """
    salted = df.withColumn("_slice", expr(f"pmod(hash(*), {_SLICES_PER_PARTITION})"))
    return salted.hint("rebalance", _PARTITION, "_slice").drop("_slice")


def _manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/_versions")


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def _merge_partition_folders(
    old: PartitionFolders, new: PartitionFolders
) -> PartitionFolders:
    return {
        label: old.get(label, []) + new.get(label, []) for label in sorted({*old, *new})
    }
