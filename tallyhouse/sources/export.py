"""Export published reports to plain Parquet folders for consumers that don't use the manifest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.warehouse import Snapshot


def export_tables(
    snapshot: Snapshot, target: str, table_names: Sequence[str] = ()
) -> dict[str, str]:
    """Write each table to ``<target>/v<version>/<table>`` and return the paths by table name.

    All reports are exported by default. Each folder is created atomically and contains each row
    exactly once. Existing folders are skipped, never overwritten, so use a separate target for
    each warehouse.
    """
    root = f"{target}/v{snapshot.version}"
    folder = Folder(snapshot.spark, root)
    table_names = table_names or [
        name for name, table in snapshot.tables.items() if table.is_ordered
    ]

    def export_table(name: str) -> None:
        if not folder.has(name):
            folder.create_folder(name, snapshot.read(name).write.parquet)

    run_concurrently(
        snapshot.spark, (partial(export_table, name) for name in table_names)
    )
    return {name: f"{root}/{name}" for name in table_names}
