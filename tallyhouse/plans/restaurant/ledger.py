"""Incrementally maintain the ledger tables (order lines, payments, orders) from change batches.

Changes may be duplicated or arrive out of order, and a late-arriving change can alter the effect of
later ones. The ledger therefore stores an opening snapshot and a change journal for each table.
Each batch replays the affected rows from the opening snapshot, then recomputes every order those
rows have ever belonged to. The result depends only on the set of changes seen so far.

All tables are partitioned by fixed-width id ranges. A batch reads only the partitions it affects
and rewrites only those in which an existing row changes; new rows are appended. The cost of a batch
is therefore independent of the total size of the ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.changelog import get_current_rows
from tallyhouse.operators.combining import anti_join, lookup_join, union_all
from tallyhouse.operators.timeline import MAX_TASK_ROWS, Timeline
from tallyhouse.plans.restaurant import billing, replay
from tallyhouse.plans.restaurant.schema import DINING_TABLES, MENU_ITEMS, ORDER_TABLES
from tallyhouse.sources.layouts import IDS_PER_PARTITION, by_id_range
from tallyhouse.sources.scratch import cleans_up, materialize
from tallyhouse.sources.warehouse import Load, Snapshot, Warehouse

LINES = "order_items"
PAYMENTS = "payments"
ORDERS = "dining_orders"
LEDGER_TABLES = (LINES, PAYMENTS, ORDERS)

# Source tables required to initialize a ledger.
INITIAL_LOAD_TABLES = (DINING_TABLES, MENU_ITEMS, *ORDER_TABLES)

# Lookup tables for pricing new lines. Overwriting them affects only changes that arrive afterwards.
MENU_PRICES = "menu_prices"
ORDER_TAX_RATES = "order_tax_rates"

POSTINGS = "postings"

_PRIMARY_KEYS = {LINES: "order_item_id", PAYMENTS: "payment_id", ORDERS: "order_id"}


def initialize_ledger(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    tracked_tables: Collection[str] = LEDGER_TABLES,
    ids_per_partition: int = IDS_PER_PARTITION,
) -> Snapshot:
    """Write the opening snapshot with priced lines and order totals. No-op if already initialized.

    Args:
        tables: The ``INITIAL_LOAD_TABLES``, keyed by name.
        tracked_tables: Which of ``LINES``, ``PAYMENTS`` and ``ORDERS`` to maintain. Changes to
            other tables are ignored, and orders are settled only if payments are tracked.
    """
    load = warehouse.begin()
    if is_initialized(load):
        return load.snapshot()
    layouts = {
        name: by_id_range(_PRIMARY_KEYS[name], ids_per_partition)
        for name in tracked_tables
    }

    outputs = {}
    if LINES in tracked_tables:
        menu = tables["menu_items"]
        dining_tables = tables["dining_tables"]
        outputs[LINES] = billing.price_lines(
            tables[LINES], menu, tables[ORDERS], dining_tables
        )
        outputs[MENU_PRICES] = billing.menu_prices(menu)
        outputs[ORDER_TAX_RATES] = billing.order_tax_rates(
            tables[ORDERS], dining_tables
        )
        layouts[ORDER_TAX_RATES] = by_id_range("order_id", ids_per_partition)
    if PAYMENTS in tracked_tables:
        outputs[PAYMENTS] = tables[PAYMENTS]
    load.write_all(outputs, layouts)

    if ORDERS in tracked_tables:
        load.write(
            ORDERS, _build_opening_orders(load, tables, run_time), layouts[ORDERS]
        )
    for name in tracked_tables:
        load.copy(name, _opening_table_name(name))
    return load.publish()


def is_initialized(snapshot: Snapshot) -> bool:
    """Return whether the snapshot contains an initialized ledger."""
    return any(_opening_table_name(name) in snapshot for name in LEDGER_TABLES)


@cleans_up
def apply_changes(warehouse: Warehouse, log: DataFrame) -> Snapshot:
    """Apply a batch of changes and publish the result. Already applied changes are ignored."""
    load = warehouse.begin()
    post_changes(load, log)
    load.compact()
    return load.publish()


def post_changes(
    load: Load, log: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame | None:
    """Apply a batch of changes within an existing load, without publishing it.

    Args:
        log: Rows of the ``ledger_changes`` table.
        max_task_rows: Maximum number of history rows for one key to replay in a single task.

    Returns:
        The ``order_id`` of every affected order, or None if the batch contains no new changes.
    """
    specs = [spec for spec in _REPLAY_SPECS if _opening_table_name(spec.table) in load]
    if not specs:
        raise ValueError(f"no ledger has been opened in {load.root}")
    replay_tasks = (
        partial(_replay_changes, load, spec, log, max_task_rows) for spec in specs
    )
    replay_results = zip(specs, run_concurrently(load.spark, replay_tasks))
    versions = {spec: df for spec, df in replay_results if df is not None}
    if not versions:
        return None

    postings = union_all(
        replay.postings(df, s.entity_type, s.key) for s, df in versions.items()
    )
    affected = union_all(df.select("order_id") for df in versions.values()).distinct()
    update_tasks = [
        partial(_upsert_rows, load, spec, df) for spec, df in versions.items()
    ]
    if _opening_table_name(ORDERS) in load:
        update_tasks.insert(
            0, partial(_recompute_orders, load, affected, postings, max_task_rows)
        )
    run_concurrently(load.spark, update_tasks)
    return affected


@dataclass(frozen=True)
class _ReplaySpec:
    """Configuration for selecting one table's changes from the change log and replaying them."""

    table: str
    entity_type: str
    written: tuple[str, ...]
    pick: Callable[[DataFrame], DataFrame]
    versions: Callable[[DataFrame, DataFrame, Timeline], DataFrame]

    @property
    def key(self) -> str:
        return _PRIMARY_KEYS[self.table]

    @property
    def journal(self) -> str:
        return f"journal_{self.table}"


_REPLAY_SPECS = (
    _ReplaySpec(
        table=LINES,
        entity_type=replay.LINE_ENTITY_TYPE,
        written=(*replay.LINE_VALUE_COLUMNS, *billing.LINE_AMOUNTS),
        pick=replay.line_changes,
        versions=replay.line_versions,
    ),
    _ReplaySpec(
        table=PAYMENTS,
        entity_type=replay.PAYMENT,
        written=replay.PAYMENT_VALUE_COLUMNS,
        pick=replay.payment_changes,
        versions=replay.payment_versions,
    ),
)


def _opening_table_name(table: str) -> str:
    return f"opening_{table}"


def _build_opening_orders(
    load: Load, tables: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    orders = tables[ORDERS]
    dining_tables = tables["dining_tables"]
    if LINES in load:
        orders = billing.total_orders(orders, load.read(LINES), dining_tables)
    else:
        orders = billing.order_totals(
            orders, tables[LINES], tables["menu_items"], dining_tables
        )
    if PAYMENTS in load:
        orders = billing.settle_orders(orders, load.read(PAYMENTS), run_time)
    return orders


def _replay_changes(
    load: Load, book: _ReplaySpec, log: DataFrame, max_task_rows: int
) -> DataFrame | None:
    """Journal new changes and return all versions of the affected rows, or None if none are new."""
    new_changes = _append_to_journal(load, book, book.pick(log))
    if not new_changes.inputFiles():
        return None
    opening = load.matching(_opening_table_name(book.table), new_changes, [book.key])
    history = load.matching(book.journal, new_changes, [book.key])
    timeline = Timeline.measure(history, book.key, "seq", max_task_rows)
    return materialize(book.versions(opening, history, timeline), "versions")


def _append_to_journal(load: Load, book: _ReplaySpec, changes: DataFrame) -> DataFrame:
    """Deduplicate the changes and append those not already in the journal.

    Line changes are stored with the current list price and tax rate, which are never refreshed.
    """
    new_rows = changes.distinct()
    if book.journal in load:
        new_rows = anti_join(
            new_rows, load.matching(book.journal, changes, ["seq"]), "seq", unique=True
        )
    if book.table == LINES:
        new_rows = lookup_join(
            new_rows, load.matching(ORDER_TAX_RATES, changes, ["order_id"]), "order_id"
        )
        new_rows = lookup_join(new_rows, load.read(MENU_PRICES), "menu_item_id")
    return load.append(book.journal, new_rows, load.tables[book.table].partition_by)


def _upsert_rows(load: Load, book: _ReplaySpec, versions: DataFrame) -> None:
    current_rows = get_current_rows(
        versions, book.key, load.columns(book.table), book.written
    )
    load.upsert(book.table, current_rows, [book.key], replacing=versions)


def _recompute_orders(
    load: Load, affected: DataFrame, entries: DataFrame, max_task_rows: int
) -> None:
    """Store the new postings and recompute the affected orders from their full posting history."""
    order_key = ["order_id"]
    if POSTINGS in load:
        # A row's history is append-only, so its new postings cover every order its old ones did.
        existing = load.matching(POSTINGS, affected, order_key)
        unchanged = anti_join(existing, entries, ["entity_type", "entity_id"])
        history = materialize(unchanged.unionByName(entries), "postings")
        updates = {POSTINGS: history}
    else:
        history = load.append(POSTINGS, entries, load.tables[ORDERS].partition_by)
        updates = {}

    opening = load.matching(_opening_table_name(ORDERS), affected, order_key)
    if _opening_table_name(PAYMENTS) in load:
        timeline = Timeline.measure(history, "order_id", "seq", max_task_rows)
        updates[ORDERS] = replay.apply_postings_and_settle(opening, history, timeline)
    else:
        updates[ORDERS] = replay.apply_postings(opening, history)
    upserts = (
        partial(load.upsert, name, df, order_key, affected)
        for name, df in updates.items()
    )
    run_concurrently(load.spark, upserts)
