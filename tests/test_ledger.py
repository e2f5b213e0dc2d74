"""Ledger tests using worked examples and random change logs checked against a reference model."""

from decimal import Decimal

import pytest

from tallyhouse.plans.restaurant import kpis, ledger, upkeep
from tallyhouse.plans.restaurant.billing import ORDER_AMOUNTS
from tallyhouse.plans.restaurant.schema import LEDGER_CHANGES
from tests.bookkeeper import ReferenceLedger, random_ledger
from tests.restaurant_rows import RUN_TIME, change, line, order, restaurant
from tests.support import (
    make_df,
    count_rows_written,
    collect_sorted_tuples,
    collect_tuples,
)


@pytest.fixture
def post(spark, warehouse):
    def apply_batch(*changes):
        return ledger.apply_changes(
            warehouse, make_df(spark, LEDGER_CHANGES.schema, changes)
        )

    return apply_batch


def order_item_change(seq, op, key, quantity=1, status="SERVED", **values):
    values = {"menu_item_id": 1, "quantity": quantity, "status": status, **values}
    return change(seq, "ORDER_ITEM", op, key, **values)


def payment_capture(seq, key, amount, tip="0"):
    amounts = {"captured_amount": Decimal(amount), "tip_amount": Decimal(tip)}
    return change(seq, "PAYMENT", "INSERT", key, status="CAPTURED", **amounts)


def test_order_is_totalled_and_stays_completed_after_payment_delete(
    spark, warehouse, post
):
    ledger.initialize_ledger(
        warehouse, restaurant(spark, order_items=[], payments=[]), RUN_TIME
    )
    capture = payment_capture(4, 1, "49.00", tip="2.18")
    orders_df = post(
        order_item_change(1, "INSERT", 1, quantity=2),
        order_item_change(2, "INSERT", 2, unit_price=Decimal("18.50")),
        order_item_change(3, "INSERT", 3, status="VOIDED"),
        capture,
        change(5, "PAYMENT", "DELETE", 1),
    ).read(ledger.ORDERS)
    amounts = tuple(map(Decimal, ("44.50", "4.45", "2.23", "51.18")))
    assert collect_tuples(orders_df, *ORDER_AMOUNTS, "version_no") == [(*amounts, 4)]
    state = collect_tuples(orders_df, "status", "completed_at", "paid_amount")
    assert state == [("COMPLETED", capture["changed_at"], 0)]


def test_late_arriving_payment_delete_reverts_order_completion(spark, warehouse, post):
    maintained_tables = [ledger.PAYMENTS, ledger.ORDERS]
    ledger.initialize_ledger(
        warehouse, restaurant(spark, payments=[]), RUN_TIME, maintained_tables
    )
    paid_snapshot = post(payment_capture(1, 1, "8.00"), payment_capture(3, 2, "8.00"))
    assert collect_tuples(paid_snapshot.read(ledger.ORDERS), "status") == [
        ("COMPLETED",)
    ]
    corrected_snapshot = post(change(2, "PAYMENT", "DELETE", 1))
    assert collect_tuples(
        corrected_snapshot.read(ledger.ORDERS), "status", "completed_at"
    ) == [("SERVED", None)]


def test_order_item_keeps_unit_price_after_menu_price_change(spark, warehouse, post):
    ledger.initialize_ledger(
        warehouse, restaurant(spark, order_items=[]), RUN_TIME, [ledger.LINES]
    )
    post(order_item_change(1, "INSERT", 1))
    new_prices_df = make_df(
        spark, "menu_item_id bigint, list_price decimal(10,2)", [(1, Decimal(20))]
    )
    warehouse.replace({ledger.MENU_PRICES: new_prices_df})
    lines_df = post(
        order_item_change(2, "UPDATE", 1, quantity=2), order_item_change(3, "INSERT", 2)
    ).read(ledger.LINES)
    assert collect_sorted_tuples(lines_df, "order_item_id", "unit_price") == [
        (1, 13),
        (2, 20),
    ]


def test_rows_written_per_batch_stay_constant_when_ledger_grows_tenfold(
    spark, warehouse, post
):
    lines = [line(n, order_id=n) for n in range(40)]
    tables = restaurant(spark, dining_orders=map(order, range(400)), order_items=lines)
    ledger.initialize_ledger(
        warehouse, tables, RUN_TIME, [ledger.LINES, ledger.ORDERS], 20
    )

    def measure_rows_written(change_row):
        before = warehouse.latest()
        after = post(change_row)
        return {name: count_rows_written(before, after, name) for name in after.tables}

    baseline = measure_rows_written(
        order_item_change(1, "UPDATE", 3, quantity=2, order_id=3)
    )
    post(*(order_item_change(n, "INSERT", n, order_id=n) for n in range(40, 399)))
    assert (
        measure_rows_written(
            order_item_change(500, "UPDATE", 23, quantity=2, order_id=23)
        )
        == baseline
    )
    assert (baseline[ledger.LINES], baseline[ledger.ORDERS]) == (20, 20)
    assert (
        measure_rows_written(order_item_change(501, "INSERT", 399, order_id=399))[
            ledger.LINES
        ]
        == 1
    )


def test_apply_changes_requires_initialized_ledger(post):
    with pytest.raises(ValueError, match="no ledger"):
        post(order_item_change(1, "INSERT", 1))


def test_single_batch_matches_reference_and_is_idempotent(spark, warehouse, post):
    tables, change_log = random_ledger(seed=1)
    ledger.initialize_ledger(warehouse, restaurant(spark, **tables), RUN_TIME)
    snapshot = post(*change_log)
    ReferenceLedger(tables, change_log).assert_agrees_with(snapshot)
    assert post(*change_log).tables == snapshot.tables
    assert (
        ledger.initialize_ledger(warehouse, restaurant(spark), RUN_TIME).tables
        == snapshot.tables
    )


def test_out_of_order_batches_match_reference_across_partitions(spark, warehouse, post):
    tables, change_log = random_ledger(seed=2)
    ledger.initialize_ledger(
        warehouse, restaurant(spark, **tables), RUN_TIME, ids_per_partition=16
    )
    for start, end in [(0, 400), (400, 403), (403, None)]:
        ReferenceLedger(tables, change_log[:end]).assert_agrees_with(
            post(*change_log[start:end])
        )


def test_ledger_matches_reference_when_hot_keys_are_split(spark, warehouse):
    tables, change_log = random_ledger(seed=3)
    ledger.initialize_ledger(warehouse, restaurant(spark, **tables), RUN_TIME)
    transaction = warehouse.begin()
    ledger.post_changes(
        transaction, make_df(spark, LEDGER_CHANGES.schema, change_log), max_task_rows=6
    )
    ReferenceLedger(tables, change_log).assert_agrees_with(transaction)


def test_incremental_refresh_matches_rebuild_and_rewrites_only_affected_months(
    spark, warehouse
):
    rows, change_log = random_ledger(seed=4, writes=40)
    tables = restaurant(spark, **rows)
    dining_tables_df = tables["dining_tables"]
    ledger.initialize_ledger(warehouse, tables, RUN_TIME)
    upkeep.build_daily_sales(warehouse, dining_tables_df)

    def refresh_and_verify(changes):
        changes_df = make_df(spark, LEDGER_CHANGES.schema, changes)
        snapshot = upkeep.refresh_daily_sales(warehouse, changes_df, dining_tables_df)
        orders_df = snapshot.read(ledger.ORDERS)
        payments_df = snapshot.read(ledger.PAYMENTS)
        rebuilt_df = kpis.daily_branch_sales(orders_df, payments_df, dining_tables_df)
        assert collect_sorted_tuples(
            snapshot.read(upkeep.DAILY_SALES)
        ) == collect_sorted_tuples(rebuilt_df)
        return snapshot.tables[upkeep.DAILY_SALES].folders

    before = refresh_and_verify(change_log)
    target_order = next(
        order for order in rows["dining_orders"] if order["table_id"] == 1
    )
    after = refresh_and_verify(
        [{**payment_capture(99, 999, "5.00"), "order_id": target_order["order_id"]}]
    )
    assert len(before) == 4
    assert sum(before[month] != after[month] for month in before) == 1
