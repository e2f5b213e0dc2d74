"""Tests for constraint validation and referential integrity across deletes and key updates."""

from decimal import Decimal

import pytest

from tallyhouse.operators import integrity, referential
from tallyhouse.operators.quarantine import quarantine
from tallyhouse.plans.restaurant.schema import ORDER_TABLES, TABLES
from tallyhouse.sources.spec import Field, ForeignKey, OnDelete, TableSpec
from tests.restaurant_rows import (
    dining_table,
    line,
    menu_item,
    order,
    payment,
    restaurant,
    session,
)
from tests.support import make_df, collect_sorted_tuples


def test_valid_tables_have_no_violations(spark):
    valid_tables = restaurant(
        spark,
        dining_tables=[dining_table(1, zone=""), dining_table(2, table_number="T1 ")],
        menu_items=[menu_item(1, branch_id=1, sku="1A"), menu_item(2, name="🍜" * 120)],
        payments=[payment(1, method="cárd"), payment(2)],
    )
    assert integrity.violations(valid_tables, TABLES).isEmpty()


def test_violations_are_reported_for_every_constraint_type(spark):
    tables = restaurant(
        spark,
        dining_tables=[dining_table(1), dining_table(2, table_number="t1", zone=None)],
        menu_items=[menu_item(1, sku="x" * 41, food_cost=Decimal("-0.01"))],
        order_items=[line(1, quantity=-1), line(2, menu_item_id=9), line(3), line(3)],
        payments=[payment(1, status="CAPTURED ")],
    )
    assert collect_sorted_tuples(integrity.violations(tables, TABLES)) == [
        ("dining_tables", 2, "not_null", "zone"),
        ("dining_tables", 2, "unique", "branch_id,table_number"),
        ("menu_items", 1, "check", "food_cost"),
        ("menu_items", 1, "length", "sku"),
        ("order_items", 1, "check", "quantity"),
        ("order_items", 1, "range", "quantity"),
        ("order_items", 2, "foreign_key", "menu_item_id"),
        ("order_items", 3, "key", "order_item_id"),
        ("payments", 1, "domain", "status"),
    ]


def test_composite_unique_key_compares_columns_separately(spark):
    spec = TableSpec(
        "t", (Field("id", "int"), Field("a"), Field("b")), "id", (("a", "b"),)
    )
    rows = [
        (1, "x", "yz"),
        (2, "xy", "z"),
        (3, "X", "ÝZ"),
        (4, "x", None),
        (5, "x", None),
    ]
    duplicates_df = integrity.check_unique(
        {"t": make_df(spark, spec.schema, rows)}, [spec]
    )
    assert collect_sorted_tuples(duplicates_df) == [("t", "a,b", 3, 1)]


def test_quarantine_cascades_to_children_but_not_parents(spark):
    tables = restaurant(
        spark,
        dining_tables=[
            dining_table(1),
            dining_table(2, seat_capacity=0),
            dining_table(3, branch_id=2, zone=None),
        ],
        menu_items=[menu_item(1), menu_item(2, branch_id=2)],
        qr_sessions=[session(1), session(2, table_id=2)],
        dining_orders=[order(1), order(2, session_id=2)],
        order_items=[line(1), line(2, order_id=2), line(3, menu_item_id=2), line(None)],
        payments=[payment(1), payment(2, order_id=2, provider=None)],
    )
    result = quarantine(tables, TABLES)
    assert collect_sorted_tuples(result.verdicts.drop("broken_rules")) == [
        ("dining_orders", 2, "parent", 0),
        ("dining_tables", 2, "own", 1),
        ("dining_tables", 3, "own", 1),
        ("menu_items", 2, "parent", 0),
        ("order_items", 2, "parent", 0),
        ("order_items", 3, "parent", 0),
        ("order_items", None, "own", 1),
        ("payments", 2, "own", 1),
        ("qr_sessions", 2, "parent", 0),
    ]
    for spec in TABLES:
        assert collect_sorted_tuples(result.accepted[spec.name], spec.key) == [(1,)]
        combined_df = result.accepted[spec.name].union(
            result.rejected[spec.name].drop("rejection")
        )
        assert collect_sorted_tuples(combined_df) == collect_sorted_tuples(
            tables[spec.name]
        )


def test_delete_applies_restrict_cascade_and_set_null(spark):
    tables = restaurant(
        spark,
        qr_sessions=[session(1, customer_id=5), session(2, customer_id=6)],
        dining_orders=[order(1), order(2), order(3)],
        order_items=[line(1), line(2, order_id=2), line(3, order_id=3)],
    )
    order_keys_df = make_df(spark, "order_id bigint", [(1,), (2,), (2,), (9,)])
    after, audit_df = referential.delete_with_actions(
        tables, TABLES, "dining_orders", order_keys_df
    )
    assert collect_sorted_tuples(audit_df) == [
        ("dining_orders", 1, "blocked"),
        ("dining_orders", 2, "deleted"),
        ("order_items", 2, "cascaded"),
    ]
    assert collect_sorted_tuples(after["order_items"], "order_id") == [(1,), (3,)]
    assert integrity.check_foreign_keys(after, TABLES).isEmpty()

    customer_keys_df = make_df(spark, "customer_id bigint", [(5,)])
    after, _ = referential.delete_with_actions(
        tables, TABLES, "customers", customer_keys_df
    )
    assert collect_sorted_tuples(after["qr_sessions"], "session_id", "customer_id") == [
        (1, None),
        (2, 6),
    ]


def test_restrict_on_grandchild_blocks_cascading_delete(spark):
    columns = (Field("id", "int"), Field("up", "int"))
    cascade_fk = ForeignKey("up", "a", "id", OnDelete.CASCADE)
    specs = [
        TableSpec("a", columns, "id"),
        TableSpec("b", columns, "id", foreign_keys=(cascade_fk,)),
        TableSpec("c", columns, "id", foreign_keys=(ForeignKey("up", "b", "id"),)),
    ]
    rows = {"a": [(1, None), (2, None)], "b": [(10, 1), (20, 2)], "c": [(100, 10)]}
    tables = {name: make_df(spark, "id int, up int", rows[name]) for name in rows}
    _, audit_df = referential.delete_with_actions(
        tables, specs, "a", tables["a"].select("id")
    )
    assert collect_sorted_tuples(audit_df) == [
        ("a", 1, "blocked"),
        ("a", 2, "deleted"),
        ("b", 20, "cascaded"),
    ]


@pytest.fixture
def renumber(spark):
    orders = [order(1), order(2), order(3)]
    lines = [line(1), line(2, order_id=9)]
    tables = restaurant(spark, dining_orders=orders, order_items=lines)

    def update_keys(*id_pairs):
        mapping_df = make_df(spark, "old_id bigint, new_id bigint", id_pairs)
        return referential.cascade_key_update(
            tables, ORDER_TABLES, "dining_orders", mapping_df
        ).tables

    return update_keys


def test_key_update_swaps_keys_and_leaves_orphans_unchanged(renumber):
    after = renumber((1, 2), (2, 1), (9, 3))
    orders = collect_sorted_tuples(after["dining_orders"], "order_id", "order_number")
    assert orders == [(1, "N2"), (2, "N1"), (3, "N3")]
    assert collect_sorted_tuples(after["order_items"], "order_item_id", "order_id") == [
        (1, 2),
        (2, 9),
    ]


@pytest.mark.parametrize(
    "moves", [[(1, 3)], [(1, 7), (2, 7)], [(1, 7), (1, 8)], [(1, None)]]
)
def test_key_update_rejects_conflicting_mapping(renumber, moves):
    with pytest.raises(referential.KeyConflictError):
        renumber(*moves)
