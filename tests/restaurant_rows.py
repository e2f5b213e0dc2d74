"""Factories for valid restaurant rows with overridable defaults. All data is synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.plans.restaurant.schema import TABLES
from tests.support import make_df, write_parquet

NOON = datetime(2024, 1, 10, 12)
RUN_TIME = datetime(2024, 1, 31)


def dining_table(table_id=1, **changes):
    return {
        "table_id": table_id,
        "branch_id": 1,
        "table_number": f"T{table_id}",
        "zone": "GARDEN",
        "seat_capacity": 4,
        "qr_code_token": f"code-{table_id}",
        "is_active": True,
        "branch_code": "B1",
        "branch_name": "First",
        "tax_rate": Decimal("0.10"),
        "service_charge_rate": Decimal("0.05"),
        **changes,
    }


def menu_item(item_id=1, **changes):
    return {
        "item_id": item_id,
        "branch_id": 1,
        "category_name": "Mains",
        "sku": f"S{item_id}",
        "name": f"Dish {item_id}",
        "is_vegetarian": False,
        "is_spicy": False,
        "prep_time_minutes": 10,
        "base_price": Decimal("13.00"),
        "food_cost": Decimal("4.00"),
        "is_available": True,
        **changes,
    }


def session(session_id=1, **changes):
    return {
        "session_id": session_id,
        "session_token": f"visit-{session_id}",
        "table_id": 1,
        "party_size": 2,
        "status": "CLOSED",
        "started_at": NOON,
        "last_activity_at": NOON,
        **changes,
    }


def order(order_id=1, **changes):
    return {
        "order_id": order_id,
        "order_number": f"N{order_id}",
        "session_id": 1,
        "table_id": 1,
        "branch_id": 1,
        "status": "SERVED",
        "placed_at": NOON,
        "completed_at": None,
        "discount_amount": Decimal(0),
        **changes,
    }


def line(order_item_id=1, **changes):
    return {
        "order_item_id": order_item_id,
        "order_id": 1,
        "menu_item_id": 1,
        "quantity": 1,
        "unit_price": None,
        "tax_rate": None,
        "item_status": "SERVED",
        "created_at": NOON,
        **changes,
    }


def payment(payment_id=1, captured="10.00", **changes):
    return {
        "payment_id": payment_id,
        "order_id": 1,
        "payment_reference": f"R{payment_id}",
        "method": "CARD",
        "provider": "Acme",
        "status": "CAPTURED",
        "amount": Decimal(captured),
        "tip_amount": Decimal(0),
        "captured_amount": Decimal(captured),
        "idempotency_key": f"key-{payment_id}",
        "created_at": NOON,
        "updated_at": NOON,
        **changes,
    }


def change(seq, entity_type, op, entity_id, order_id=1, **values):
    return {
        "seq": seq,
        "entity_type": entity_type,
        "op": op,
        "entity_id": entity_id,
        "order_id": order_id,
        "changed_at": NOON + timedelta(minutes=seq),
        **values,
    }


def restaurant_rows(**tables):
    """Return rows by table name, defaulting to one referentially consistent row per table."""
    return {
        "dining_tables": [dining_table()],
        "menu_items": [menu_item()],
        "qr_sessions": [session()],
        "dining_orders": [order()],
        "order_items": [line()],
        "payments": [payment()],
        **tables,
    }


def restaurant(spark, **tables):
    rows = restaurant_rows(**tables)
    return {spec.name: make_df(spark, spec.schema, rows[spec.name]) for spec in TABLES}


def export_restaurant(folder, specs=TABLES, **tables):
    rows = restaurant_rows(**tables)
    for spec in specs:
        write_parquet(folder / f"{spec.name}.parquet", spec, rows[spec.name])
    return str(folder)
