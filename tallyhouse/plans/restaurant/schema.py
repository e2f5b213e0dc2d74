"""Schemas and constraints for the restaurant source tables submitted by the ordering app."""

from __future__ import annotations

from decimal import Decimal

from tallyhouse.sources.spec import (
    Field,
    ForeignKey,
    GeneratedDefault,
    OnDelete,
    TableSpec,
)

MONEY_TYPE = "decimal(10,2)"
RATE_TYPE = "decimal(5,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Ranges of the one- and two-byte unsigned integer types in the app's database.
UINT8_RANGE = (0, 255)
UINT16_RANGE = (0, 65_535)

# Allowed values for the status and method columns.
SESSION_STATUSES = ("ACTIVE", "CHECKOUT_PENDING", "CLOSED", "EXPIRED")
ORDER_STATUSES = ("PLACED", "IN_PREP", "READY", "SERVED", "COMPLETED", "CANCELLED")
LINE_STATUSES = ("PENDING", "PREPARING", "SERVED", "VOIDED")
PAYMENT_METHODS = (
    "CARD",
    "CASH",
    "APPLE_PAY",
    "GOOGLE_PAY",
    "BANK_TRANSFER",
    "ONLINE_WALLET",
)
PAYMENT_STATUSES = (
    "INITIATED",
    "AUTHORIZED",
    "CAPTURED",
    "FAILED",
    "REFUNDED",
    "PARTIALLY_REFUNDED",
)


def id_field(name: str, required: bool = True) -> Field:
    return Field(name, "bigint", required)


def text_field(name: str, max_length: int, required: bool = True) -> Field:
    return Field(name, required=required, max_length=max_length)


def flag_field(name: str, default: bool) -> Field:
    return Field(name, "boolean", required=True, default=default)


def count_field(name: str, storage_range: tuple[int, int], most: int) -> Field:
    return Field(
        name, "int", True, capacity=storage_range, check=f"{name} BETWEEN 1 AND {most}"
    )


def money_field(name: str, required: bool = True, default: int | None = None) -> Field:
    return Field(name, MONEY_TYPE, required, check=f"{name} >= 0", default=default)


def rate_field(
    name: str, required: bool = True, default: Decimal | None = None
) -> Field:
    return Field(
        name, RATE_TYPE, required, check=f"{name} BETWEEN 0 AND 1", default=default
    )


def stamp_field(name: str, check: str | None = None) -> Field:
    return Field(
        name,
        TIMESTAMP_TYPE,
        required=True,
        check=check,
        default=GeneratedDefault.LOAD_TIME,
    )


# Branch columns are denormalized onto dining tables. Customers and staff are referenced by ID only.
DINING_TABLES = TableSpec(
    "dining_tables",
    (
        id_field("table_id"),
        id_field("branch_id"),
        text_field("table_number", 20),
        text_field("zone", 40),
        count_field("seat_capacity", UINT8_RANGE, most=20),
        text_field("qr_code_token", 36),
        flag_field("is_active", default=True),
        text_field("branch_code", 20),
        text_field("branch_name", 100),
        rate_field("tax_rate", default=Decimal("0.10")),
        rate_field("service_charge_rate", default=Decimal("0.05")),
    ),
    key="table_id",
    unique=(("branch_id", "table_number"), ("qr_code_token",)),
)

MENU_ITEMS = TableSpec(
    "menu_items",
    (
        id_field("item_id"),
        id_field("branch_id"),
        text_field("category_name", 60),
        text_field("sku", 40),
        text_field("name", 120),
        text_field("description", 400, required=False),
        flag_field("is_vegetarian", default=False),
        flag_field("is_spicy", default=False),
        count_field("prep_time_minutes", UINT16_RANGE, most=180),
        money_field("base_price"),
        money_field("food_cost"),
        flag_field("is_available", default=True),
        Field("available_from"),
        Field("available_to"),
    ),
    key="item_id",
    unique=(("branch_id", "sku"),),
    foreign_keys=(ForeignKey("branch_id", "dining_tables", "branch_id"),),
)

QR_SESSIONS = TableSpec(
    "qr_sessions",
    (
        id_field("session_id"),
        text_field("session_token", 36),
        id_field("table_id"),
        id_field("customer_id", required=False),
        count_field("party_size", UINT8_RANGE, most=20),
        Field("status", required=True, allowed=SESSION_STATUSES, default="ACTIVE"),
        stamp_field("started_at"),
        stamp_field("last_activity_at", check="last_activity_at >= started_at"),
        Field("closed_at", TIMESTAMP_TYPE),
        text_field("notes", 255, required=False),
    ),
    key="session_id",
    unique=(("session_token",),),
    foreign_keys=(
        ForeignKey("table_id", "dining_tables", "table_id"),
        ForeignKey("customer_id", "customers", "customer_id", OnDelete.SET_NULL),
    ),
)

DINING_ORDERS = TableSpec(
    "dining_orders",
    (
        id_field("order_id"),
        text_field("order_number", 40),
        id_field("session_id"),
        id_field("table_id"),
        id_field("branch_id"),
        id_field("assigned_staff_id", required=False),
        Field("status", required=True, allowed=ORDER_STATUSES, default="PLACED"),
        stamp_field("placed_at"),
        Field("accepted_at", TIMESTAMP_TYPE),
        Field("served_at", TIMESTAMP_TYPE),
        Field("completed_at", TIMESTAMP_TYPE),
        money_field("discount_amount", default=0),
        Field("special_instructions"),
    ),
    key="order_id",
    unique=(("order_number",),),
    foreign_keys=(
        ForeignKey("session_id", "qr_sessions", "session_id"),
        ForeignKey("table_id", "dining_tables", "table_id"),
        ForeignKey("branch_id", "dining_tables", "branch_id"),
        ForeignKey("assigned_staff_id", "staff", "staff_id", OnDelete.SET_NULL),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        id_field("order_item_id"),
        id_field("order_id"),
        id_field("menu_item_id"),
        count_field("quantity", UINT16_RANGE, most=100),
        money_field("unit_price", required=False),
        rate_field("tax_rate", required=False),
        Field("item_status", required=True, allowed=LINE_STATUSES, default="PENDING"),
        text_field("special_request", 255, required=False),
        stamp_field("created_at"),
    ),
    key="order_item_id",
    foreign_keys=(
        ForeignKey("order_id", "dining_orders", "order_id", OnDelete.CASCADE),
        ForeignKey("menu_item_id", "menu_items", "item_id"),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    (
        id_field("payment_id"),
        id_field("order_id"),
        text_field("payment_reference", 50),
        Field("method", required=True, allowed=PAYMENT_METHODS),
        text_field("provider", 60),
        text_field("provider_transaction_id", 80, required=False),
        Field("status", required=True, allowed=PAYMENT_STATUSES),
        money_field("amount"),
        money_field("tip_amount", default=0),
        money_field("captured_amount", default=0),
        text_field("idempotency_key", 64),
        text_field("failure_reason", 255, required=False),
        Field("paid_at", TIMESTAMP_TYPE),
        stamp_field("created_at"),
        stamp_field("updated_at"),
    ),
    key="payment_id",
    unique=(("payment_reference",), ("provider_transaction_id",), ("idempotency_key",)),
    foreign_keys=(ForeignKey("order_id", "dining_orders", "order_id"),),
)

TABLES = (DINING_TABLES, MENU_ITEMS, QR_SESSIONS, DINING_ORDERS, ORDER_ITEMS, PAYMENTS)

# The orders table and its child tables.
ORDER_TABLES = (DINING_ORDERS, ORDER_ITEMS, PAYMENTS)

# Change data capture (CDC) log for order lines and payments; each record holds the after-image.
# Delivery is at-least-once and unordered: ``seq`` identifies each change and gives the write order.
LEDGER_CHANGES = TableSpec(
    "ledger_changes",
    (
        id_field("seq"),
        Field("entity_type", required=True, allowed=("ORDER_ITEM", "PAYMENT")),
        Field("op", required=True, allowed=("INSERT", "UPDATE", "DELETE")),
        id_field("entity_id"),
        id_field("order_id"),
        Field("changed_at", TIMESTAMP_TYPE, required=True),
        Field("status"),
        Field("menu_item_id", "bigint"),
        Field("quantity", "int"),
        Field("unit_price", MONEY_TYPE),
        Field("tax_rate", RATE_TYPE),
        Field("method"),
        Field("provider"),
        Field("amount", MONEY_TYPE),
        Field("tip_amount", MONEY_TYPE),
        Field("captured_amount", MONEY_TYPE),
    ),
)
