"""Normalized restaurant schema, for data exported from the database rather than from the app.

Branches, staff, customers and menu categories are separate tables. ``flatten`` denormalizes this
schema into the one used by billing and the reports.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.plans.restaurant import schema
from tallyhouse.plans.restaurant.schema import (
    TIMESTAMP_TYPE,
    flag_field,
    id_field,
    stamp_field,
    text_field,
)
from tallyhouse.sources.spec import Field, ForeignKey, OnDelete, TableSpec

# Value range of the database's unsigned 32-bit integer type.
UINT32_RANGE = (0, 4_294_967_295)

# Allowed values for staff roles and refund statuses.
STAFF_ROLES = ("MANAGER", "SERVER", "CASHIER", "KITCHEN", "ADMIN")
REFUND_STATUSES = ("PENDING", "SUCCESS", "FAILED")

_BRANCH_FOREIGN_KEY = ForeignKey("branch_id", "branches", "branch_id")
_BRANCH_COLUMNS = ("branch_code", "branch_name", "tax_rate", "service_charge_rate")


def _exclude_fields(spec: TableSpec, *columns: str) -> tuple[Field, ...]:
    return tuple(field for field in spec.fields if field.name not in columns)


BRANCHES = TableSpec(
    "branches",
    (
        id_field("branch_id"),
        text_field("branch_code", 20),
        text_field("name", 100),
        text_field("address_line1", 150),
        text_field("city", 60),
        text_field("state", 60),
        Field("timezone", required=True, max_length=64, default="Australia/Sydney"),
        Field("currency_code", required=True, max_length=3, default="AUD"),
        schema.DINING_TABLES.field("tax_rate"),
        schema.DINING_TABLES.field("service_charge_rate"),
        Field("opened_at", TIMESTAMP_TYPE, required=True),
        flag_field("is_active", default=True),
    ),
    key="branch_id",
    unique=(("branch_code",),),
)

DINING_TABLES = replace(
    schema.DINING_TABLES,
    fields=(
        *_exclude_fields(schema.DINING_TABLES, *_BRANCH_COLUMNS),
        text_field("qr_url", 255),
        Field("last_sanitized_at", TIMESTAMP_TYPE),
    ),
    foreign_keys=(_BRANCH_FOREIGN_KEY,),
)

STAFF = TableSpec(
    "staff",
    (
        id_field("staff_id"),
        id_field("branch_id"),
        text_field("full_name", 100),
        Field("role", required=True, allowed=STAFF_ROLES),
        text_field("email", 150),
        text_field("phone", 25, required=False),
        Field("hired_at", "date", required=True),
        flag_field("is_active", default=True),
    ),
    key="staff_id",
    unique=(("email",),),
    foreign_keys=(_BRANCH_FOREIGN_KEY,),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        id_field("customer_id"),
        text_field("full_name", 100),
        text_field("phone", 25, required=False),
        text_field("email", 150, required=False),
        Field(
            "loyalty_points", "bigint", required=True, capacity=UINT32_RANGE, default=0
        ),
    ),
    key="customer_id",
    unique=(("phone",), ("email",)),
)

MENU_CATEGORIES = TableSpec(
    "menu_categories",
    (
        id_field("category_id"),
        id_field("branch_id"),
        text_field("name", 60),
        Field("display_order", "int", required=True, capacity=schema.UINT16_RANGE),
        flag_field("is_active", default=True),
    ),
    key="category_id",
    unique=(("branch_id", "name"),),
    foreign_keys=(_BRANCH_FOREIGN_KEY,),
)

MENU_ITEMS = replace(
    schema.MENU_ITEMS,
    fields=(
        *_exclude_fields(schema.MENU_ITEMS, "category_name"),
        id_field("category_id"),
    ),
    foreign_keys=(
        _BRANCH_FOREIGN_KEY,
        ForeignKey("category_id", "menu_categories", "category_id"),
    ),
)

DINING_ORDERS = replace(
    schema.DINING_ORDERS,
    foreign_keys=tuple(
        _BRANCH_FOREIGN_KEY if foreign_key.column == "branch_id" else foreign_key
        for foreign_key in schema.DINING_ORDERS.foreign_keys
    ),
)

REFUNDS = TableSpec(
    "refunds",
    (
        id_field("refund_id"),
        id_field("payment_id"),
        text_field("refund_reference", 50),
        Field("amount", schema.MONEY_TYPE, required=True, check="amount > 0"),
        text_field("reason", 255),
        Field("status", required=True, allowed=REFUND_STATUSES),
        Field("processed_at", TIMESTAMP_TYPE),
    ),
    key="refund_id",
    unique=(("refund_reference",),),
    foreign_keys=(ForeignKey("payment_id", "payments", "payment_id"),),
)

AUDIT_EVENTS = TableSpec(
    "audit_events",
    (
        id_field("audit_id"),
        text_field("entity_type", 40),
        id_field("entity_id"),
        text_field("event_type", 50),
        id_field("actor_staff_id", required=False),
        Field("event_payload", holds_json=True),
        stamp_field("created_at"),
    ),
    key="audit_id",
    foreign_keys=(
        ForeignKey("actor_staff_id", "staff", "staff_id", OnDelete.SET_NULL),
    ),
)

# The input tables. TABLES adds the two tables derived from them.
INPUT_TABLES = (
    BRANCHES,
    DINING_TABLES,
    STAFF,
    CUSTOMERS,
    MENU_CATEGORIES,
    MENU_ITEMS,
    schema.QR_SESSIONS,
    DINING_ORDERS,
    schema.ORDER_ITEMS,
    schema.PAYMENTS,
)
TABLES = (*INPUT_TABLES, REFUNDS, AUDIT_EVENTS)


def flatten(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Denormalize the tables by joining branches to dining tables and categories to menu items."""
    branches = tables[BRANCHES.name].withColumnRenamed("name", "branch_name")
    branches = branches.select("branch_id", *_BRANCH_COLUMNS)
    categories = tables[MENU_CATEGORIES.name]
    categories = categories.select("category_id", col("name").alias("category_name"))
    return {
        **tables,
        DINING_TABLES.name: tables[DINING_TABLES.name].join(branches, "branch_id"),
        MENU_ITEMS.name: tables[MENU_ITEMS.name].join(categories, "category_id"),
    }
