"""Build branch menu catalogs, assign staff to sessions and explode sessions into guest rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, min_by, struct

from tallyhouse.operators.numbering import (
    assign_sequence_ids,
    cross_join_template,
    expand_series,
    round_robin_assign,
)
from tallyhouse.plans.restaurant.schema import QR_SESSIONS


class MenuCatalog(NamedTuple):
    """Per-branch menu categories and the items that reference them."""

    categories: DataFrame
    items: DataFrame


def branches(dining_tables: DataFrame) -> DataFrame:
    """Return one row per branch, taking attributes from the row with the lowest ``table_id``."""
    attributes = struct("branch_code", "branch_name", "tax_rate", "service_charge_rate")
    deduplicated = dining_tables.groupBy("branch_id").agg(
        min_by(attributes, "table_id").alias("first")
    )
    return deduplicated.select("branch_id", "first.*")


def build_master_menu(menu_items: DataFrame) -> DataFrame:
    """Deduplicate menu items to one row per ``template_sku``, using the lowest ``item_id``."""
    attributes = struct("category_name", "name", "base_price", "food_cost")
    by_sku = menu_items.groupBy(col("sku").alias("template_sku"))
    return by_sku.agg(min_by(attributes, "item_id").alias("first")).select(
        "template_sku", "first.*"
    )


def roll_out_catalog(master_menu: DataFrame, target_branches: DataFrame) -> MenuCatalog:
    """Copy the ``build_master_menu`` output to each branch, prefixing SKUs with the branch code."""
    branch_keys = target_branches.select("branch_id", "branch_code")
    branch_categories = cross_join_template(
        master_menu.select("category_name").distinct(), branch_keys
    )
    categories = assign_sequence_ids(
        branch_categories, ["branch_id", "category_name"], "category_id"
    )
    items = categories.join(master_menu, "category_name").select(
        "branch_id",
        "template_sku",
        concat_ws("-", "branch_code", "template_sku").alias("sku"),
        "category_id",
        "category_name",
        "name",
        "base_price",
        "food_cost",
    )
    return MenuCatalog(
        categories.select("category_id", "branch_id", "category_name"), items
    )


def assign_servers(
    sessions: DataFrame, dining_tables: DataFrame, staff: DataFrame
) -> DataFrame:
    """Assign each branch's sessions to its staff round-robin, ordered by session ID.

    Args:
        staff: Rows of ``branch_id`` and ``staff_id``. Duplicates are allowed.
    """
    session_branches = sessions.join(dining_tables, "table_id", "left").select(
        "session_id", "branch_id"
    )
    return round_robin_assign(
        session_branches, staff, "branch_id", "staff_id", col("session_id")
    )


def get_branch_staff(orders: DataFrame) -> DataFrame:
    """Return ``branch_id`` and ``staff_id`` pairs inferred from order assignments."""
    return orders.select("branch_id", col("assigned_staff_id").alias("staff_id"))


def explode_guests(sessions: DataFrame) -> DataFrame:
    """Explode each session with a valid party size into one numbered row per guest."""
    valid_sessions = sessions.filter(QR_SESSIONS.field("party_size").check)
    guests = expand_series(valid_sessions, col("party_size"), "guest_no")
    return guests.select("session_id", "guest_no", "table_id", "party_size")
