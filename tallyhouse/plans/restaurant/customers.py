"""Deduplicate customers by merging loyalty accounts that share an email or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim, zeroifnull

from tallyhouse.functions.text import fold
from tallyhouse.operators.combining import lookup_join
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import cleans_up
from tallyhouse.sources.warehouse import Snapshot, Warehouse

# Maps every pre-merge ``customer_id`` to its ``surviving_customer_id``.
MAPPING_TABLE = "customer_mapping"

_SURVIVING_ID_COLUMN = "surviving_customer_id"


def resolve_surviving_ids(customers: DataFrame) -> DataFrame:
    """Map each account to the smallest ID transitively linked to it by email or phone.

    Matching ignores case and accents and skips blank values. Each account gets an edge only to the
    smallest ID with the same value, so edges grow linearly, not quadratically, for common values.
    """
    contacts = customers.unpivot("customer_id", ["email", "phone"], "kind", "value")
    contacts = contacts.filter(trim("value") != "").withColumn(
        "value", fold(col("value"))
    )
    min_ids = contacts.groupBy("kind", "value").agg(
        F.min("customer_id").alias("first_id")
    )
    edges = lookup_join(contacts, min_ids, ["kind", "value"]).select(
        "customer_id", "first_id"
    )
    components = connected_components(edges).withColumnRenamed("id", "customer_id")
    customer_roots = customers.select("customer_id").join(
        components, "customer_id", "left"
    )
    return customer_roots.select(
        "customer_id", coalesce("root", "customer_id").alias(_SURVIVING_ID_COLUMN)
    )


@cleans_up
def merge_customers(
    warehouse: Warehouse, customers: DataFrame, sessions: DataFrame
) -> Snapshot:
    """Publish ``MAPPING_TABLE``, the deduplicated customers and remapped sessions in one snapshot.

    Each surviving record keeps its own attributes, with loyalty points summed over merged accounts.
    """
    load = warehouse.begin()
    load.write(MAPPING_TABLE, resolve_surviving_ids(customers))
    mapping = load.read(MAPPING_TABLE)

    grouped_accounts = customers.join(mapping, "customer_id").groupBy(
        col(_SURVIVING_ID_COLUMN).alias("customer_id")
    )
    points = grouped_accounts.agg(
        zeroifnull(F.sum("loyalty_points")).alias("loyalty_points")
    )
    merged_customers = customers.drop("loyalty_points").join(points, "customer_id")
    remapped = lookup_join(sessions, mapping, "customer_id")
    remapped = remapped.withColumn(
        "customer_id", coalesce(_SURVIVING_ID_COLUMN, "customer_id")
    ).drop(_SURVIVING_ID_COLUMN)
    load.write_all(
        {
            "customers": merged_customers.select(*customers.columns),
            "qr_sessions": remapped,
        }
    )
    return load.publish()


def summarize_merge(snapshot: Snapshot) -> DataFrame:
    """Return each pre-merge ID with its merged ``accounts``, ``loyalty_points`` and ``sessions``."""
    mapping = snapshot.read(MAPPING_TABLE)
    surviving_id = col("customer_id").alias(_SURVIVING_ID_COLUMN)
    account_counts = mapping.groupBy(_SURVIVING_ID_COLUMN).agg(
        count("*").alias("accounts")
    )
    session_counts = (
        snapshot.read("qr_sessions")
        .groupBy(surviving_id)
        .agg(count("*").alias("sessions"))
    )
    points = snapshot.read("customers").select(surviving_id, "loyalty_points")
    customer_stats = account_counts.join(points, _SURVIVING_ID_COLUMN).join(
        session_counts, _SURVIVING_ID_COLUMN, "left"
    )
    return lookup_join(
        mapping, customer_stats.fillna({"sessions": 0}), _SURVIVING_ID_COLUMN
    )
