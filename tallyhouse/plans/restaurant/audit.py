"""Reconcile stored orders and payments against the app's JSON audit events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.json_text import (
    is_json_sql,
    is_number,
    is_text,
    extract_tagged_fields,
)

# Fields copied from the source row into the event payload, per entity type.
ORDER_FIELDS = ("order_number", "table_id", "status")
PAYMENT_FIELDS = ("order_id", "method", "status", "amount", "captured_amount")


def reconcile_audit_trail(
    events: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per entity and ``finding``, with its ``events`` count and latest ``audit_id``.

    A finding is 'no_event' for a row without events, 'unknown_entity' for events without a row,
    'unreadable' if the latest payload isn't a single JSON object, or else the name of a field that
    differs between that payload and the row. Events are partially aggregated per entity before the
    shuffle, so an order with many events doesn't cause skew.
    """
    order_findings = _reconcile_entity_events(
        events, "ORDER", orders.select("order_id", *ORDER_FIELDS)
    )
    payment_findings = _reconcile_entity_events(
        events, "PAYMENT", payments.select("payment_id", *PAYMENT_FIELDS)
    )
    return order_findings.unionByName(payment_findings)


def _reconcile_entity_events(
    events: DataFrame, entity_type: str, entities: DataFrame
) -> DataFrame:
    (key, _), *fields = entities.dtypes
    field_names = [name for name, _ in fields]
    stored = entities.select(
        col(key).alias("entity_id"), struct(*field_names).alias("stored")
    )
    latest_event = F.max(struct("created_at", "audit_id", "event_payload")).alias(
        "latest"
    )
    entity_events = events.filter(col("entity_type") == entity_type)
    event_summary = entity_events.groupBy("entity_id").agg(
        count("*").alias("events"), latest_event
    )

    def flag_mismatch(name: str, dtype: str) -> Column:
        matches = is_text if dtype == "string" else is_number
        return when(~matches(col("said")[name], col("stored")[name]), name)

    payload = col("latest.event_payload")
    is_object = payload.rlike(r"\A[ \t\r\n]*\{") & expr(
        is_json_sql("latest.event_payload")
    )
    findings = (
        when(isnull("events"), lit(["no_event"]))
        .when(isnull("stored"), lit(["unknown_entity"]))
        .when(isnull("said"), lit(["unreadable"]))
        .otherwise(array(*(flag_mismatch(*field) for field in fields)))
    )
    return (
        event_summary.join(stored, "entity_id", "full")
        .withColumn(
            "said", when(is_object, extract_tagged_fields(payload, field_names))
        )
        .select(
            lit(entity_type).alias("entity_type"),
            "entity_id",
            explode(findings).alias("finding"),
            zeroifnull("events").alias("events"),
            "latest.audit_id",
        )
        .dropna(subset="finding")
    )
