"""Maintain the refunds table, with a sequentially numbered record for every refunded payment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.money import round_money
from tallyhouse.functions.text import fold
from tallyhouse.operators.combining import anti_join
from tallyhouse.operators.numbering import assign_sequence_ids
from tallyhouse.plans.restaurant.back_office import REFUNDS
from tallyhouse.plans.restaurant.derive import derive_refunds
from tallyhouse.sources.scratch import cleans_up
from tallyhouse.sources.warehouse import Snapshot, Warehouse

# Reasons recorded for full and partial refunds.
FULL_REFUND_REASON = "Guest complaint - full goodwill refund"
PARTIAL_REFUND_REASON = "Item unavailable - partial refund"


def build_refund_records(
    due_refunds: DataFrame,
    run_time: datetime,
    first_id: int = 1,
    is_pending: Column | None = None,
) -> DataFrame:
    """Build refund records from ``derive_refunds`` output, assigning ids in ``payment_id`` order.

    Args:
        is_pending: Condition matching refunds not yet paid out. By default, none are pending.
    """
    is_pending = lit(False) if is_pending is None else is_pending
    derived_columns = {
        "reason": when(col("kind") == "FULL", FULL_REFUND_REASON).otherwise(
            PARTIAL_REFUND_REASON
        ),
        "status": when(is_pending, "PENDING").otherwise("SUCCESS"),
        "processed_at": when(is_pending, None).otherwise(col("processed_at")),
        "created_at": timestamp_ntz_literal(run_time),
        "updated_at": timestamp_ntz_literal(run_time),
    }
    numbered = assign_sequence_ids(due_refunds, ["payment_id"], "refund_id", first_id)
    return numbered.withColumns(derived_columns).select(*REFUNDS.columns)


@cleans_up
def issue_refunds(
    warehouse: Warehouse,
    opening: DataFrame,
    payments: DataFrame,
    run_time: datetime,
    is_pending: Column | None = None,
) -> Snapshot:
    """Append each due refund unless its payment id or reference is already in the refunds table.

    The table is seeded from ``opening`` if it doesn't exist. New ids continue from the maximum
    stored id and are published with their rows, so reruns never duplicate or renumber refunds.
    """
    load = warehouse.begin()
    if REFUNDS.name not in load:
        load.write(
            REFUNDS.name, opening.withColumn("amount", round_money(col("amount")))
        )
    normalized_reference = fold(col("refund_reference"))
    existing = load.read(REFUNDS.name).withColumn("reference", normalized_reference)
    due_refunds = derive_refunds(payments, run_time).withColumn(
        "reference", normalized_reference
    )
    missing = anti_join(
        anti_join(due_refunds, existing, "payment_id"), existing, "reference"
    )
    (max_id,) = existing.agg(greatest(F.max("refund_id"), lit(0))).first()
    load.append(
        REFUNDS.name, build_refund_records(missing, run_time, max_id + 1, is_pending)
    )
    load.compact()
    return load.publish()
