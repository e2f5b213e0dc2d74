"""Deduplicate a stream of payments, regardless of how late retries arrive.

Payments are deduplicated by idempotency key, ignoring case and accents. The first write, defined as
the one with the smallest ID, is accepted. If it arrives after its retry, it replaces the retry.

Retries can be arbitrarily late, so keys never expire. An index stores an eight-byte hash of each
key, bucketed by that hash, and a batch reads only the buckets for its own keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.text import fold
from tallyhouse.operators.combining import lookup_join, semi_join
from tallyhouse.sources.layouts import IDS_PER_PARTITION, by_id_range
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Load, Snapshot, Warehouse
from tallyhouse.streaming.runner import start_incremental_load

ACCEPTED_PAYMENTS = "admitted_payments"

# Rejected rows, with a ``reason`` of 'no_key' or 'retry'.
REJECTED_PAYMENTS = "payments_set_aside"

# The ``key_hash`` and ``payment_id`` of every payment ever accepted.
KEY_INDEX = "payment_key_index"

_BUCKETS = 32
_BUCKET = f"pmod(key_hash, {_BUCKETS})"
_INDEX_PARTITION_EXPR = (
    f"{_BUCKET} || '-' || ({by_id_range('payment_id', _BUCKETS * IDS_PER_PARTITION)})"
)


def start_payment_ingestion(
    warehouse: Warehouse,
    payments: DataFrame,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Route a stream of payments to the ``ACCEPTED_PAYMENTS`` and ``REJECTED_PAYMENTS`` tables."""
    return start_incremental_load(
        warehouse, payments, admit_payments, checkpoint_path, interval
    )


def admit_payments(load: Load, batch: DataFrame) -> None:
    """Deduplicate payments by idempotency key, within the batch and against accepted payments.

    Newly accepted payments are appended. A partition is rewritten only if one of its payments is
    superseded.
    """
    key = fold(col("idempotency_key"))
    incoming = batch.withColumn("key_hash", xxhash64(key))
    partition_by = by_id_range("payment_id")
    load.create(ACCEPTED_PAYMENTS, incoming, partition_by)
    if KEY_INDEX not in load:
        load.write(
            KEY_INDEX,
            _build_index_entries(load.read(ACCEPTED_PAYMENTS)),
            _INDEX_PARTITION_EXPR,
        )

    existing = _find_candidate_conflicts(load, incoming).withColumn(
        "is_holder", lit(True)
    )
    candidates = (
        existing.unionByName(incoming.withColumn("is_holder", lit(False)))
        .groupBy(*incoming.columns)
        .agg(bool_or("is_holder").alias("is_holder"))
    )
    keyed = candidates.withColumn("key", key)
    first_ids = keyed.groupBy("key").agg(F.min("payment_id").alias("first_id"))
    is_retry = col("payment_id") > col("first_id")
    reason = when(col("key").isNull(), "no_key").when(is_retry, "retry")
    classified = lookup_join(keyed, first_ids, "key").select(
        *candidates.columns, reason.alias("reason")
    )
    classified = materialize(classified, "payment-decisions")
    accepted = classified.filter("reason IS NULL AND NOT is_holder").drop(
        "reason", "is_holder"
    )
    rejected = classified.filter("reason IS NOT NULL")

    updates = [
        partial(
            load.upsert,
            ACCEPTED_PAYMENTS,
            accepted,
            ["payment_id"],
            rejected.filter("is_holder"),
        ),
        partial(load.append, KEY_INDEX, _build_index_entries(accepted)),
        partial(
            load.append_new,
            REJECTED_PAYMENTS,
            rejected.drop("is_holder"),
            ["payment_id"],
            partition_by,
        ),
    ]
    run_concurrently(load.spark, updates)


def prune_key_index(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Read only the key index buckets that may contain an incoming ``key_hash``."""
    prefixes = tuple(
        f"{bucket}-" for (bucket,) in incoming.selectExpr(_BUCKET).distinct().collect()
    )
    labels = {
        label
        for label in snapshot.tables[KEY_INDEX].folders
        if label.startswith(prefixes)
    }
    return snapshot.read(KEY_INDEX, labels)


def _find_candidate_conflicts(load: Load, incoming: DataFrame) -> DataFrame:
    """Return the accepted payments that may share an idempotency key with an incoming row.

    Hash collisions and stale index entries for superseded payments are harmless.
    """
    matches = materialize(
        semi_join(prune_key_index(load, incoming), incoming, "key_hash"), "key-matches"
    )
    return load.matching(ACCEPTED_PAYMENTS, matches, ["payment_id"])


def _build_index_entries(payments: DataFrame) -> DataFrame:
    return payments.select("key_hash", "payment_id")
