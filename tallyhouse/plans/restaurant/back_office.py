"""Staff, customer, refund and audit event tables, exported alongside the app's six tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import fold
from tallyhouse.operators import integrity
from tallyhouse.operators.combining import lookup_join
from tallyhouse.plans.restaurant import normalized, schema
from tallyhouse.sources.spec import ForeignKey, TableSpec

# The ID range that fits both the database's unsigned columns and a Spark bigint.
_ID_RANGE = (0, 2**63 - 1)


def _with_timestamp_fields(spec: TableSpec) -> TableSpec:
    timestamp_fields = map(schema.stamp_field, ("created_at", "updated_at"))
    return replace(spec, fields=(*spec.fields, *timestamp_fields))


def _with_unsigned_ids(spec: TableSpec) -> TableSpec:
    fields = (
        (
            replace(f, capacity=_ID_RANGE)
            if f.type == "bigint" and f.name.endswith("_id")
            else f
        )
        for f in spec.fields
    )
    return replace(spec, fields=tuple(fields))


STAFF = replace(
    _with_timestamp_fields(normalized.STAFF),
    foreign_keys=(ForeignKey("branch_id", "dining_tables", "branch_id"),),
)
CUSTOMERS = _with_timestamp_fields(normalized.CUSTOMERS)
REFUNDS = _with_timestamp_fields(normalized.REFUNDS)
AUDIT_EVENTS = normalized.AUDIT_EVENTS

TABLES = tuple(
    map(_with_unsigned_ids, (*schema.TABLES, STAFF, CUSTOMERS, REFUNDS, AUDIT_EVENTS))
)


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all constraint violations in the ten ``TABLES``.

    Branches are denormalised into the dining tables, so a branch code must be unique per branch,
    not per row. If branches share a code, all rows above its lowest ``branch_id`` are reported.
    """
    dining_tables = tables[schema.DINING_TABLES.name].withColumn(
        "code", fold(col("branch_code"))
    )
    code_owners = dining_tables.groupBy("code").agg(F.min("branch_id").alias("owner"))
    duplicates = lookup_join(dining_tables, code_owners, "code").filter(
        col("branch_id") > col("owner")
    )
    code_violations = duplicates.select(
        lit(schema.DINING_TABLES.name).alias("table_name"),
        lit("branch_code").alias("column_name"),
        col("table_id").alias("row_key"),
        lit("unique").alias("rule"),
    )
    return code_violations.unionByName(integrity.violations(tables, TABLES))
