"""Validated warehouse loads: appends that enforce table constraints, and atomic reloads."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.combining import semi_join, union_all
from tallyhouse.operators.integrity import (
    Specs,
    check_foreign_keys,
    unique_key_values,
    violations,
)
from tallyhouse.operators.quarantine import quarantine
from tallyhouse.sources.scratch import cleans_up
from tallyhouse.sources.spec import Field, GeneratedDefault, TableSpec
from tallyhouse.sources.warehouse import Snapshot, Warehouse


class IntegrityError(ValueError):
    """Raised when a load can't be published because rows violate table constraints."""


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise an ``IntegrityError`` with a few example violations, if there are any."""
    examples = violations_df.take(3)
    if examples:
        raise IntegrityError(
            f"rules are broken, as in {[row.asDict() for row in examples]}"
        )


def rejected_table_name(name: str) -> str:
    """Return the name of the quarantine table that stores a table's rejected rows."""
    return f"rejected_{name}"


def apply_defaults(rows: DataFrame, spec: TableSpec, load_time: datetime) -> DataFrame:
    """Conform the rows to the table's schema.

    Missing columns get their default, or null if they have none. Explicit nulls are preserved.
    """
    unknown_columns = sorted(set(rows.columns) - set(spec.columns))
    if unknown_columns:
        raise ValueError(f"{spec.name} has no columns {unknown_columns}")

    def resolve_column(field: Field) -> Column:
        if field.name in rows.columns:
            return col(field.name)
        if field.default is GeneratedDefault.LOAD_TIME:
            return timestamp_ntz_literal(load_time)
        return lit(field.default)

    return rows.select(
        *(
            resolve_column(field).cast(field.type).alias(field.name)
            for field in spec.fields
        )
    )


@cleans_up
def append_rows(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, load_time: datetime
) -> Snapshot:
    """Append rows to a declared table, creating it if it doesn't exist.

    After defaults are applied, a row is rejected if it violates a table constraint, duplicates an
    existing row's key, or has a foreign key with no match in the warehouse's parent table. Rejected
    rows are quarantined with their reasons in the table named by ``rejected_table_name``.
    """
    load = warehouse.begin()
    rows = apply_defaults(rows, spec, load_time)
    parent_tables = {
        fk.parent: load.read(fk.parent) for fk in spec.foreign_keys if fk.parent in load
    }
    violations_df = violations({**parent_tables, spec.name: rows}, [spec])
    if spec.name in load:
        violations_df = violations_df.unionByName(
            _find_key_conflicts(rows, load.read(spec.name), spec)
        )
    result = quarantine({spec.name: rows}, [spec], violations_df)
    run_concurrently(
        load.spark,
        [
            lambda: load.append(spec.name, result.accepted[spec.name]),
            lambda: load.append(
                rejected_table_name(spec.name), result.rejected[spec.name]
            ),
        ],
    )
    return load.publish()


def reload_tables(
    warehouse: Warehouse, tables: Iterable[tuple[str, DataFrame]], specs: Specs
) -> Snapshot:
    """Overwrite a set of tables atomically.

    Args:
        tables: Pairs of table name and DataFrame, such as the items of a dictionary.
        specs: The table specs. Foreign keys between them are validated against the written data.

    Readers see the previous snapshot until the load is complete and validated.

    Raises:
        IntegrityError: If a foreign key references a parent row missing from the set.
    """
    load = warehouse.begin()
    for name, df in tables:
        load.write(name, df)
    raise_on_violations(
        check_foreign_keys({spec.name: load.read(spec.name) for spec in specs}, specs)
    )
    return load.publish()


def _find_key_conflicts(
    rows: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return a violation for each incoming primary or unique key already present in the table."""
    incoming_values_df = unique_key_values(rows, spec)
    join_keys = ["key_name", "value"]
    conflicting_values_df = semi_join(
        unique_key_values(existing_df, spec), incoming_values_df, join_keys
    )
    conflicting_keys_df = semi_join(existing_df, rows, spec.key)
    violation_dfs = [
        semi_join(incoming_values_df, conflicting_values_df, join_keys).select(
            "row_key", lit("unique"), "key_name"
        ),
        conflicting_keys_df.select(spec.key, lit("key"), lit(spec.key)),
    ]
    violations_df = union_all(
        df.toDF("row_key", "rule", "column_name") for df in violation_dfs
    )
    return violations_df.withColumn("table_name", lit(spec.name))
