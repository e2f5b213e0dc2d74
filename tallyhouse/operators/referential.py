"""Bulk deletes and key updates that preserve referential integrity.

Both follow the foreign keys that reference the primary key of the table being changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.operators.combining import anti_join, lookup_join, semi_join, union_all
from tallyhouse.operators.integrity import Specs, Tables
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.spec import ForeignKey, OnDelete, TableSpec


class EditResult(NamedTuple):
    """All tables after a change, with an audit trail by table and row key."""

    tables: dict[str, DataFrame]
    trail: DataFrame


class KeyConflictError(ValueError):
    """Raised when a key mapping would produce duplicate, ambiguous or null keys."""


def delete_with_actions(
    tables: Tables, specs: Specs, table: str, keys: DataFrame
) -> EditResult:
    """Delete rows by key, applying the ON DELETE action of each referencing foreign key.

    Args:
        table: The table to delete from. It may be absent from ``tables`` if only its ids are known.
        keys: The keys to delete, in a single column named after the table's primary key.

    The audit trail's ``action`` is 'deleted', 'blocked' (RESTRICT), 'cascaded' (CASCADE) or
    'set_null' (SET NULL). A blocked row doesn't prevent the other deletes.
    """
    (key,) = keys.columns
    candidates = (
        semi_join(tables[table], keys, key) if table in tables else keys.distinct()
    )
    actions = candidates.select(key, lit("deleted").alias("action"))
    restricted_keys = list(_find_restricted_keys(tables, specs, table, key))
    if restricted_keys:
        blocked_keys = (
            union_all(restricted_keys).distinct().withColumn("held", lit("blocked"))
        )
        actions = actions.join(blocked_keys, key, "left")
        actions = actions.select(key, coalesce("held", "action").alias("action"))
    actions = materialize(actions, "deletions")

    updated_tables = dict(tables)
    audit_trail = [actions.select(*_row_identifier_columns(table, key), "action")]

    def delete_rows(name: str, keys_to_delete: DataFrame) -> None:
        (key_col,) = keys_to_delete.columns
        if name in updated_tables:
            updated_tables[name] = anti_join(
                updated_tables[name], keys_to_delete, key_col, unique=True
            )
        for child, fk in _find_referencing_foreign_keys(specs, name, key_col):
            child_df = updated_tables[child.name]
            deleted_keys = keys_to_delete.toDF(fk.column)
            affected_df = semi_join(child_df, deleted_keys, fk.column, unique=True)
            id_cols = _row_identifier_columns(child.name, child.key)
            if fk.on_delete is OnDelete.CASCADE:
                audit_trail.append(
                    affected_df.select(*id_cols, lit("cascaded").alias("action"))
                )
                delete_rows(child.name, affected_df.select(child.key))
            elif fk.on_delete is OnDelete.SET_NULL:
                audit_trail.append(
                    affected_df.select(*id_cols, lit("set_null").alias("action"))
                )
                flagged_df = lookup_join(
                    child_df, deleted_keys.withColumn("_gone", lit(True)), fk.column
                )
                new_fk = when(col("_gone").isNull(), col(fk.column))
                updated_tables[child.name] = flagged_df.withColumn(
                    fk.column, new_fk
                ).drop("_gone")

    delete_rows(table, actions.filter(col("action") == "deleted").select(key))
    return EditResult(updated_tables, union_all(audit_trail))


def cascade_key_update(
    tables: Tables, specs: Specs, table: str, mapping: DataFrame
) -> EditResult:
    """Update a table's primary keys and cascade the changes to every child table.

    Args:
        mapping: Rows of ``old_id`` and ``new_id``. It is applied once, so ids may be swapped.
            Entries for keys that are not in the table are ignored.

    The audit trail lists every row of the table and its children by its original key, with the
    resulting primary or foreign key value and a ``changed`` flag.

    Raises:
        KeyConflictError: If two rows would share a key, or a row maps to multiple keys or to null.
    """
    parent = next(spec for spec in specs if spec.name == table)
    key = parent.key
    key_updates = mapping.select(
        col("old_id").alias(key), col("new_id").alias("_new_id")
    ).distinct()
    key_updates = materialize(
        key_updates.join(tables[table], key, "left_semi"), "key-moves"
    )
    _raise_on_key_conflicts(tables[table].select(key), key_updates)

    updated_tables, audit_trail = dict(tables), []
    fk_columns = (
        (child, fk.column)
        for child, fk in _find_referencing_foreign_keys(specs, table, key)
    )
    for spec, column in [(parent, key), *fk_columns]:
        joined_df = lookup_join(
            updated_tables[spec.name], key_updates.toDF(column, "_new_id"), column
        )
        new_key = coalesce("_new_id", column)
        changed = col("_new_id").isNotNull()
        updated_tables[spec.name] = joined_df.withColumn(column, new_key).drop(
            "_new_id"
        )
        id_cols = _row_identifier_columns(spec.name, spec.key)
        audit_trail.append(
            joined_df.select(*id_cols, new_key.alias(key), changed.alias("changed"))
        )
    return EditResult(updated_tables, union_all(audit_trail))


def _raise_on_key_conflicts(keys: DataFrame, key_updates: DataFrame) -> None:
    (key,) = keys.columns
    unchanged = anti_join(keys, key_updates, key)
    key_sources = [
        (key_updates, "old", key),
        (key_updates, "new", "_new_id"),
        (unchanged, "new", key),
    ]
    all_keys = union_all(
        df.select(lit(role).alias("role"), col(column).alias("id"))
        for df, role, column in key_sources
    )
    key_counts = all_keys.groupBy("role", "id").agg(count("*").alias("uses"))
    conflict = key_counts.filter((col("uses") > 1) | col("id").isNull()).first()
    if conflict:
        raise KeyConflictError(
            f"{conflict.role} {key} {conflict.id} occurs {conflict.uses} times"
        )


def _find_restricted_keys(
    tables: Tables, specs: Specs, table: str, key: str
) -> Iterator[DataFrame]:
    """Yield keys blocked by ON DELETE RESTRICT, either directly or through a cascading delete."""
    for child, fk in _find_referencing_foreign_keys(specs, table, key):
        child_df = tables[child.name]
        parent_key = col(fk.column).alias(key)
        if fk.on_delete is OnDelete.RESTRICT:
            yield child_df.select(parent_key)
        elif fk.on_delete is OnDelete.CASCADE:
            for restricted_keys in _find_restricted_keys(
                tables, specs, child.name, child.key
            ):
                yield semi_join(child_df, restricted_keys, child.key).select(parent_key)


def _find_referencing_foreign_keys(
    specs: Specs, table: str, key: str
) -> list[tuple[TableSpec, ForeignKey]]:
    return [
        (spec, fk)
        for spec in specs
        for fk in spec.foreign_keys
        if (fk.parent, fk.parent_column) == (table, key)
    ]


def _row_identifier_columns(table: str, key: str) -> list:
    return [lit(table).alias("table_name"), col(key).alias("row_key")]
