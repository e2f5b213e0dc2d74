"""Apply an ordered changelog of inserts, updates and deletes to a table in a single batch.

A change has the table's key, the columns it writes, and three metadata columns: ``seq``, its log
sequence number; ``changed_at``; and ``present``, which is false for a delete. Inserts and updates
are both treated as upserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from tallyhouse.operators.timeline import Timeline

# Sequence number of the initial snapshot, which precedes every change.
INITIAL_SEQ = -(2**63)

# Metadata columns that a row version has in addition to its table's columns.
VERSION_COLUMNS = ("seq", "changed_at", "present", "is_new")


def build_row_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one version per initial snapshot row and per change. Changes must be deduplicated."""
    timestamp_cols = {
        n: col("changed_at")
        for n in ("created_at", "updated_at")
        if n in snapshot.columns
    }
    initial_versions = snapshot.withColumns(
        {"seq": lit(INITIAL_SEQ), "present": lit(True)}
    )
    return initial_versions.unionByName(
        changes.withColumns(timestamp_cols), allowMissingColumns=True
    )


def with_previous_version(
    versions: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding version's columns, and an ``is_new`` flag."""
    lagged_df = timeline.last_before(
        versions, {"previous": struct("present", *columns)}
    )
    return lagged_df.withColumn("is_new", ~col("previous.present").eqNullSafe(True))


def clear_unchanged_updated_at(
    versions: DataFrame, update_cols: Sequence[str]
) -> DataFrame:
    """Set ``updated_at`` to null for no-op updates, whose values equal the ``previous`` ones."""
    previous_values = struct(*(f"previous.{name}" for name in update_cols))
    is_changed = col("is_new") | ~struct(*update_cols).eqNullSafe(previous_values)
    return versions.withColumn("updated_at", when(is_changed, col("updated_at")))


def get_current_rows(
    versions: DataFrame, key: str, columns: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Return the given columns of the current row for each key, excluding deleted rows.

    ``update_cols`` come from the latest version, and ``updated_at`` is its latest non-null value.
    The other columns come from the version that inserted the row, so an update preserves them and
    a delete discards them.
    """
    seq = col("seq")
    insert_only_cols = [
        name for name in columns if name not in (*update_cols, "updated_at")
    ]
    sources = {
        "_last": (["present", *update_cols], seq),
        "_birth": (insert_only_cols, when(col("is_new"), seq)),
    }
    if "updated_at" in columns:
        sources["_touch"] = (["updated_at"], when(col("updated_at").isNotNull(), seq))
    agg_exprs = (
        max_by(struct(*names), ordering).alias(source)
        for source, (names, ordering) in sources.items()
    )
    field_paths = {
        name: f"{source}.{name}"
        for source, (names, _) in sources.items()
        for name in names
    }
    latest = versions.groupBy(key).agg(*agg_exprs)
    return latest.filter(col(field_paths["present"])).select(
        *(field_paths[name] for name in columns)
    )
