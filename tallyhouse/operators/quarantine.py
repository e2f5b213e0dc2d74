"""Split related tables into accepted and quarantined rows, preserving referential integrity."""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.combining import anti_join, lookup_join, semi_join, union_all
from tallyhouse.operators.integrity import Specs, Tables, violations
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.spec import ForeignKey, TableSpec

_REJECTED_PARENT_RULE = "rejected_parent"


@dataclass(frozen=True)
class QuarantineResult:
    """Quarantine output. Every input row is in exactly one of ``accepted`` and ``rejected``.

    Attributes:
        accepted: Per table, the rows that together pass every check.
        rejected: Per table, the full rejected rows, with the details in a ``rejection`` column.
        verdicts: The ``reason``, ``violation_count`` and ``broken_rules`` of each rejected row in
            any table. The reason is 'own', or 'parent' for a valid row whose parent was rejected.
    """

    accepted: dict[str, DataFrame]
    rejected: dict[str, DataFrame]
    verdicts: DataFrame


def quarantine(
    tables: Tables, specs: Specs, violations_df: DataFrame | None = None
) -> QuarantineResult:
    """Reject rows that violate a constraint and cascade the rejection to all their descendants.

    Args:
        violations_df: The violations to reject rows for. Defaults to ``violations(tables, specs)``.

    Rejections are computed on key columns only, then joined to the full rows once at the end.
    """
    violations_df = materialize(
        violations(tables, specs) if violations_df is None else violations_df,
        "findings",
    )
    specs_by_name = {spec.name: spec for spec in specs}
    violations_by_table: dict[str, DataFrame] = {}
    for spec in _topological_sort(specs):
        inherited_violations = [
            _find_orphan_violations(
                tables,
                spec,
                fk,
                specs_by_name[fk.parent],
                violations_by_table[fk.parent],
            )
            for fk in spec.foreign_keys
            if fk.parent in specs_by_name
        ]
        direct_violations = violations_df.filter(col("table_name") == spec.name)
        violations_by_table[spec.name] = union_all(
            [direct_violations, *inherited_violations]
        )
    rejections = materialize(
        _summarize_violations(union_all(violations_by_table.values())), "verdicts"
    )

    accepted, rejected = {}, {}
    for spec in specs:
        df = tables[spec.name]
        rejected_keys = rejections.filter(col("table_name") == spec.name).select(
            col("row_key").alias(spec.key),
            struct("reason", "broken_rules").alias("rejection"),
        )
        accepted[spec.name] = anti_join(
            df, rejected_keys, spec.key, nulls_match=True, unique=True
        )
        rejected[spec.name] = lookup_join(
            df, rejected_keys, spec.key, "inner", nulls_match=True
        )
    return QuarantineResult(accepted, rejected, rejections)


def _topological_sort(specs: Specs) -> list[TableSpec]:
    specs_by_name = {spec.name: spec for spec in specs}
    parents = {spec.name: [fk.parent for fk in spec.foreign_keys] for spec in specs}
    return [
        specs_by_name[name]
        for name in TopologicalSorter(parents).static_order()
        if name in specs_by_name
    ]


def _find_orphan_violations(
    tables: Tables,
    child: TableSpec,
    fk: ForeignKey,
    parent: TableSpec,
    parent_violations: DataFrame,
) -> DataFrame:
    """Return a violation for each child row whose parent rows are all rejected."""
    rejected_keys = parent_violations.select(col("row_key").alias(parent.key))
    if fk.parent_column != parent.key:
        parent_keys = tables[parent.name].select(parent.key, fk.parent_column)
        accepted_keys = anti_join(
            parent_keys, rejected_keys, parent.key, nulls_match=True, unique=True
        )
        rejected_keys = anti_join(parent_keys, accepted_keys, fk.parent_column)
    rejected_keys = rejected_keys.select(col(fk.parent_column).alias(fk.column))
    return semi_join(tables[child.name], rejected_keys, fk.column, unique=True).select(
        lit(child.name).alias("table_name"),
        col(child.key).alias("row_key"),
        lit(_REJECTED_PARENT_RULE).alias("rule"),
        lit(fk.column).alias("column_name"),
    )


def _summarize_violations(violations_df: DataFrame) -> DataFrame:
    direct_count = count_if(col("rule") != _REJECTED_PARENT_RULE).cast("int")
    # The size of the collected set is bounded by the number of rules declared for the table.
    rules = sort_array(collect_set(format_string("%s(%s)", "rule", "column_name")))
    return violations_df.groupBy("table_name", "row_key").agg(
        when(direct_count > 0, "own").otherwise("parent").alias("reason"),
        direct_count.alias("violation_count"),
        rules.alias("broken_rules"),
    )
