"""Find rows that violate the constraints declared in their table spec.

Unlike a database, which rejects one invalid row at a time, these checks report every violation.
Rows are identified by ``table_name`` and ``row_key``, their primary key value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit

from tallyhouse.functions.json_text import is_json_sql
from tallyhouse.functions.text import fold_literal, fold_sql, sql_string_list
from tallyhouse.operators.combining import anti_join, lookup_join, union_all
from tallyhouse.sources.spec import ForeignKey, TableSpec

Tables = Mapping[str, DataFrame]
Specs = Sequence[TableSpec]


class _RowCheck(NamedTuple):
    """A row-level constraint and the SQL predicate that is true when it is violated."""

    rule: str
    column: str
    is_broken: str


def check_columns(tables: Tables, specs: Specs) -> DataFrame:
    """Return violations of the 'not_null', 'length', 'range' and 'json' column constraints."""
    failures = (
        _run_row_checks(tables[s.name], s, list(_column_checks(s))) for s in specs
    )
    return union_all(failures).select("table_name", "column_name", "row_key", "rule")


def check_predicates(tables: Tables, specs: Specs) -> DataFrame:
    """Return rows for which a column's ``check`` constraint evaluates to false."""
    failures = (
        _run_row_checks(tables[s.name], s, list(_predicate_checks(s))) for s in specs
    )
    return union_all(failures).select("table_name", "column_name", "row_key")


def check_domains(tables: Tables, specs: Specs) -> DataFrame:
    """Return each ``bad_value`` that is not one of its column's allowed values."""
    failures = (
        _run_row_checks(tables[s.name], s, list(_domain_checks(s))) for s in specs
    )
    return union_all(failures).select(
        "table_name", "column_name", "row_key", "bad_value"
    )


def check_unique(tables: Tables, specs: Specs) -> DataFrame:
    """Return rows that duplicate a unique key of an earlier row, given by ``first_row_key``.

    String comparison is case- and accent-insensitive. Keys containing a null never conflict.
    """
    key_values = union_all(unique_key_values(tables[spec.name], spec) for spec in specs)
    join_keys = ["table_name", "key_name", "value"]
    duplicate_keys = (
        key_values.groupBy(*join_keys)
        .agg(F.min("row_key").alias("first_row_key"), count("*").alias("claimants"))
        .filter(col("claimants") > 1)
    )
    return (
        lookup_join(key_values, duplicate_keys, join_keys, "inner")
        .filter(col("row_key") > col("first_row_key"))
        .select("table_name", "key_name", "row_key", "first_row_key")
    )


def unique_key_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``key_name`` and normalized ``value`` of each row's non-null unique keys."""

    def key_struct_sql(columns: Sequence[str]) -> str:
        *leading, last = (
            (
                fold_sql(f"`{name}`")
                if spec.field(name).type == "string"
                else f"string(`{name}`)"
            )
            for name in columns
        )
        # Length-prefix the leading parts so that ('a', 'bc') and ('ab', 'c') don't collide.
        parts = [*(f"length({part}) || ':' || {part}" for part in leading), last]
        return f"struct({sql_string_list([','.join(columns)])}, {' || '.join(parts)})"

    keys_sql = _explode_structs_sql(
        map(key_struct_sql, spec.unique), "key_name: string, value: string"
    )
    return df.selectExpr(*_row_identifier_sql(spec), keys_sql).filter(
        "value IS NOT NULL"
    )


def check_primary_keys(tables: Tables, specs: Specs) -> DataFrame:
    """Return duplicate primary key values, with their row counts in ``copies``."""
    keys = union_all(
        tables[spec.name].selectExpr(*_row_identifier_sql(spec)) for spec in specs
    ).dropna()
    key_counts = keys.groupBy("table_name", "row_key").agg(count("*").alias("copies"))
    return key_counts.filter(col("copies") > 1)


def check_foreign_keys(tables: Tables, specs: Specs) -> DataFrame:
    """Return orphan rows, with the unmatched foreign key value in ``missing_key``.

    Null foreign keys are valid. Foreign keys whose parent is not in ``tables`` are skipped.
    """

    def find_orphans(spec: TableSpec, fk: ForeignKey) -> DataFrame:
        child_keys = _foreign_key_values(tables[spec.name], spec, fk.column).dropna(
            subset="missing_key"
        )
        parent_keys = tables[fk.parent].select(
            col(fk.parent_column).alias("missing_key")
        )
        is_primary_key = any(
            (s.name, s.key) == (fk.parent, fk.parent_column) for s in specs
        )
        return anti_join(child_keys, parent_keys, "missing_key", unique=is_primary_key)

    foreign_keys = [
        (s, fk) for s in specs for fk in s.foreign_keys if fk.parent in tables
    ]
    if not foreign_keys:
        return _foreign_key_values(tables[specs[0].name], specs[0], specs[0].key).limit(
            0
        )
    return union_all(find_orphans(spec, fk) for spec, fk in foreign_keys)


def violations(tables: Tables, specs: Specs) -> DataFrame:
    """Return all violations as ``table_name``, ``row_key``, ``rule`` and ``column_name``."""

    def to_violations(df: DataFrame, rule: Column, column: Column) -> DataFrame:
        return df.select(
            "table_name", "row_key", rule.alias("rule"), column.alias("column_name")
        )

    def check_rows(spec: TableSpec) -> DataFrame:
        checks = [
            *_column_checks(spec),
            *_predicate_checks(spec),
            *_domain_checks(spec),
        ]
        return _run_row_checks(tables[spec.name], spec, checks)

    pk_by_table = create_map(
        *(lit(name) for spec in specs for name in (spec.name, spec.key))
    )
    column = col("column_name")
    violation_dfs = [
        to_violations(union_all(map(check_rows, specs)), col("rule"), column),
        to_violations(
            check_primary_keys(tables, specs),
            lit("key"),
            pk_by_table[col("table_name")],
        ),
        to_violations(check_unique(tables, specs), lit("unique"), col("key_name")),
        to_violations(check_foreign_keys(tables, specs), lit("foreign_key"), column),
    ]
    return union_all(violation_dfs)


def _column_checks(spec: TableSpec) -> Iterator[_RowCheck]:
    for field in spec.fields:
        name, col_sql = field.name, f"`{field.name}`"
        if field.required or name == spec.key:
            yield _RowCheck("not_null", name, f"{col_sql} IS NULL")
        if field.max_length is not None:
            yield _RowCheck("length", name, f"length({col_sql}) > {field.max_length}")
        if field.capacity is not None:
            min_value, max_value = field.capacity
            yield _RowCheck(
                "range", name, f"{col_sql} < {min_value} OR {col_sql} > {max_value}"
            )
        if field.holds_json:
            yield _RowCheck("json", name, f"NOT ({is_json_sql(col_sql)})")


def _predicate_checks(spec: TableSpec) -> Iterator[_RowCheck]:
    for field in spec.fields:
        if field.check:
            yield _RowCheck("check", field.name, f"NOT ({field.check})")


def _domain_checks(spec: TableSpec) -> Iterator[_RowCheck]:
    for field in spec.fields:
        if field.allowed:
            # The exact match short-circuits for nearly every row, so few values need normalizing.
            col_sql = f"`{field.name}`"
            exact_match = f"{col_sql} IN ({sql_string_list(field.allowed)})"
            normalized_match = f"{fold_sql(col_sql)} IN ({sql_string_list(map(fold_literal, field.allowed))})"
            yield _RowCheck(
                "domain", field.name, f"NOT {exact_match} AND NOT {normalized_match}"
            )


def _run_row_checks(
    df: DataFrame, spec: TableSpec, checks: Sequence[_RowCheck]
) -> DataFrame:
    """Return one row per input row and failed check, in a single scan with no shuffle."""

    def check_result_sql(check: _RowCheck) -> str:
        struct_sql = f"struct({sql_string_list([check.rule, check.column])}, string(`{check.column}`))"
        return f"if({check.is_broken}, {struct_sql}, NULL)"

    results_sql = _explode_structs_sql(
        map(check_result_sql, checks),
        "rule: string, column_name: string, bad_value: string",
    )
    invalid_df = df.filter(
        " OR ".join(f"({check.is_broken})" for check in checks) or "false"
    )
    return invalid_df.selectExpr(*_row_identifier_sql(spec), results_sql).filter(
        "rule IS NOT NULL"
    )


def _explode_structs_sql(structs: Iterable[str], fields: str) -> str:
    """Build SQL that explodes a row into one row per struct. ``structs`` may be empty."""
    return f"inline(CAST(array({', '.join(structs)}) AS array<struct<{fields}>>))"


def _foreign_key_values(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    table_name, row_key = _row_identifier_sql(spec)
    name = f"{sql_string_list([column])} AS column_name"
    value = f"`{column}` AS missing_key"
    return df.selectExpr(table_name, name, row_key, value)


def _row_identifier_sql(spec: TableSpec) -> tuple[str, str]:
    return f"{sql_string_list([spec.name])} AS table_name", f"`{spec.key}` AS row_key"
