"""Unions and skew-tolerant joins.

Adaptive query execution (AQE) broadcasts a side that turns out to be small, and otherwise splits
skewed join partitions across tasks. However, it only splits a join that has its own shuffle on both
sides. If an aggregation on the join key directly precedes or follows the join, Spark reuses the
shuffle and the hot key stays in one task. These joins compare ``greatest(key, key)``, which equals
the key but is opaque to the planner, so they get dedicated shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

JoinKeys = str | Sequence[str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``, adding the lookup table's non-key columns."""
    return _join(df, lookup_df, _as_key_list(keys), how, nulls_match)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    nulls_match: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``.

    The right side's keys are deduplicated first. Set ``unique`` to skip that shuffle if no key
    repeats more than a few times; the result is the same.
    """
    return _join(
        left,
        _select_join_keys(right, keys, unique),
        _as_key_list(keys),
        "left_semi",
        nulls_match,
    )


def anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    nulls_match: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``; the complement of ``semi_join``."""
    return _join(
        left,
        _select_join_keys(right, keys, unique),
        _as_key_list(keys),
        "left_anti",
        nulls_match,
    )


def filter_to_key_range(
    dfs: Iterable[DataFrame], reference_df: DataFrame, key: str
) -> list[DataFrame]:
    """Filter each DataFrame to the min/max range of ``key`` in ``reference_df``.

    Rows outside the range can't match in a join. If ``reference_df`` is a recent slice and ids
    follow write order, Parquet predicate pushdown skips older data instead of shuffling it.
    """
    min_key, max_key = reference_df.agg(F.min(key), F.max(key)).first()
    return [df.filter(col(key).between(lit(min_key), lit(max_key))) for df in dfs]


def _select_join_keys(df: DataFrame, keys: JoinKeys, unique: bool) -> DataFrame:
    keys_df = df.select(*_as_key_list(keys))
    return keys_df if unique else keys_df.distinct()


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        f"greatest(`{a}`, `{a}`) {equality_op} greatest(`{b}`, `{b}`)"
        for a, b in right_aliases.items()
    ]
    if not nulls_match:
        # Spark can't infer IS NOT NULL through greatest(), and would needlessly shuffle null keys.
        predicates += [
            f"`{column}` IS NOT NULL"
            for pair in right_aliases.items()
            for column in pair
        ]
    condition = expr(" AND ".join(predicates))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _as_key_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
