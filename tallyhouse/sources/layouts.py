"""Table partitioning strategies. Each returns a SQL expression for a row's partition value."""

from __future__ import annotations

IDS_PER_PARTITION = 4_000_000


def by_id_range(column: str, width: int = IDS_PER_PARTITION) -> str:
    """Partition by ID range, with at most ``width`` IDs per partition.

    IDs follow write order, so recent changes touch few partitions regardless of table size.
    Sparse IDs need a proportionally larger width to avoid creating many tiny partitions.
    """
    return f"{column} div {width}"


def by_day(column: str) -> str:
    """Partition by the calendar day of a date or timestamp column."""
    return f"CAST({column} AS date)"


def by_month(column: str) -> str:
    """Partition by the calendar month of a date or timestamp column."""
    return f"trunc(CAST({column} AS date), 'month')"
