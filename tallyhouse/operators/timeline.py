"""Skew-aware running aggregates over each key's ordered rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    desc,
    expr,
    max_by,
    when,
)

from tallyhouse.operators.sizing import estimated_bytes

# Maximum number of rows per key to process in a single task.
MAX_TASK_ROWS = 100_000

# Only this many of the largest keys are segmented. Any other key has less than 0.01% of the rows
# and is processed in a single task.
_MAX_HOT_KEYS = 10_000

# Segments are widened when positions are so sparse that a key would have more than this many.
_MAX_SEGMENTS = 1_000_000

# Approximate minimum size of a stored row with a key and a position.
_MIN_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Timeline:
    """Skew-aware window functions partitioned by ``key`` and ordered by an integer ``position``.

    A window sends all rows of a key to one task, so hot keys are split into segments of
    ``stretch`` positions that are processed in parallel. Each segment is also aggregated to one
    row, and a window over those few rows gives the carry-over from the preceding segments.

    Positions must be non-null and unique within a key.
    """

    key: str
    position: str
    hot_keys: tuple = ()
    stretch: int = MAX_TASK_ROWS

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, position: str, max_task_rows: int = MAX_TASK_ROWS
    ) -> Timeline:
        """Build a timeline, counting rows per key to detect hot keys unless the input is small."""
        if estimated_bytes(df) <= max_task_rows * _MIN_BYTES_PER_ROW:
            return cls(key, position)
        hot_key_stats = (
            df.groupBy(key)
            .agg(count("*").alias("length"), F.min(position), F.max(position))
            .filter(col("length") > max_task_rows)
            .orderBy(desc("length"))
            .take(_MAX_HOT_KEYS)
        )
        timeline = cls(
            key, position, tuple(row[key] for row in hot_key_stats), max_task_rows
        )
        segment_width = (
            max((last - first for _, _, first, last in hot_key_stats), default=0)
            // _MAX_SEGMENTS
        )
        # A few outlier positions can inflate the range, so count non-empty segments before widening.
        if (
            segment_width > max_task_rows
            and timeline._stretches_in_use(df) > _MAX_SEGMENTS
        ):
            return replace(timeline, stretch=segment_width)
        return timeline

    def last_before(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a column per named expression with its last non-null value before the current row."""
        return self._accumulate(
            df,
            values,
            last_row=-1,
            fold=lambda value: F.last(value, ignorenulls=True),
            sum_up=lambda value: max_by(
                value, when(value.isNotNull(), col(self.position))
            ),
            resume=lambda carry, local: coalesce(local, carry),
        )

    def running_sum(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a column per named expression with its running sum, including the current row."""
        return self._accumulate(
            df,
            values,
            last_row=Window.currentRow,
            fold=F.sum,
            sum_up=F.sum,
            resume=lambda carry, local: coalesce(carry + local, local, carry),
        )

    def _accumulate(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        last_row: int,
        fold: Callable[[Column], Column],
        sum_up: Callable[[Column], Column],
        resume: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def apply_window(
            columns: Mapping[str, Column],
            partition_by: list[str],
            order_by: str,
            frame_end: int,
        ) -> dict:
            window = Window.partitionBy(*partition_by).orderBy(order_by)
            window = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {name: fold(value).over(window) for name, value in columns.items()}

        if not self.hot_keys:
            return df.withColumns(
                apply_window(values, [self.key], self.position, last_row)
            )

        segmented_df = df.withColumn("_stretch", self._stretch_number())
        segment_keys = [self.key, "_stretch"]

        carry_names = {name: f"_carried_{name}" for name in values}
        summaries = segmented_df.filter(self._is_hot()).groupBy(*segment_keys)
        summaries = summaries.agg(
            *(sum_up(v).alias(carry_names[n]) for n, v in values.items())
        )
        carry_cols = {name: col(name) for name in carry_names.values()}
        summaries = summaries.withColumns(
            apply_window(carry_cols, [self.key], "_stretch", -1)
        )

        local_cols = apply_window(values, segment_keys, self.position, last_row)
        joined_df = segmented_df.withColumns(local_cols).join(
            summaries, segment_keys, "left"
        )
        results = (
            resume(col(carry_names[name]), col(name)).alias(name) for name in values
        )
        return joined_df.select(
            *(name for name in df.columns if name not in values), *results
        )

    def _is_hot(self) -> Column:
        return col(self.key).isin(*self.hot_keys)

    def _stretch_number(self) -> Column:
        return when(
            self._is_hot(), expr(f"`{self.position}` div {self.stretch}")
        ).otherwise(0)

    def _stretches_in_use(self, df: DataFrame) -> int:
        return df.agg(approx_count_distinct(self._stretch_number())).first()[0]
