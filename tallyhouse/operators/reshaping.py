"""Unpivot reports with different schemas into a common long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def unpivot_report(
    name: str,
    report_df: DataFrame,
    key_names: Sequence[str],
    value_type: str = "decimal(18,2)",
) -> DataFrame:
    """Unpivot a report into rows of ``report`` name, keys, ``measure`` and ``value``.

    The leading columns are the keys, which are cast to string and renamed to ``key_names``. Every
    other column is a measure. Null keys and values are preserved.
    """
    keys = [
        col(old).cast("string").alias(new)
        for old, new in zip(report_df.columns, key_names)
    ]
    measures = report_df.columns[len(keys) :]
    values = (col(measure).cast(value_type) for measure in measures)
    wide_df = report_df.select(lit(name).alias("report"), *keys, *values)
    return wide_df.unpivot(["report", *key_names], measures, "measure", "value")
