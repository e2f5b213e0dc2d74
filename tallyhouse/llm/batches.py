"""Run vectorised Python over a text column, in slices of bounded size and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
_ROW_BYTES = 256

# Takes one task's text slices and yields the result columns for each slice.
Kernel = Callable[[Iterator[pa.Array]], Iterator[Sequence]]


def sanitize_text(column: str) -> Column:
    """Prepare kernel input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of roughly ``size`` bytes, without splitting any individual text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
    )
    for start, stop in pairwise([*slice_starts, len(texts)]):
        yield texts[start:stop]


def apply_text_kernel(
    df: DataFrame,
    text_col: str,
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run a kernel on a text column and add its output columns, replacing any of the same name."""
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(
            texts for batch in batches for texts in iter_text_slices(batch, slice_bytes)
        ):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it in every filter on its result.
    kernel_udf = arrow_udf(run_kernel, output_schema).asNondeterministic()
    return with_struct_fields(
        df, kernel_udf(sanitize_text(text_col)), output_schema.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing any of the same name."""
    temp_col = temp_column_name()
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def tie_breaker(df: DataFrame, *excluded_cols: str) -> Column:
    """Combine all columns except ``excluded_cols`` into a string for deterministic tie-breaking."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name not in excluded_cols
    )
    return F.struct(*(col(f"`{name}`") for name in escaped_names)).cast("string")


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Lengths must be equal."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
