"""Validate the structure of CSV files before parsing them.

Spark's parser silently pads, truncates or drops malformed records, and skips validation entirely
when few columns are selected. The files are therefore first scanned in parallel as lines of text.
Each line is reduced to its quotes and commas, which determine the record and field boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.text import matches
from tallyhouse.operators.combining import lookup_join
from tallyhouse.sources.scratch import materialize

_BLOCK = ["file_path", "block_start"]
_QUOTED = '(?:"[^"]*+")++'
_FIELD = f'(?:{_QUOTED}|[^",]*+)'
_BYTE_ORDER_MARK_BYTES = 3


def describe_files(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool
) -> DataFrame:
    """Return each file's ``file_path``, ``has_header``, ``is_crlf`` and first ``fault``, if any."""
    line = col("value")
    is_first_line = col("block_start") + col("number") == 1
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("place"),
        line.rlike(_header_pattern(columns)).alias("is_header"),
        line.endswith("\r").alias("is_crlf"),
        (octet_length(line) + 1).alias("bytes"),
        regexp_replace(regexp_replace(line, r"\r\z", ""), r'[^",\r]+', "x").alias(
            "shape"
        ),
    )
    block_window = Window.partitionBy(*_BLOCK).orderBy("place")
    lines = lines.withColumn("number", row_number().over(block_window))
    if multi_line:
        lines = _with_record_errors(lines, len(columns), block_window)
    else:
        lines = lines.withColumn("fault", _line_error(len(columns)))

    block_offset = when(~lit(multi_line) & (col("block_start") > 0), col("block_start"))
    location = concat_ws(" after byte ", col("number"), block_offset)
    error = concat(lit("line "), location, lit(" "), when(~is_first_line, col("fault")))
    error_position = when(error.isNotNull(), struct("block_start", "place"))
    return lines.groupBy("file_path").agg(
        bool_or(is_first_line & col("is_header")).alias("has_header"),
        bool_or(is_first_line & col("is_crlf")).alias("is_crlf"),
        min_by(error, error_position).alias("fault"),
    )


def _line_error(fields: int) -> Column:
    shape = col("shape")
    return (
        when(~_is_well_quoted(shape), "has a stray quote, or a value that spans lines")
        .when(shape.contains("\r"), "has a value that spans lines")
        .when(
            (shape != "") & (_count_separators(shape) != fields - 1),
            f"hasn't {fields} fields",
        )
    )


def _with_record_errors(
    lines: DataFrame, fields: int, block_window: WindowSpec
) -> DataFrame:
    """Add a ``fault`` column with structural errors in records that may span lines.

    A record ends at a line break preceded by an even number of quotes. A block may start inside or
    outside a quoted value, so separators are counted for both cases. Totals from the preceding
    blocks then determine which case applies and the starting offsets for the block's counts.
    """
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quote_count = _count_occurrences(col("shape"), '"')
    is_odd = col("is_odd")

    def balance_quotes(ends_in_quotes: Column) -> Column:
        starts_in_quotes = ends_in_quotes != (quote_count % 2 == 1)
        return concat_ws(
            "", when(starts_in_quotes, '"'), "shape", when(ends_in_quotes, '"')
        )

    def sum_excess_separators(ends_in_quotes: Column) -> Column:
        ends_record = ~ends_in_quotes & (col("shape") != "")
        expected = ends_record.cast("int") * (fields - 1)
        return F.sum(_count_separators(balance_quotes(ends_in_quotes)) - expected).over(
            running_window
        )

    lines = lines.withColumn(
        "is_odd", F.sum(quote_count).over(running_window) % 2 == 1
    ).withColumns(
        {
            "excess_if_outside": sum_excess_separators(is_odd),
            "excess_if_inside": sum_excess_separators(~is_odd),
        }
    )
    lines = materialize(lines, "csv-lines")
    lines = lookup_join(
        lines, materialize(_compute_block_start_states(lines), "csv-blocks"), _BLOCK
    )

    ends_in_quotes = is_odd != col("opens_inside")
    shape = col("shape")
    line_number = col("lines_before") + col("number")
    lines = lines.withColumns(
        {
            "shape": balance_quotes(ends_in_quotes),
            "number": line_number,
            "is_last": line_number == col("file_lines"),
            "ends_like_header": col("is_crlf") == col("header_is_crlf"),
        }
    )
    ends_record = ~ends_in_quotes & (shape != "")
    excess_separators = col("excess_before") + _excess_separators_in_block()
    is_unterminated = col("is_last") & col("surplus").isin(
        1, 1 - _BYTE_ORDER_MARK_BYTES
    )
    has_valid_ending = when(is_unterminated, ~col("is_crlf")).otherwise(
        col("ends_like_header")
    )
    return lines.withColumn(
        "fault",
        when(~_is_well_quoted(shape), "has a stray quote")
        .when(ends_in_quotes & col("is_last"), "ends the file inside a quoted value")
        .when(~ends_in_quotes & ~has_valid_ending, "mixes LF and CRLF record ends")
        .when(
            ends_record & (excess_separators != 0),
            f"ends a record that hasn't {fields} fields",
        ),
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return one row per block with its initial parser state and file-level totals."""
    cumulative_columns = ("is_odd", "excess_if_outside", "excess_if_inside")
    blocks = lines.groupBy(*_BLOCK, "file_size").agg(
        count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        min_by("is_crlf", "number").alias("is_crlf"),
        *(max_by(name, "number").alias(name) for name in cumulative_columns),
    )
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: Column) -> Column:
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    return blocks.withColumn(
        "opens_inside", sum_preceding(col("is_odd").cast("int")) % 2 == 1
    ).select(
        *_BLOCK,
        "opens_inside",
        sum_preceding(col("lines")).alias("lines_before"),
        sum_preceding(_excess_separators_in_block()).alias("excess_before"),
        F.sum("lines").over(full_window).alias("file_lines"),
        first("is_crlf").over(full_window).alias("header_is_crlf"),
        (F.sum("bytes").over(full_window) - col("file_size")).alias("surplus"),
    )


def _excess_separators_in_block() -> Column:
    """Return the block's running separator count minus the count expected for completed records."""
    if_in_quotes = when(col("opens_inside"), col("excess_if_inside"))
    return if_in_quotes.otherwise(col("excess_if_outside"))


def _is_well_quoted(shape: Column) -> Column:
    return matches(shape, f"{_FIELD}(?:,{_FIELD})*+")


def _count_separators(shape: Column) -> Column:
    return _count_occurrences(regexp_replace(shape, _QUOTED, ""), ",")


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _header_pattern(columns: Sequence[str]) -> str:
    """Build a regex matching any header line that standardizes to the given column names."""
    name_patterns = (re.escape(column).replace("_", "[ _]") for column in columns)
    field_patterns = (rf'\s*"?\s*{pattern}\s*"?\s*' for pattern in name_patterns)
    return rf"(?iU)\A\uFEFF?{','.join(field_patterns)}\z"
