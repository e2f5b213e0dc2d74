"""Readers for Parquet and CSV with headers. Schemas are declared, never inferred from the data."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    raise_error,
    when,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.text import MISSING_MARKERS
from tallyhouse.operators.cleaning import markers_to_null, standardize_columns
from tallyhouse.operators.combining import semi_join, union_all
from tallyhouse.sources.csv_structure import describe_files
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.spec import Field, TableSpec

# Set this to false if no CSV value spans lines, so that Spark can split a file across tasks.
MULTI_LINE_SETTING = "spark.tallyhouse.csv.multiLine"

# RFC 4180: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class FormatError(ValueError):
    """Raised when an input can't be read without data loss or corruption."""


class HeaderError(FormatError):
    """Raised when an input's columns don't match the declared schema."""


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, assuming it matches the declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{folder}/{spec.name}.parquet")


class ParquetTables(Mapping[str, DataFrame]):
    """Lazy mapping of table names to ``read_table`` results. Files are listed on first access."""

    def __init__(self, spark: SparkSession, folder: str, specs: Sequence[TableSpec]):
        self._spark = spark
        self._folder = folder
        self._specs = {spec.name: spec for spec in specs}
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = read_table(self._spark, self._folder, self._specs[name])
        return self._scans[name]

    def __contains__(self, name: object) -> bool:
        return name in self._specs

    def __iter__(self) -> Iterator[str]:
        return iter(self._specs)

    def __len__(self) -> int:
        return len(self._specs)


def read_exports(
    spark: SparkSession, folder: str, specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Read several tables with ``read_export``, validating their headers concurrently."""
    dfs = run_concurrently(
        spark, (partial(read_export, spark, folder, spec) for spec in specs)
    )
    return {spec.name: df for spec, df in zip(specs, dfs)}


def read_export(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read ``<table>.parquet``, falling back to ``<table>.csv``. Either may be a file or a folder.

    Column names are standardized and must then match the schema. String values are unchanged.
    """
    if not Folder(spark, folder).has(f"{spec.name}.parquet"):
        return read_csv(spark, f"{folder}/{spec.name}.csv", spec, missing_markers=())
    df = standardize_columns(spark.read.parquet(f"{folder}/{spec.name}.parquet"))
    missing_columns = [column for column in spec.columns if column not in df.columns]
    if missing_columns:
        raise HeaderError(
            f"{folder}/{spec.name}.parquet lacks the columns {missing_columns}"
        )
    return _cast_to_schema(df, spec)


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    missing_markers: Collection[str],
    multi_line: bool | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files with a header row and LF or CRLF line endings.

    Empty fields and ``missing_markers`` become null. All other strings are preserved exactly,
    including line breaks. Blank lines are skipped. In non-string columns, all ``MISSING_MARKERS``
    become null, and a value that can't be cast fails the job that reads it.

    Args:
        multi_line: Whether values may span lines, which prevents splitting a file across tasks.
            Defaults to the value of ``MULTI_LINE_SETTING``, or true if that is unset.

    Raises:
        HeaderError: If any file's standardized header doesn't match the declared columns.
        FormatError: If a record has too few or too many fields, or a stray or unclosed quote; or if
            a file mixes LF and CRLF record terminators in multiline mode.
    """
    if multi_line is None:
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
    files_df = materialize(
        describe_files(spark, path, spec.columns, multi_line), "csv-files"
    )
    invalid_header_path, error, crlf_flags = files_df.agg(
        F.min(when(~col("has_header"), col("file_path"))),
        F.min(concat("file_path", lit(": "), "fault")),
        collect_set("is_crlf"),
    ).first()
    if invalid_header_path:
        raise HeaderError(f"the header of {invalid_header_path} isn't {spec.columns}")
    if error:
        raise FormatError(error)

    def scan(**options: object) -> DataFrame:
        string_schema = ", ".join(f"`{column}` string" for column in spec.columns)
        return (
            spark.read.schema(string_schema)
            .options(**_CSV_DIALECT, **options)
            .csv(path)
        )

    def scan_by_line_ending(is_crlf: bool) -> DataFrame:
        # Set lineSep explicitly: auto-detection would also rewrite line breaks inside values.
        df = scan(multiLine=True, lineSep="\r\n" if is_crlf else "\n")
        if len(crlf_flags) < 2:
            return df
        matching_files_df = files_df.filter(col("is_crlf") == is_crlf).selectExpr(
            "file_path AS _file"
        )
        return semi_join(
            df.withColumn("_file", col("_metadata.file_path")),
            matching_files_df,
            "_file",
        )

    df = (
        union_all(map(scan_by_line_ending, crlf_flags or [False]))
        if multi_line
        else scan()
    )
    return _cast_to_schema(markers_to_null(df, missing_markers), spec)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder, in the dialect that ``read_csv`` expects.

    Records end in LF. With CRLF, Spark's writer would also rewrite line breaks inside values.
    """
    df.write.options(**_CSV_DIALECT).csv(path, lineSep="\n")


def _cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared types. Invalid values raise an error regardless of ANSI mode."""
    source_types = dict(df.dtypes)

    def cast_field(field: Field) -> Column:
        raw = col(f"`{field.name}`")
        if source_types[field.name] == field.type:
            return raw
        text = raw.cast("string")
        error_message = concat(
            lit(f"{spec.name}.{field.name} isn't a {field.type}: "), text
        )
        cast_error = when(~text.isin(*MISSING_MARKERS), raise_error(error_message))
        return coalesce(raw.try_cast(field.type), cast_error).alias(field.name)

    return df.select(*map(cast_field, spec.fields))
