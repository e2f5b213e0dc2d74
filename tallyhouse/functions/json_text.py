"""Strict JSON parsing (RFC 8259). Spark's own parsers accept single quotes and trailing text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    substring_index,
)

_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def is_json_sql(text: str) -> str:
    """Build a SQL predicate that checks that text is exactly one JSON value; null for null input.

    The text is parsed as the first of two array elements. The second is its MD5 digest, a sentinel
    that the text can't contain, which is only parsed at that position if there is no trailing text.
    """
    array_sql = f"""'[' || {text} || ',"' || md5({text}) || '"]'"""
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    return f"nvl(get(from_json({array_sql}, 'array<string>', {options}), 1), '') = md5({text})"


def extract_tagged_fields(text: Column, names: Iterable[str]) -> Column:
    """Extract the named top-level fields of a valid JSON object as a struct of type-tagged strings.

    A string becomes ``|text``, unescaped, and a number ``digits|``, exactly as written. Null and
    missing values are null. Duplicate keys use the last value. See ``is_text`` and ``is_number``.
    """
    names = list(names)
    tagged = regexp_replace(text, _STRING_OR_NUMBER, '"$2|$1"')
    parsed = from_json(tagged, ", ".join(f"`|{name}` string" for name in names))
    return parsed.cast(f"struct<{', '.join(f'`{name}`: string' for name in names)}>")


def is_text(tagged: Column, text: Column) -> Column:
    """Check whether a tagged value is a string equal to ``text``, or both are null."""
    return tagged.eqNullSafe(concat(lit("|"), text))


def is_number(tagged: Column, number: Column) -> Column:
    """Check whether a tagged value is a number equal to an integer or decimal, or both are null."""

    def extract_significant_digits(text: Column) -> Column:
        return btrim(regexp_replace(text, "[eE].*|[.-]", ""), lit("0"))

    number_text = substring_index(tagged, "|", 1)
    is_close = number_text.try_cast("double") == number.cast("double")
    is_equal = is_close & (
        extract_significant_digits(number_text)
        == extract_significant_digits(number.cast("string"))
    )
    return coalesce(is_equal, tagged.isNull() & number.isNull())
