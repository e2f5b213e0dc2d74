"""Expressions that normalize and compare strings."""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN = "Unknown"

# Strings that spreadsheet and dataframe exports use for a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Code point ranges for combining diacritical marks and for scripts with precomposed letters.
_ACCENTS = range(0x0300, 0x0370)
_ACCENTED_SCRIPTS = range(0x00C0, 0x2000)

# Letters that fold to a base letter despite having no Unicode decomposition.
_VARIANT_LETTERS = {"ø": "o", "đ": "d", "ł": "l", "ς": "σ"}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def blank_to_null(text: Column) -> Column:
    """Trim spaces (U+0020 only) and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fill_unknown(text: Column) -> Column:
    """Replace nulls with ``UNKNOWN``, so that they form a visible group in reports."""
    return coalesce(text, lit(UNKNOWN))


def canonicalize(text: Column, aliases: Mapping[str, Collection[str]]) -> Column:
    """Map aliases to their canonical names, ignoring case. Other values are unchanged."""
    uppercased = upper(text)
    cases = [
        when(uppercased.isin(*(alias.upper() for alias in variants)), canonical_name)
        for canonical_name, variants in aliases.items()
    ]
    return coalesce(*cases, text)


def whitelist(text: Column, allowed: Collection[str]) -> Column:
    """Keep allowed values as written, ignoring case and accents; map the rest to ``UNKNOWN``."""
    return fill_unknown(when(is_one_of(text, allowed), text))


def is_one_of(text: Column, values: Collection[str]) -> Column:
    """Check whether the text is in ``values``, ignoring case and accents but not padding."""
    return fold(text).isin(*(fold_literal(value) for value in values))


def fold_literal(value: str) -> str:
    """Apply the same normalization as ``fold`` to a Python string."""
    return value.lower().replace("ß", "ss").translate(_FOLD_TABLE)


def fold(text: Column) -> Column:
    """Return a case- and accent-insensitive comparison key; ß becomes ss.

    Spark can hash-aggregate on this key, whereas grouping by a collated string requires a sort.
    ASCII text, the common case, skips accent removal.
    """
    lowered = lower(text)
    is_ascii = octet_length(text) == length(text)
    unaccented = translate(replace(lowered, lit("ß"), lit("ss")), _FOLD_FROM, _FOLD_TO)
    return when(is_ascii, lowered).otherwise(unaccented)


def fold_sql(text: str) -> str:
    """Return the SQL equivalent of ``fold``, for rules and functions written in SQL."""
    unaccented = (
        f"translate(replace(lower({text}), 'ß', 'ss'), '{_FOLD_FROM}', '{_FOLD_TO}')"
    )
    return f"if(octet_length({text}) = length({text}), lower({text}), {unaccented})"


def sql_string_list(values: Iterable[str]) -> str:
    """Format the values as a comma-separated list of SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def _build_base_letter_map() -> dict[str, str]:
    """Map each precomposed lowercase letter to its unaccented base letter."""
    base_letters = dict(_VARIANT_LETTERS)
    for letter in map(chr, _ACCENTED_SCRIPTS):
        base, *marks = unicodedata.normalize("NFD", letter)
        if letter.islower() and marks and all(ord(mark) in _ACCENTS for mark in marks):
            base_letters[letter] = _VARIANT_LETTERS.get(base, base)
    return base_letters


# ``translate`` deletes characters that have no replacement, which strips the combining accents.
_BASE_LETTER_MAP = _build_base_letter_map()
_FOLD_FROM = "".join([*_BASE_LETTER_MAP, *map(chr, _ACCENTS)])
_FOLD_TO = "".join(_BASE_LETTER_MAP.values())
_FOLD_TABLE = {**str.maketrans(_BASE_LETTER_MAP), **dict.fromkeys(_ACCENTS)}
