"""Strict cleaning: cast every column to its target type without dropping rows.

Values are trimmed of spaces, and empty strings become null. Values that then fail their column's
rule or overflow its type also become null. Ranges aren't validated. This is a single projection
with no shuffle, and it works on any subset of a table's columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions import dates
from tallyhouse.functions.numbers import (
    parse_boolean,
    parse_count,
    parse_decimal,
    parse_integer,
)
from tallyhouse.functions.text import (
    blank_to_null,
    canonicalize,
    fill_unknown,
    whitelist,
)
from tallyhouse.operators.cleaning import Rule, apply_rules, text_columns
from tallyhouse.operators.combining import union_all
from tallyhouse.operators.profiling import aggregate_per_column
from tallyhouse.plans.viewing import schema

# Accepted formats, in order of precedence: 03/04/2024 is parsed as March 4.
DATE_LAYOUTS = (dates.ISO_DATE, dates.MONTH_DAY_YEAR, dates.DAY_MONTH_YEAR)
TIMESTAMP_LAYOUTS = (
    dates.ISO_TIMESTAMP,
    dates.MONTH_DAY_YEAR_TIME,
    dates.DAY_MONTH_YEAR_TIME,
)

_parse_date = partial(dates.parse_date, layouts=DATE_LAYOUTS, time_separators=" T")
_parse_timestamp = partial(dates.parse_timestamp, layouts=TIMESTAMP_LAYOUTS)
_normalize_country = partial(canonicalize, aliases=schema.COUNTRY_ALIASES)
_validate_plan = partial(whitelist, allowed=schema.PLANS)


def _decimal_rule(precision: int, scale: int, signed: bool = False) -> Rule:
    return partial(parse_decimal, precision=precision, scale=scale, signed=signed)


RULES: dict[str, dict[str, Rule]] = {
    schema.USERS.name: {
        "age": _decimal_rule(5, 1, signed=True),
        "gender": fill_unknown,
        "country": _normalize_country,
        "subscription_plan": _validate_plan,
        "subscription_start_date": _parse_date,
        "is_active": parse_boolean,
        "monthly_spend": _decimal_rule(10, 2),
        "primary_device": fill_unknown,
        "household_size": parse_count,
        "created_at": _parse_timestamp,
    },
    schema.MOVIES.name: {
        "content_type": fill_unknown,
        "genre_primary": fill_unknown,
        "genre_secondary": fill_unknown,
        "release_year": parse_integer,
        "duration_minutes": _decimal_rule(8, 1),
        "rating": fill_unknown,
        "language": fill_unknown,
        "country_of_origin": fill_unknown,
        "imdb_rating": _decimal_rule(3, 1),
        "production_budget": _decimal_rule(15, 2),
        "box_office_revenue": _decimal_rule(15, 2),
        "number_of_seasons": parse_count,
        "number_of_episodes": parse_count,
        "is_platform_original": parse_boolean,
        "added_to_platform": _parse_date,
        "content_warning": parse_boolean,
    },
    schema.WATCH_HISTORY.name: {
        "watch_date": _parse_date,
        "device_type": fill_unknown,
        "watch_duration_minutes": _decimal_rule(8, 1),
        "progress_percentage": _decimal_rule(5, 1),
        "action": fill_unknown,
        "quality": fill_unknown,
        "location_country": _normalize_country,
        "is_download": parse_boolean,
        "user_rating": _decimal_rule(3, 1),
    },
    schema.REVIEWS.name: {
        "rating": _decimal_rule(3, 1),
        "review_date": _parse_date,
        "device_type": fill_unknown,
        "is_verified_watch": parse_boolean,
        "helpful_votes": _decimal_rule(10, 1),
        "total_votes": _decimal_rule(10, 1),
        "sentiment": fill_unknown,
        "sentiment_score": _decimal_rule(5, 3, signed=True),
    },
}


def clean(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Clean and cast raw rows using the rules for the given table."""
    trimmed_df = apply_rules(raw_df, dict.fromkeys(text_columns(raw_df), blank_to_null))
    return apply_rules(trimmed_df, RULES[table_name])


def conversion_losses(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count blank, converted and unparseable values for each column cast to a non-string type."""

    def build_count_exprs(name: str) -> dict[str, str]:
        non_blank_count = f"count(_raw_{name})"
        converted_count = f"count({name})"
        return {
            "blank_count": f"count(*) - {non_blank_count}",
            "converted_count": converted_count,
            "lost_count": f"{non_blank_count} - {converted_count}",
        }

    def count_losses(table_name: str, raw_df: DataFrame) -> DataFrame:
        df = clean(
            table_name,
            raw_df.withColumns(
                {f"_raw_{name}": col(name) for name in RULES[table_name]}
            ),
        )
        typed_columns = [name for name, data_type in df.dtypes if data_type != "string"]
        return aggregate_per_column(
            table_name, df, {name: build_count_exprs(name) for name in typed_columns}
        )

    return union_all(
        count_losses(table_name, raw_df) for table_name, raw_df in raw_tables.items()
    )
