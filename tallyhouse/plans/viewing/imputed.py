"""Imputation-based cleaning: deduplicate, impute nulls with medians, and drop out-of-range rows.

The order matters. Deduplication runs before trimming, so rows that differ only in whitespace are
both retained. Medians are computed before the range filter, so they include outliers.

Each cleaning function takes the full raw table. ``keep`` lists the string columns the caller needs;
the other string columns are hashed so that deduplication shuffles only their digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from tallyhouse.functions.bands import age_band_contiguous
from tallyhouse.functions.numbers import parse_double
from tallyhouse.functions.text import canonicalize, fill_unknown, strip_white_space
from tallyhouse.operators.cleaning import (
    apply_rules,
    impute_median,
    markers_to_null,
    range_filter,
)
from tallyhouse.operators.combining import lookup_join
from tallyhouse.operators.quantiles import approximate_quantiles
from tallyhouse.plans.viewing.schema import COUNTRY_ALIASES
from tallyhouse.sources.scratch import materialize

# Numeric columns whose nulls are imputed with the median.
USER_MEASURES = ("age", "monthly_spend", "household_size")
SESSION_MEASURES = ("watch_duration_minutes", "progress_percentage")

# Valid ranges (inclusive). Rows outside them are dropped.
VALID_USER_RANGES = {"age": (10, 100)}
VALID_SESSION_RANGES = {
    "watch_duration_minutes": (0, 720),
    "progress_percentage": (0, 100),
}
VALID_REVIEW_RANGES = {"rating": (1, 5)}


def users(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate users, impute numeric nulls, drop out-of-range ages and add ``age_group``."""
    rules = {
        "gender": _normalize_label,
        "primary_device": _normalize_label,
        "country": _normalize_country,
        "subscription_plan": strip_white_space,
    }
    imputed_df = _deduplicate_and_impute(raw, USER_MEASURES, keep)
    valid_df = apply_rules(range_filter(imputed_df, VALID_USER_RANGES), rules)
    return valid_df.withColumn("age_group", age_band_contiguous(col("age")))


def movies(raw: DataFrame) -> DataFrame:
    """Deduplicate movies, trim titles and labels, and fill missing genres and content types."""
    rules = {
        "title": strip_white_space,
        "content_type": _normalize_label,
        "genre_primary": _normalize_label,
    }
    return apply_rules(distinct_rows(raw), rules)


def watch_history(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate sessions, impute duration and progress, and drop out-of-range rows."""
    rules = {
        "device_type": _normalize_label,
        "location_country": lambda text: _normalize_country(fill_unknown(text)),
        "user_rating": parse_double,
    }
    imputed_df = _deduplicate_and_impute(raw, SESSION_MEASURES, keep)
    return apply_rules(range_filter(imputed_df, VALID_SESSION_RANGES), rules)


def reviews(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate reviews and keep those with a valid rating. Ratings are never imputed."""
    valid_df = range_filter(distinct_rows(raw, ["rating"], keep), VALID_REVIEW_RANGES)
    return apply_rules(valid_df, {"device_type": _normalize_label})


def distinct_rows(
    raw: DataFrame,
    numeric_columns: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Convert missing-value markers to null, deduplicate as strings, then parse numeric columns."""
    df = markers_to_null(raw)
    if keep is not None:
        # xxhash64 skips nulls, so hash them as empty strings. This is safe because the empty
        # string is itself a missing-value marker.
        hash_inputs = ", ".join(
            f"nvl(`{c}`, '')" for c in raw.columns if c not in (*keep, *numeric_columns)
        )
        digest_exprs = (
            f"xxhash64({salt}, array({hash_inputs})) AS _digest_{salt}"
            for salt in (1, 2)
        )
        df = df.selectExpr(*keep, *numeric_columns, *digest_exprs)
    deduplicated_df = df.distinct().drop("_digest_1", "_digest_2")
    return apply_rules(deduplicated_df, dict.fromkeys(numeric_columns, parse_double))


def enrich_sessions(
    sessions_df: DataFrame, users_df: DataFrame, movies_df: DataFrame
) -> DataFrame:
    """Add the user's plan, country and age group and the movie's title and genre to each session.

    The inner joins drop unmatched sessions, and any remaining duplicate join keys cause fan-out.
    """
    user_lookup = users_df.select(
        "user_id", "subscription_plan", "country", "age_group"
    )
    movie_lookup = movies_df.select("movie_id", "title", "genre_primary")
    return lookup_join(
        lookup_join(sessions_df, user_lookup, "user_id", "inner"),
        movie_lookup,
        "movie_id",
        "inner",
    )


def approximate_quartiles(
    raw_watch_history: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Estimate quartiles of the columns to be imputed, for when exact ones are too expensive."""
    session_quartiles, user_quartiles = (
        approximate_quantiles(distinct_rows(raw, measures, keep=()), measures)
        for raw, measures in [
            (raw_watch_history, SESSION_MEASURES),
            (raw_users, USER_MEASURES),
        ]
    )
    return session_quartiles.unionByName(user_quartiles)


def _deduplicate_and_impute(
    raw: DataFrame, measures: Sequence[str], keep: Sequence[str] | None
) -> DataFrame:
    """Deduplicate and impute medians, materializing in between because the rows are read twice."""
    return impute_median(
        materialize(distinct_rows(raw, measures, keep), "distinct-rows"), measures
    )


def _normalize_label(text: Column) -> Column:
    return strip_white_space(fill_unknown(text))


def _normalize_country(text: Column) -> Column:
    return canonicalize(upper(strip_white_space(text)), COUNTRY_ALIASES)
