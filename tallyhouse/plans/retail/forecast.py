"""Forecast next year's quarterly sales per category from an annual trend and seasonal factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    months_between,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.plans.retail.reports import quarter_label
from tallyhouse.sources.scratch import materialize

# Line count at which a category's own trend and seasonality weigh as much as the pooled estimates.
_MIN_RELIABLE_LINES = 10_000

_SEASONS = range(4)


def forecast_sales(lines: DataFrame, first_quarter: date, years: int = 3) -> DataFrame:
    """Forecast four quarters of sales, starting with the quarter containing ``first_quarter``.

    Only categories with earlier sales are forecast. A category's level is the mean of its most
    recent complete years. A linear fit over those years gives its trend, and their quarters give
    its seasonality. Both are noisy for small categories, so they are shrunk toward the pooled
    estimates for all categories. ``baseline_sales`` is the mean of the previous four quarters.
    Lines in the forecast period contribute only to ``actual_sales``.
    """
    start = trunc(lit(first_quarter), "quarter")
    quarter_offset = (months_between(trunc("order_date", "quarter"), start) / 3).cast(
        "int"
    )
    by_quarter = lines.dropna(subset="order_date").groupBy(
        "category", quarter_offset.alias("step")
    )
    by_quarter = by_quarter.agg(
        F.sum("sales").alias("sales"), count("*").alias("lines")
    )
    # The history map stays small: one entry per quarter, regardless of the category's line count.
    histories = by_quarter.groupBy("category").agg(
        map_from_entries(collect_list(struct("step", "sales"))).alias("history"),
        F.sum(when(col("step") < 0, col("lines"))).alias("lines"),
        greatest(least(floor(-F.min("step") / 4), lit(years)), lit(1)).alias("years"),
    )
    fitted = materialize(
        histories.dropna(subset="lines").withColumns(_fit_seasonal_trend(years)),
        "trends",
    )

    def estimate_factor(name: str, default: float) -> Column:
        prior = lit(default if pooled_factors[name] is None else pooled_factors[name])
        weight = col("lines") / (col("lines") + _MIN_RELIABLE_LINES)
        return coalesce(prior + weight * (try_divide(name, "level") - prior), prior)

    components = ["trend", *(f"season_{season}" for season in _SEASONS)]
    pooled_factors = fitted.agg(
        *(try_divide(F.sum(c), F.sum("level")).alias(c) for c in components)
    ).first()
    annual_forecast = col("level") * estimate_factor("trend", 1.0)
    forecasts = (
        struct(
            quarter_label(add_months(start, 3 * season)).alias("quarter"),
            _sales(season).cast("decimal(28,4)").alias("actual_sales"),
            (_annual_sales(1) / 4).alias("baseline_sales"),
            (annual_forecast * estimate_factor(f"season_{season}", 0.25)).alias(
                "forecast_sales"
            ),
        )
        for season in _SEASONS
    )
    return fitted.select("category", inline(array(*forecasts)))


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of the baseline."""
    errors = (
        F.sum(F.abs(col(f"{kind}_sales") - col("actual_sales"))).alias(f"{kind}_error")
        for kind in ("forecast", "baseline")
    )
    return forecast.agg(*errors)


def _fit_seasonal_trend(max_years: int) -> dict[str, Column]:
    """Return mean annual sales (``level``), seasonal means and next year's least-squares trend."""
    years = col("years")
    lags = range(1, max_years + 1)

    def mean(values: list[Column]) -> Column:
        return (
            sum(
                when(years >= lag, value).otherwise(0)
                for lag, value in zip(lags, values)
            )
            / years
        )

    level = mean([_annual_sales(lag) for lag in lags])
    trend_numerator = mean(
        [_annual_sales(lag) * (4 * years + 2 - 6 * lag) for lag in lags]
    )
    return {
        "level": level,
        "trend": coalesce(try_divide(trend_numerator, years - 1), level),
        **{
            f"season_{s}": mean([_sales(s - 4 * lag).cast("double") for lag in lags])
            for s in _SEASONS
        },
    }


def _annual_sales(years_back: int) -> Column:
    return sum(_sales(season - 4 * years_back) for season in _SEASONS).cast("double")


def _sales(quarter_offset: int) -> Column:
    return zeroifnull(col("history")[quarter_offset])
