"""Test column expressions against deliberately malformed values."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions import bands, dates, money, numbers, text
from tallyhouse.plans.retail import lines
from tallyhouse.plans.viewing import schema, strict
from tests.support import make_df, settings, collect_tuples


@pytest.fixture
def check(spark):
    def assert_expression(expression, expected, input_type="string"):
        df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
        assert (
            dict(collect_tuples(df.select("value", expression(col("value")))))
            == expected
        )

    return assert_expression


def test_blank_to_null_trims_only_spaces(check):
    check(
        text.blank_to_null, {" a ": "a", "  ": None, "": None, "\ta": "\ta", None: None}
    )


def test_strip_white_space_trims_tabs_and_non_breaking_spaces(check):
    check(text.strip_white_space, {"\t a b\xa0\n": "a b", "\xa0": "", None: None})


def test_canonicalize_maps_aliases_and_preserves_unmapped_values(check):
    expected = {
        "us": "USA",
        "United States": "USA",
        "CANADA": "Canada",
        "mexico": "mexico",
    }
    check(
        partial(text.canonicalize, aliases=schema.COUNTRY_ALIASES),
        {**expected, None: None},
    )


def test_whitelist_ignores_case_and_accents_but_not_padding(check):
    expected = {
        "premium+": "premium+",
        "Prémium": "Prémium",
        "Basic\t": "Unknown",
        None: "Unknown",
    }
    check(partial(text.whitelist, allowed=schema.PLANS), expected)


def test_fold_is_consistent_across_column_sql_and_literal_variants(check):
    combining = "e\N{COMBINING ACUTE ACCENT}"
    expected = {
        "ABC ": "abc ",
        "DÉCOR": "decor",
        combining: "e",
        "İzmir": "izmir",
        "ß東": "ss東",
    }
    expected |= {
        "Smørrebrød": "smorrebrod",
        "Łódź\xa0": "lodz\xa0",
        "ĐǾ": "do",
        "MAẞ": "mass",
    }
    check(text.fold, expected)
    check(lambda _: expr(text.fold_sql("value")), expected)
    assert {value: text.fold_literal(value) for value in expected} == expected


def test_sql_string_list_escapes_quotes_and_backslashes(spark):
    values = ("it's", "back\\slash\\", "")
    assert tuple(spark.sql(f"SELECT {text.sql_string_list(values)}").first()) == values


def test_parse_boolean(check):
    check(
        numbers.parse_boolean,
        {"TRUE": True, "1": True, "false": False, "yes": None, "t": None},
    )


def test_parse_integer_and_count(check):
    check(
        numbers.parse_integer,
        {"2020": 2020, "2020.0": None, "+1": None, "9" * 17: None},
    )
    check(
        numbers.parse_count, {"3.00": 3, "007": 7, "3.": None, "3.5": None, "-1": None}
    )


def test_parse_decimal_is_strict(check):
    rejected = dict.fromkeys(
        ["-2", "+4", "1e1", ".5", "3.", "12,5", "5\n", "４", "99.95"]
    )
    accepted = {
        "7.25": Decimal("7.3"),
        "99.94": Decimal("99.9"),
        "0." + "4" * 60: Decimal("0.4"),
    }
    check(
        partial(numbers.parse_decimal, precision=3, scale=1), {**rejected, **accepted}
    )
    parse_signed = partial(numbers.parse_decimal, precision=3, scale=1, signed=True)
    check(parse_signed, {"-7.25": Decimal("-7.3"), "+1": None})


def test_parse_double_is_lenient(check):
    rejected = dict.fromkeys(
        ["1d", "NaN", "Infinity", "1e999", "0x1F", "1 2", "3\xa0", "."]
    )
    check(
        numbers.parse_double,
        {**rejected, " -2\t": -2.0, "1E3": 1000.0, ".5": 0.5, "+3.": 3.0},
    )


def test_date_parsing_uses_first_format_yielding_valid_date(check):
    expected = {
        "03/04/2024": date(2024, 3, 4),
        "13/4/2024": date(2024, 4, 13),
        "2024-2-29T10:00": date(2024, 2, 29),
        "2024-01-05 anything": date(2024, 1, 5),
        **dict.fromkeys(
            ["2023-02-29", "31/04/2024", "3/4/24", "0000-01-01", "2024-01", "soon"]
        ),
    }
    check(strict.RULES["watch_history"]["watch_date"], expected)


def test_year_first_retail_dates_parse_day_before_month(check):
    expected = {
        "11/8/2016": date(2016, 11, 8),
        "2016/03/04": date(2016, 4, 3),
        "2016-03-04": None,
    }
    check(partial(dates.parse_date, layouts=lines.DATE_FORMATS), expected)


def test_parse_timestamp_ignores_session_time_zone(spark, check):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-1-2T3:4:5.25": datetime(2024, 1, 2, 3, 4, 5, 250_000),
        "25/12/2024 23:59:59": datetime(2024, 12, 25, 23, 59, 59),
        **dict.fromkeys(["2024-01-02", "2024-01-02 24:00:00", "1/2/2024T03:04:05"]),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(
            partial(dates.parse_timestamp, layouts=strict.TIMESTAMP_LAYOUTS), expected
        )


def test_whole_minutes_truncate_toward_zero(check):
    start = dates.timestamp_ntz_literal(datetime(2024, 1, 1, 10, 0, 50))
    expected = {datetime(2024, 1, 1, 10, 2, 10): 1, datetime(2024, 1, 1, 9, 59): -1}
    check(partial(dates.whole_minutes, start), expected, "timestamp_ntz")


def test_ratios_round_half_up_without_double_rounding(check):
    billion = lit(10**9).cast("decimal(38,2)")
    expected = {
        4_999_999: Decimal(0),
        5_000_000: Decimal("0.01"),
        -5_000_000: Decimal("-0.01"),
    }
    check(
        lambda value: money.ratio(value.cast("decimal(38,2)"), billion),
        expected,
        "bigint",
    )
    check(
        lambda value: money.percent(lit(1), value),
        {3: Decimal("33.33"), 0: None},
        "bigint",
    )


def test_closed_and_contiguous_age_bands_differ_on_fractional_ages(check):
    closed = {
        9.0: "Unknown",
        17.0: "10-17",
        17.5: "Unknown",
        54.5: "Unknown",
        55.0: "55+",
    }
    check(bands.age_band_closed, closed, "double")
    contiguous = {
        17.5: "Under 18",
        24.0: "18-24",
        24.5: "25-34",
        54.5: "55+",
        None: "Unknown",
    }
    check(bands.age_band_contiguous, contiguous, "double")


def test_discount_bands(check):
    levels = {
        "0": "No",
        "0.2": "Low",
        "0.5": "Medium",
        "0.5001": "High",
        "-0.1": "High",
    }
    expected = {
        Decimal(discount): f"{level} Discount" for discount, level in levels.items()
    }
    check(bands.discount_band, {**expected, None: "High Discount"}, "decimal(5,4)")
