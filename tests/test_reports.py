"""Edge case tests for the reports, using small inputs with hand-computed expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.restaurant import billing, derive, kpis, upkeep
from tallyhouse.plans.restaurant import reports as dining
from tallyhouse.plans.restaurant.reconciliation import reconcile_orders
from tallyhouse.plans.retail import forecast, lines
from tallyhouse.plans.retail import reports as retail
from tallyhouse.plans.retail.queries import retail_sales_forecast
from tallyhouse.plans.retail.schema import ORDER_LINES
from tallyhouse.plans.viewing import imputed, strict
from tallyhouse.plans.viewing import reports as viewing
from tallyhouse.plans.viewing.schema import USERS, WATCH_HISTORY
from tests import restaurant_rows as make
from tests.restaurant_rows import NOON, RUN_TIME
from tests.support import make_df, sample_folder, collect_sorted_tuples, collect_tuples


def make_order_lines(spark, *rows):
    records = [
        {
            "id_employee": employee,
            "category": category,
            "sales": Decimal(sales),
            "profit": Decimal(profit),
            "order_date": "12/31/2016",
        }
        for employee, category, sales, profit in rows
    ]
    return lines.clean_dates(make_df(spark, ORDER_LINES.schema, records))


def compute_order_totals(tables):
    names = ("dining_orders", "order_items", "menu_items", "dining_tables")
    return billing.order_totals(*(tables[name] for name in names))


def test_imputed_median_includes_outliers_and_excludes_duplicates(spark):
    ages = ["20", "20", "20", "30", "200", "NA", None]
    users_df = imputed.users(
        make_df(spark, USERS.schema, [{"age": age} for age in ages])
    )
    assert collect_sorted_tuples(users_df, "age") == [(20,), (30,), (30,)]


def test_strict_and_imputed_cleaning_normalize_countries_differently(spark):
    countries = [" us ", "canada", "Mexico", " "]
    raw_df = make_df(
        spark, USERS.schema, [{"age": "30", "country": name} for name in countries]
    )
    strict_countries = collect_sorted_tuples(
        strict.clean(USERS.name, raw_df), "country"
    )
    assert strict_countries == [("Canada",), ("Mexico",), ("USA",), (None,)]
    imputed_countries = collect_sorted_tuples(imputed.users(raw_df), "country")
    assert imputed_countries == [("",), ("Canada",), ("MEXICO",), ("USA",)]


def test_duplicate_users_multiply_watch_time_but_not_session_counts(spark):
    user_rows = [{"user_id": "a", "age": "30"}] * 3 + [
        {"user_id": "b", "age": "31"},
        {"age": "32"},
    ]
    session_rows = [
        {"session_id": user, "user_id": user, "watch_duration_minutes": minutes}
        for user, minutes in [("a", "10"), ("b", "50"), (None, "99")]
    ]
    users_df = strict.clean(USERS.name, make_df(spark, USERS.schema, user_rows))
    sessions_df = strict.clean(
        WATCH_HISTORY.name, make_df(spark, WATCH_HISTORY.schema, session_rows)
    )
    assert collect_tuples(viewing.watch_time_by_plan(sessions_df, users_df)) == [
        ("Unknown", 80)
    ]
    assert collect_tuples(viewing.engagement_by_age(sessions_df, users_df)) == [
        ("25-34", 2, 20, None)
    ]


def test_profit_shares_can_be_negative_or_null(spark):
    lines_df = make_order_lines(
        spark, (1, "a", 1, 150), (1, "b", 1, -50), (2, "a", 1, 5), (2, "b", 1, -5)
    )
    shares = collect_tuples(retail.employee_profit_share(lines_df), "profit_percentage")
    assert shares == [(150,), (-50,), (None,), (None,)]


def test_top_categories_include_ties(spark):
    lines_df = make_order_lines(
        spark, (1, "a", 1, 9), (1, "b", 2, 5), (1, "c", 3, 5), (1, "d", 4, 1)
    )
    ranks = collect_sorted_tuples(
        retail.segment_top_categories(lines_df).drop("segment")
    )
    assert ranks == [("a", 4, 1), ("b", 3, 2), ("c", 2, 2)]


def test_employee_lookups_can_be_called_from_sql(spark):
    lines_df = make_order_lines(
        spark, (1, "Décor", 60, "40.005"), (1, "decor", 40, "7.9"), (1, "Gifts", 0, 3)
    )
    retail.register_profit_ratio(lines_df)
    retail.register_employee_revenue(lines_df)
    ratios_sql = "SELECT profit_ratio(1, 'DECOR'), profit_ratio(1, 'Gifts'), profit_ratio(2, 'Gifts')"
    assert tuple(spark.sql(ratios_sql).first()) == (Decimal("0.48"), 0, None)

    revenue_sql = (
        "SELECT * FROM employee_revenue(1, DATE'2016-12-01', DATE'2016-12-{}')"
    )
    assert collect_tuples(spark.sql(revenue_sql.format(31))) == [
        (100, Decimal("50.91"))
    ]
    assert collect_tuples(spark.sql(revenue_sql.format(30))) == [(None, None)]


def test_settlement_skips_zero_total_orders_and_only_timestamps_cancelled_orders(spark):
    tables = make.restaurant(
        spark,
        dining_orders=[
            make.order(1),
            make.order(2),
            make.order(3, status="CANCELLED"),
            make.order(4, discount_amount=Decimal(99)),
        ],
        order_items=[make.line(n, order_id=n) for n in (1, 2, 3, 4)],
        payments=[
            make.payment(n, "14.94" if n == 2 else "14.95", order_id=n)
            for n in range(1, 5)
        ],
    )
    settled_df = billing.settle_orders(
        compute_order_totals(tables), tables["payments"], RUN_TIME
    )
    columns = ("order_id", "total_amount", "status", "completed_at")
    expected = [
        (1, Decimal("14.95"), "COMPLETED", RUN_TIME),
        (2, Decimal("14.95"), "SERVED", None),
        (3, Decimal("14.95"), "CANCELLED", RUN_TIME),
        (4, 0, "SERVED", None),
    ]
    assert collect_sorted_tuples(settled_df, *columns) == expected
    rerun_df = billing.settle_orders(
        settled_df, tables["payments"], RUN_TIME + timedelta(1)
    )
    assert collect_sorted_tuples(rerun_df, *columns) == expected


def test_reconciliation_excludes_tips_and_refunded_amounts(spark):
    payments = [
        make.payment(1, "14.95", order_id=1),
        make.payment(2, "14.00", order_id=2, tip_amount=Decimal(5)),
        make.payment(3, "14.95", order_id=3, status="REFUNDED"),
        make.payment(4, "14.95", order_id=4),
    ]
    orders = [
        make.order(n, status="CANCELLED" if n == 4 else "COMPLETED")
        for n in range(1, 5)
    ]
    items = [make.line(n, order_id=n) for n in range(1, 5)]
    tables = make.restaurant(
        spark, dining_orders=orders, order_items=items, payments=payments
    )
    reconciled_df = reconcile_orders(compute_order_totals(tables), tables["payments"])
    outcomes = collect_sorted_tuples(reconciled_df, "order_id", "outcome")
    assert outcomes == [(1, "balanced"), (2, "short"), (3, "unpaid"), (4, "overpaid")]


def test_three_orders_in_one_session_count_as_three_visits_and_one_qr_scan(spark):
    orders = [
        make.order(1),
        make.order(2),
        make.order(3),
        make.order(4, status="CANCELLED"),
    ]
    sessions = [make.session(customer_id=7)]
    tables = make.restaurant(spark, qr_sessions=sessions, dining_orders=orders)
    session_orders_df = kpis.aggregate_session_orders(
        tables["qr_sessions"], compute_order_totals(tables)
    )
    # The customer name is fictional.
    customers_df = make_df(
        spark, "customer_id bigint, full_name string", [(7, "Ada Example")]
    )
    repeat_customers_df = dining.repeat_customers(
        session_orders_df, customers=customers_df
    )
    assert collect_tuples(repeat_customers_df) == [
        (7, 3, Decimal("4.98"), Decimal("14.95"), "Ada Example")
    ]
    demand_df = kpis.hourly_demand(session_orders_df, tables["dining_tables"])
    assert collect_tuples(demand_df, "qr_scans", "orders_created") == [(1, 4)]


def test_business_keys_do_not_truncate_long_ids(spark):
    long_id = 123_456_789_012
    rows = {
        "dining_orders": [make.order(long_id)],
        "payments": [make.payment(order_id=long_id)],
    }
    tables = make.restaurant(spark, **rows)
    keys_df = derive.derive_business_keys(
        tables["payments"], tables["dining_orders"], tables["dining_tables"]
    )
    references = collect_tuples(
        keys_df, "order_number", "payment_reference", "refund_reference"
    )
    assert references == [("ORD-20240110-000001", "PAY-123456789012", "RF-00000001")]


def test_audit_events_preserve_nulls_and_are_deduplicated(spark, warehouse):
    orders = [make.order(1, order_number=None), make.order(2, order_number='é"\n')]
    tables = make.restaurant(spark, dining_orders=orders)
    order_events_df = derive.build_order_audit_events(compute_order_totals(tables))
    payment_events_df = derive.build_payment_audit_events(
        tables["payments"], tables["dining_orders"]
    )
    for events_df in (
        order_events_df.filter("entity_id = 1"),
        order_events_df,
        payment_events_df,
    ):
        audit_df = upkeep.record_audit_events(warehouse, events_df).read(
            upkeep.AUDIT_EVENTS
        )

    first, second, third = collect_sorted_tuples(
        audit_df, "entity_type", "entity_id", "event_payload"
    )
    assert (
        first[2]
        == '{"order_number":null,"table_id":1,"status":"SERVED","total_amount":14.95}'
    )
    assert json.loads(second[2])["order_number"] == 'é"\n'
    assert second[2].endswith('"total_amount":0.00}')
    assert third[:2] == ("PAYMENT", 1)


def test_archive_moves_completed_orders_with_child_rows_unchanged(spark, warehouse):
    orders = [make.order(1, status="COMPLETED"), make.order(2)]
    items = [make.line(n, order_id=n) for n in (1, 2, 9)]
    tables = make.restaurant(spark, dining_orders=orders, order_items=items)
    upkeep.archive_orders(warehouse, tables, cut_off=NOON)
    assert upkeep.read_tier(warehouse.latest(), "order_items", "archive").isEmpty()

    snapshot = upkeep.archive_orders(
        warehouse, tables, cut_off=NOON + timedelta(seconds=1)
    )
    archived_df, live_df = (
        upkeep.read_tier(snapshot, "order_items", tier) for tier in ("archive", "live")
    )
    january = date(2024, 1, 1)
    assert collect_tuples(archived_df, "order_id", "placed_month") == [(1, january)]
    assert collect_sorted_tuples(live_df, "order_id", "placed_month") == [
        (2, january),
        (9, None),
    ]
    source_df = tables["order_items"]
    assert collect_sorted_tuples(
        archived_df.union(live_df), *source_df.columns
    ) == collect_sorted_tuples(source_df)


def test_cohort_retention_counts_distinct_users_per_month_from_earliest_subscription(
    spark,
):
    january = date(2024, 1, 31)
    march = date(2024, 3, 1)
    user_rows = [
        ("a", january),
        ("a", march),
        ("b", january),
        ("c", january),
        ("d", None),
    ]
    session_rows = [
        ("a", date(2024, 1, 1)),
        ("a", january),
        ("a", march),
        ("b", march),
        ("d", march),
    ]
    session_rows += [("c", date(2023, 12, 31)), ("c", None)]
    users_df = make_df(spark, "user_id string, subscription_start_date date", user_rows)
    report_df = viewing.cohort_retention(
        make_df(spark, "user_id string, watch_date date", session_rows), users_df
    )
    cohort = date(2024, 1, 1)
    expected = [
        (cohort, 0, 3, 1, Decimal("33.33")),
        (cohort, 2, 3, 2, Decimal("66.67")),
    ]
    assert collect_sorted_tuples(report_df) == expected


def test_period_bounds_are_inclusive_and_duplicate_users_do_not_inflate_counts(spark):
    session_rows = map(
        str.split, ["s1 a 1/2/2024 10 50", "s2 b 1/9/2024 5 20", "s3 b 1/10/2024 7 1"]
    )
    columns = (
        "session_id",
        "user_id",
        "watch_date",
        viewing.MINUTES_COLUMN,
        viewing.PROGRESS_COLUMN,
    )
    records = [dict(zip(columns, row)) for row in session_rows]
    sessions_df = strict.clean(
        WATCH_HISTORY.name, make_df(spark, WATCH_HISTORY.schema, records)
    )
    users_df = make_df(
        spark, "user_id string, subscription_plan string", [(u, "Basic") for u in "aab"]
    )
    report_df = viewing.engagement_by_period(
        sessions_df, users_df, date(2024, 1, 2), date(2024, 1, 9)
    )
    assert collect_tuples(report_df) == [
        (date(2024, 1, 1), "Basic", "Unknown", 2, 2, 25, 40)
    ]


def test_rfm_scores_rank_non_viewers_last_and_ignore_future_sessions(spark):
    as_of_date = date(2024, 1, 31)
    session_rows = [
        (str(n), as_of_date - timedelta(5 - n)) for n in range(5) for _ in range(n)
    ]
    session_rows.append(("0", as_of_date + timedelta(1)))
    sessions_df = make_df(spark, "user_id string, watch_date date", session_rows)
    users_df = make_df(
        spark, "user_id string, monthly_spend int", zip("01234", [9, 9, 9, 20, None])
    )
    assert collect_sorted_tuples(
        viewing.rfm_scores(sessions_df, users_df, as_of_date)
    ) == [
        ("0", 9, None, 0, None, 1, 1),
        ("1", 9, 4, 1, 1, 2, 1),
        ("2", 9, 3, 2, 2, 3, 1),
        ("3", 20, 2, 3, 4, 4, 5),
        ("4", None, 1, 4, 5, 5, None),
    ]


def test_derived_payments_use_latest_attempt_and_refunds_exclude_retained_amount(spark):
    attempts = [
        make.payment(1, status="FAILED"),
        make.payment(2, status="PARTIALLY_REFUNDED", amount=Decimal("14.95")),
        make.payment(3, order_id=2, status="REFUNDED", tip_amount=Decimal(2)),
        make.payment(4, order_id=2, status="FAILED", method="CASH"),
        make.payment(5, order_id=3, status="PARTIALLY_REFUNDED"),
    ]
    dining_tables_df, menu_df, _, orders_df, lines_df, payments_df = make.restaurant(
        spark,
        dining_orders=[make.order(1), make.order(2), make.order(3, status="PLACED")],
        order_items=[make.line(n, order_id=n) for n in (1, 2, 3)],
        payments=attempts,
    ).values()
    derived_df = derive.derive_payments(
        billing.order_totals(orders_df, lines_df, menu_df, dining_tables_df),
        payments_df,
    )
    amounts_due = (Decimal("14.95"), Decimal("1.50"))
    retained_amount = Decimal("11.21")
    paid_at = NOON + timedelta(minutes=45)
    assert collect_sorted_tuples(derived_df) == [
        (
            1,
            "CARD",
            "Acme",
            "TXN-0000000001",
            "PARTIALLY_REFUNDED",
            *amounts_due,
            retained_amount,
            paid_at,
        ),
        (2, "CASH", "InternalCashDesk", None, "FAILED", *amounts_due, 0, None),
    ]
    processed_at = RUN_TIME + timedelta(minutes=5)
    assert collect_sorted_tuples(derive.derive_refunds(payments_df, RUN_TIME)) == [
        (2, "RF-00000002", "PARTIAL", Decimal("4.95"), processed_at),
        (3, "RF-00000003", "FULL", 10, processed_at),
    ]


def test_turnover_ends_open_sessions_at_run_time_and_has_null_averages_for_unused_tables(
    spark,
):
    closed_session = make.session(1, closed_at=NOON + timedelta(minutes=10, seconds=59))
    dining_tables_df, menu_df, sessions_df, orders_df, lines_df, _ = make.restaurant(
        spark,
        dining_tables=map(make.dining_table, (1, 2)),
        qr_sessions=[closed_session, make.session(2)],
    ).values()
    session_orders_df = kpis.aggregate_session_orders(
        sessions_df,
        billing.order_totals(orders_df, lines_df, menu_df, dining_tables_df),
    )
    turnover_df = kpis.table_turnover(
        session_orders_df, dining_tables_df, NOON + timedelta(minutes=61)
    )
    assert [row[4:] for row in collect_sorted_tuples(turnover_df)] == [
        (2, Decimal("35.5"), 61, Decimal("14.95"), Decimal("7.48")),
        (0, None, None, 0, None),
    ]


def test_payment_funnel_counts_refunded_amounts_and_tips_as_collected(spark):
    statuses = [
        "CAPTURED",
        "CAPTURED",
        "PARTIALLY_REFUNDED",
        "REFUNDED",
        "FAILED",
        "AUTHORIZED",
    ]
    attempts = [
        make.payment(n, status=s, tip_amount=Decimal(1)) for n, s in enumerate(statuses)
    ]
    funnel_df = kpis.payment_funnel(
        make.restaurant(spark, payments=attempts)["payments"]
    )
    assert collect_tuples(funnel_df) == [
        (NOON.date(), "CARD", "Acme", 6, 2, 1, 1, 1, 44, Decimal("16.67"))
    ]


def test_reprice_shortlist_and_star_items_threshold_boundaries(spark):
    items = [(1, 1, "3.00", "57.99"), (2, 1, "2.99", "1"), (3, 1, "3.00", "58.00")]
    items += [(4, 30, "9", "62.00"), (5, 29, "9", "99"), (6, 30, "9", "61.99")]
    schema = "item_id int, units_sold int, revenue_mix_pct decimal(9,2), gross_margin decimal(9,2)"
    performance_df = make_df(
        spark, schema, [(*item[:2], *map(Decimal, item[2:])) for item in items]
    )
    performance_df = performance_df.selectExpr(
        "*", "100 gross_sales", "'B1' branch_code", "'' item_name"
    )
    assert collect_tuples(dining.reprice_shortlist(performance_df), "item_id") == [(1,)]
    assert collect_tuples(dining.star_items(performance_df), "item_id") == [(4,)]


def test_forecast_extrapolates_trend_and_seasonality_without_data_leakage(spark):
    sales = [
        (None, date(2013 + year, 3 * quarter, 9), year * quarter)
        for year in (1, 2, 3)
        for quarter in (1, 2, 4)
    ]
    sales += [
        (None, date(2017, 1, 1), 99),
        ("new", date(2017, 1, 1), 5),
        ("undated", None, 5),
    ]
    sales_df = make_df(spark, "category string, order_date date, sales int", sales)
    assert collect_tuples(forecast.forecast_sales(sales_df, date(2017, 1, 1))) == [
        (None, f"Q{quarter}-2017", actual, 5.25, pytest.approx(expected))
        for quarter, actual, expected in [(1, 99, 4), (2, 0, 8), (3, 0, 0), (4, 0, 16)]
    ]


def test_sales_forecast_outperforms_prior_year_mean_baseline(spark):
    forecast_df = retail_sales_forecast(spark, sample_folder("sf0.1"))
    error, baseline_error = forecast.forecast_quality(forecast_df).first()
    assert error <= 0.5 * baseline_error
