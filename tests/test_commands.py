"""Test jobs through the CLI, covering reruns, alternative input formats and invalid input."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from shutil import copyfile

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.integrity import violations
from tallyhouse.plans.restaurant import normalized, upkeep
from tallyhouse.plans.restaurant import schema as dining
from tallyhouse.plans.retail.schema import FACT_ORDER_LINES, CUSTOMERS, PRODUCTS
from tallyhouse.plans.serving.catalog import Catalog
from tallyhouse.plans.viewing import jobs as viewing
from tallyhouse.plans.viewing import sql as viewing_sql
from tallyhouse.plans.viewing.schema import TABLES, USERS, WATCH_HISTORY
from tallyhouse.sources.files import read_table
from tallyhouse.sources.scratch import get_checkpoint_folder
from tallyhouse.streaming.payment_intake import ACCEPTED_PAYMENTS, REJECTED_PAYMENTS
from tests import restaurant_rows as make
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_folder,
    collect_sorted_tuples,
    collect_tuples,
    write_crlf_csv,
    write_parquet,
)

# Additional rows for the normalized restaurant schema. The people and address are fictional.
NORMALIZED_ROWS = {
    "branches": [
        make.dining_table(
            name="First",
            address_line1="1 Example Road",
            city="Exampleton",
            state="EX",
            timezone="UTC",
            currency_code="AUD",
            opened_at=make.NOON,
        )
    ],
    "dining_tables": [make.dining_table(qr_url="https://qr.example/scan/B1/T1")],
    "staff": [
        (
            1,
            1,
            "Sam Example",
            "SERVER",
            "sam@mail.invalid",
            None,
            date(2023, 1, 1),
            True,
        )
    ],
    "customers": [(1, "Ada Example", None, None, 0), (2, "Bo Example", None, None, -1)],
    "menu_categories": [(1, 1, "Mains", 1, True)],
    "menu_items": [make.menu_item(category_id=1)],
    "qr_sessions": [make.session(1, customer_id=1), make.session(2, customer_id=9)],
    "refunds": [(1, 1, "RF-1", Decimal(0), "cold", "SUCCESS", None)],
    "audit_events": [(1, "ORDER", 1, "ORDER_PLACED", 1, "{broken", make.NOON)],
}


@pytest.fixture
def run(warehouse):
    def run_command(name, *options):
        main([name, "--warehouse", warehouse.root, *map(str, options)])
        return warehouse.latest()

    return run_command


def test_strict_analysis_matches_for_csv_and_parquet_input(spark, run, tmp_path):
    folder = sample_folder("sf0.001")
    for spec in TABLES:
        write_crlf_csv(
            tmp_path / f"{spec.name}.csv",
            spec,
            collect_tuples(read_table(spark, folder, spec)),
        )
    results = run("viewing-strict", "--input", tmp_path)
    assert_matches_sql(
        viewing.summarize_strict_reports(results),
        folder,
        viewing_sql.VIEWING_STRICT_JOB,
    )
    assert_matches_sql(
        results.read("viewing_reviews"), folder, viewing_sql.STRICT_REVIEWS
    )
    for name, raw_row_count, _ in collect_tuples(results.read("raw_shapes")):
        assert results.read(name).count() == raw_row_count
        assert results.read(f"preview_{name}").count() == 10
    assert results.read("typed_columns").count() == sum(
        len(spec.fields) for spec in TABLES
    )


def test_retail_rerun_overwrites_reports(spark, run, tmp_path, capsys):
    sale = {
        "order_date": "2017/04/03",
        "product_id": "p",
        "customer_id": "c",
        "id_employee": 1,
    }
    write_parquet(
        tmp_path / "retail_orders.parquet",
        FACT_ORDER_LINES,
        [{**sale, "sales": Decimal(5)}],
    )
    write_parquet(tmp_path / "retail_products.parquet", PRODUCTS, [("p", "Lamps")])
    write_parquet(tmp_path / "retail_customers.parquet", CUSTOMERS, [("c", "Studio")])
    input_args = ("--input", tmp_path, "--star-schema")

    first = run("retail-analysis", *input_args)
    assert collect_tuples(first.read("quarterly_sales")) == []
    assert collect_tuples(first.read("employee_revenue")) == [(1, None, None)]
    second = run(
        "retail-analysis",
        *input_args,
        "--category",
        "LAMPS",
        "--last-day",
        "2017-03-04",
    )
    assert collect_tuples(second.read("employee_revenue")) == [(1, 5, None)]
    assert collect_tuples(second.read("segment_top_categories")) == [
        ("Studio", "Lamps", 1, 1)
    ]
    run("show", "SELECT quarter FROM quarterly_sales")
    assert "Q1-2017" in capsys.readouterr().out
    run("export", "--target", tmp_path / "out", "quarterly_sales")
    assert collect_tuples(spark.read.parquet(capsys.readouterr().out.strip())) == [
        ("Q1-2017", 5)
    ]
    query = "SELECT * FROM employee_revenue(1, DATE'2017-01-01', DATE'2017-12-31')"
    assert collect_tuples(Catalog(spark.newSession(), [second.root]).sql(query)) == [
        (5, None)
    ]


def test_setup_writes_valid_refunds_persists_views_and_cleans_checkpoints(
    spark, run, warehouse, tmp_path
):
    catalog = Catalog(spark.newSession(), [warehouse.root])
    initial_checkpoints = set(Path(get_checkpoint_folder(spark)).iterdir())
    for count in (1, 2):
        payments = [make.payment(n, status="REFUNDED") for n in range(count)]
        exports = make.export_restaurant(tmp_path, payments=payments)
        snapshot = run("restaurant-setup", "--input", exports)
        assert collect_tuples(
            catalog.sql("SELECT refunded_count FROM payment_funnel")
        ) == [(count,)]
    assert set(Path(get_checkpoint_folder(spark)).iterdir()) == initial_checkpoints
    refunds = collect_sorted_tuples(snapshot.read("refunds"), "refund_id", "status")
    assert refunds == [(1, "SUCCESS"), (2, "SUCCESS")]
    tables = {name: snapshot.read(name) for name in ("refunds", "payments")}
    assert collect_tuples(violations(tables, [normalized.REFUNDS])) == []


def test_churn_and_segments_ignore_sessions_after_as_of_date(run, tmp_path):
    users = [{"user_id": f"u{n}", "is_active": str(n % 2)} for n in range(12)]
    history = [
        {"user_id": f"u{n % 7}", "watch_date": f"2024-03-{n + 1}"} for n in range(25)
    ]
    write_parquet(tmp_path / "viewing_users.parquet", USERS, users)
    results = []
    for sessions in (
        history,
        [*history, *[{"user_id": "u1", "watch_date": "2024-04-02"}] * 9],
    ):
        write_parquet(tmp_path / "watch_history.parquet", WATCH_HISTORY, sessions)
        run("churn", "--input", tmp_path, "--as-of", "2024-04-01")
        snapshot = run("segments", "--input", tmp_path, "--as-of", "2024-04-01")
        results.append(
            [
                collect_tuples(snapshot.read(name))
                for name in ("churn_scores", "viewer_segments")
            ]
        )
    for without_future, with_future in zip(*results):
        assert_same_rows(with_future, without_future)


def test_failed_strict_setup_preserves_previous_snapshot(
    spark, run, warehouse, tmp_path
):
    valid_input = make.export_restaurant(tmp_path / "good")
    invalid_input = make.export_restaurant(
        tmp_path / "bad", order_items=[make.line(quantity=0)]
    )
    snapshot = run("restaurant-setup", "--input", valid_input, "--strict")
    with pytest.raises(SystemExit) as exc_info:
        run("restaurant-setup", "--input", invalid_input, "--strict")
    assert exc_info.value.code == 1
    assert warehouse.latest() == snapshot
    sales = spark.sql("SELECT gross_order_value FROM daily_branch_sales")
    assert collect_tuples(sales) == [(Decimal("14.95"),)]


def test_check_setup_and_reports_support_normalized_schema(run, tmp_path):
    exports = make.export_restaurant(
        tmp_path / "exports", normalized.TABLES, **NORMALIZED_ROWS
    )
    check_results = run("restaurant-check", "--input", exports, "--normalized")
    assert collect_sorted_tuples(check_results.read("violations")) == [
        ("audit_events", 1, "json", "event_payload"),
        ("customers", 2, "range", "loyalty_points"),
        ("qr_sessions", 2, "foreign_key", "customer_id"),
        ("refunds", 1, "check", "amount"),
    ]
    snapshot = run("restaurant-setup", "--input", exports, "--normalized")
    assert collect_tuples(snapshot.read("dining_orders"), "total_amount") == [
        (Decimal("14.95"),)
    ]
    assert collect_tuples(snapshot.read("rejected_customers"), "customer_id") == [(2,)]
    reports = run("restaurant-reports", "--input", exports, "--normalized")
    assert collect_tuples(reports.read("menu_item_performance"), "category_name") == [
        ("Mains",)
    ]
    assert "full_name" in reports.read("repeat_customers").columns


def test_refresh_initializes_ledger_on_first_run(run, tmp_path):
    exports = make.export_restaurant(tmp_path)
    change_log = [make.change(1, "ORDER_ITEM", "UPDATE", 1, menu_item_id=1, quantity=2)]
    write_parquet(
        tmp_path / "ledger_changes.parquet", dining.LEDGER_CHANGES, change_log
    )
    for _ in range(2):
        daily_sales = run("refresh-daily-sales", "--input", exports).read(
            upkeep.DAILY_SALES
        )
        assert collect_tuples(daily_sales, "gross_order_value") == [(Decimal("29.90"),)]


def test_streaming_command_processes_available_files_and_exits(spark, run, tmp_path):
    (tmp_path / "payments").mkdir()
    input_file = tmp_path / "payments" / "1.parquet"
    copyfile(f"{sample_folder()}/payments.parquet", input_file)
    snapshot = run(
        "payment-intake", "--inbox", tmp_path, "--restart", tmp_path / "restart"
    )
    row_count = (
        snapshot.read(ACCEPTED_PAYMENTS).count()
        + snapshot.read(REJECTED_PAYMENTS).count()
    )
    assert row_count == spark.read.parquet(str(input_file)).count()


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("viewing-imputed", "watch_time_distribution"),
        ("archive-orders --cut-off 2024-01-01", "payments"),
        ("churn --as-of 2025-12-31", "churn_scores"),
        ("audit-trail", "audit_findings"),
        ("issue-refunds --pending amount>50", "refunds"),
        ("merge-customers", "customer_mapping"),
        ("retail-forecast --as-of 2016-05-05", "sales_forecast_quality"),
        ("sentiment", "review_tones"),
        ("recommend --as-of 2025-10-01", "recommendations"),
        ("forecast --as-of 2026-01-01", "demand_forecast"),
        ("segments --as-of 2025-12-31", "segment_profiles"),
    ],
)
def test_batch_command_publishes_output_table(run, command, table):
    snapshot = run(*command.split(), "--input", sample_folder("sf0.001"))
    assert not snapshot.read(table).isEmpty()


def test_two_streams_write_sequentially_to_same_warehouse(run, tmp_path):
    write_parquet(
        tmp_path / "qr_sessions" / "1.parquet", dining.QR_SESSIONS, [make.session()]
    )
    write_parquet(
        tmp_path / "dining_orders" / "1.parquet", dining.DINING_ORDERS, [make.order()]
    )
    write_parquet(
        tmp_path / "watch_history" / "1.parquet", WATCH_HISTORY, [{"session_id": "s"}]
    )
    exports = make.export_restaurant(tmp_path / "exports")
    run(
        "hourly-demand",
        "--input",
        exports,
        "--inbox",
        tmp_path,
        "--restart",
        tmp_path / "a",
    )
    snapshot = run("watch-intake", "--inbox", tmp_path, "--restart", tmp_path / "b")
    assert collect_tuples(
        snapshot.read("hourly_demand"), "qr_scans", "orders_created"
    ) == [(1, 1)]
    assert collect_tuples(snapshot.read("daily_watch_time"), "session_rows") == [(1,)]
