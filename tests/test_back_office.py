"""Test refunds, customers, audit events and their constraints on hand-checked synthetic rows."""

import json
from datetime import timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from tallyhouse.functions.json_text import is_json_sql
from tallyhouse.plans.restaurant import audit, back_office, customers, queries, refunds
from tests import restaurant_rows as make
from tests.restaurant_rows import NOON, RUN_TIME
from tests.support import (
    make_df,
    run_sql,
    sample_folder,
    collect_sorted_tuples,
    collect_tuples,
)

AUDIT_TIMESTAMPS = {"created_at": NOON, "updated_at": NOON}


def make_table_df(spark, spec, *rows):
    return make_df(spark, spec.schema, rows)


def customer(customer_id, email=None, phone=None, points=1):
    return (customer_id, "Ada Example", phone, email, points, NOON, NOON)


def audit_event(audit_id, entity_id, payload, entity_type="PAYMENT", created_at=NOON):
    return (audit_id, entity_type, entity_id, "SAVED", None, payload, created_at)


def try_parse_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [
            json.loads(
                payload,
                parse_float=Decimal,
                parse_int=Decimal,
                parse_constant=reject_constant,
            )
        ]
    except ValueError:
        return []


def test_json_validation_matches_strict_parser(spark):
    texts = ["{}", ' {"a": 1, "a": [2.5e3, null]}\n', "null", '"x"', "42"]
    texts += ["", " ", "{'a': 1}", "01", "1.", "NaN"]
    texts += ['{"a": 1,}', "{} x", "{}]", "1,2", '1,"x"]', '"a\nb"', '"\\q"', '{"a": "']
    result = make_df(spark, "text string", zip(texts)).selectExpr(
        "text", is_json_sql("text")
    )
    assert collect_tuples(result) == [
        (text, bool(try_parse_json(text))) for text in texts
    ]


def test_audit_reconciliation_compares_latest_payload_by_type_and_value(spark):
    matching_fields = '"order_id": 1, "method": "C\\u0041RD", "status": "CAPTURED", "captured_amount": 1e1'
    events = [
        audit_event(
            1,
            1,
            f'{{"amount": 9, {matching_fields}, "amount": 10.0, "client": {{"status": "x"}}}}',
        ),
        audit_event(2, 1, "older", created_at=NOON - timedelta(1)),
        audit_event(3, 2, f'{{{matching_fields}, "amount": "10.00"}}'),
        audit_event(
            4,
            3,
            f'{{{matching_fields}, "amount": 10.000000000000000000001, "Status": 1}}',
        ),
        audit_event(5, 4, f'{{{matching_fields}, "amount": 10}}'),
        audit_event(6, 4, "[]"),
        audit_event(7, 5, None),
        audit_event(8, 9, "{}"),
        audit_event(9, 1, '{"table_id": true, "status": "SERVED"}', "ORDER"),
        audit_event(10, 6, "{}", "payment"),
    ]
    tables = make.restaurant(
        spark,
        payments=map(make.payment, range(1, 7)),
        dining_orders=[make.order(order_number=None)],
    )
    audit_log = make_table_df(spark, back_office.AUDIT_EVENTS, *events)
    findings = audit.reconcile_audit_trail(
        audit_log, tables["dining_orders"], tables["payments"]
    )
    assert collect_sorted_tuples(findings) == [
        ("ORDER", 1, "table_id", 1, 9),
        ("PAYMENT", 2, "amount", 1, 3),
        ("PAYMENT", 3, "amount", 1, 4),
        ("PAYMENT", 4, "unreadable", 2, 6),
        ("PAYMENT", 5, "unreadable", 1, 7),
        ("PAYMENT", 6, "no_event", 0, None),
        ("PAYMENT", 9, "unknown_entity", 1, 8),
    ]


def test_sample_json_violations_match_strict_parser(spark):
    _, payloads = run_sql(
        sample_folder(), "SELECT audit_id, event_payload FROM audit_events"
    )
    invalid_keys = sorted(
        (key,)
        for key, text in payloads
        if text is not None and not try_parse_json(text)
    )
    report = queries.check_normalized_database(spark, sample_folder())
    assert (
        invalid_keys
        and collect_sorted_tuples(report.filter("rule = 'json'"), "row_key")
        == invalid_keys
    )


def test_constraints_are_validated_across_all_ten_tables(spark):
    dining_tables = [
        make.dining_table(1),
        make.dining_table(2),
        make.dining_table(3, branch_id=2),
    ]
    dining_tables += [make.dining_table(4, branch_id=3, branch_code="b1")]
    tables = make.restaurant(
        spark,
        dining_tables=dining_tables,
        qr_sessions=[make.session(customer_id=-7)],
        dining_orders=[make.order(assigned_staff_id=2)],
    )
    staff_row = (
        1,
        9,
        "Sam Example",
        "COOK",
        "sam@mail.invalid",
        None,
        NOON.date(),
        True,
        NOON,
        None,
    )
    accounts = [
        customer(1, "Sø.Groß@a.invalid"),
        customer(2, "so.gross@a.invalid", points=2**32),
    ]
    tables |= {
        "staff": make_table_df(spark, back_office.STAFF, staff_row),
        "customers": make_table_df(spark, back_office.CUSTOMERS, *accounts),
        "refunds": make_table_df(spark, back_office.REFUNDS),
        "audit_events": make_table_df(
            spark, back_office.AUDIT_EVENTS, audit_event(1, -1, "{} {}")
        ),
    }
    assert collect_sorted_tuples(back_office.violations(tables)) == [
        ("audit_events", "entity_id", 1, "range"),
        ("audit_events", "event_payload", 1, "json"),
        ("customers", "email", 2, "unique"),
        ("customers", "loyalty_points", 2, "range"),
        ("dining_orders", "assigned_staff_id", 1, "foreign_key"),
        ("dining_tables", "branch_code", 3, "unique"),
        ("dining_tables", "branch_code", 4, "unique"),
        ("qr_sessions", "customer_id", 1, "foreign_key"),
        ("qr_sessions", "customer_id", 1, "range"),
        ("staff", "branch_id", 1, "foreign_key"),
        ("staff", "role", 1, "domain"),
        ("staff", "updated_at", 1, "not_null"),
    ]


def test_issue_refunds_inserts_missing_refunds_idempotently(spark, warehouse):
    manual_refunds = [
        {"refund_id": 7, "payment_id": 1, "status": "FAILED", **AUDIT_TIMESTAMPS},
        {
            "refund_id": 3,
            "payment_id": 99,
            "refund_reference": "rf-00000002",
            **AUDIT_TIMESTAMPS,
        },
    ]
    payment_rows = [make.payment(n, status="REFUNDED") for n in (1, 2, 5)] + [
        make.payment(6)
    ]
    payment_rows += [
        make.payment(4, status="PARTIALLY_REFUNDED", amount=Decimal(12), paid_at=NOON)
    ]
    initial_refunds = make_table_df(spark, back_office.REFUNDS, *manual_refunds)
    payments = make.restaurant(spark, payments=payment_rows)["payments"]
    for _ in range(2):
        is_pending = col("payment_id") == 5
        snapshot = refunds.issue_refunds(
            warehouse, initial_refunds, payments, RUN_TIME, is_pending
        )
        assert [
            row[:7] for row in collect_sorted_tuples(snapshot.read("refunds"))[2:]
        ] == [
            (
                8,
                4,
                "RF-00000004",
                2,
                refunds.PARTIAL_REFUND_REASON,
                "SUCCESS",
                NOON.replace(minute=5),
            ),
            (9, 5, "RF-00000005", 10, refunds.FULL_REFUND_REASON, "PENDING", None),
        ]


def test_customer_merge_on_shared_contacts_is_transitive_and_idempotent(
    spark, warehouse
):
    linked_accounts = [
        customer(30 - n, f"e{n // 2}@mail.invalid", f"p{(n + 1) // 2}")
        for n in range(12)
    ]
    accounts = [
        customer(1, "Łódź"),
        customer(2, "LÓDZ", points=None),
        customer(3, "lodz\xa0"),
    ]
    accounts += [
        customer(4, " ", "lodz", None),
        customer(5, " ", ""),
        customer(6, None, ""),
    ]
    sessions = [
        make.session(n, customer_id=key) for n, key in enumerate([2, 1, 30, 77, None])
    ]
    tables = [
        make_table_df(spark, back_office.CUSTOMERS, *accounts, *linked_accounts),
        make.restaurant(spark, qr_sessions=sessions)["qr_sessions"],
    ]
    merged = customers.merge_customers(warehouse, *tables)
    assert collect_sorted_tuples(customers.summarize_merge(merged)) == [
        (1, 1, 2, 1, 2),
        (2, 1, 2, 1, 2),
        *((n, n, 1, int(n != 4), 0) for n in range(3, 7)),
        *((n, 19, 12, 12, 1) for n in range(19, 31)),
    ]
    tables = [merged.read("customers"), merged.read("qr_sessions")]
    remapped_sessions = collect_sorted_tuples(tables[1], "session_id", "customer_id")
    assert remapped_sessions == list(enumerate([1, 1, 19, 77, None]))
    remerged = customers.merge_customers(warehouse, *tables)
    assert collect_sorted_tuples(remerged.read("customers")) == collect_sorted_tuples(
        tables[0]
    )
