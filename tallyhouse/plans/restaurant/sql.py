"""Independent reference implementations of the restaurant queries in DuckDB SQL."""

from tallyhouse.plans.sql_parts import (
    round_to_cents,
    fold_case_and_accents,
    mean,
    ratio,
    union_all,
)

_RUN_TIME = "TIMESTAMP '2024-01-31 00:00:00'"
_IS_COLLECTED = "status IN ('CAPTURED', 'PARTIALLY_REFUNDED', 'REFUNDED')"
_COLLECTED_AMOUNT = (
    f"if({_IS_COLLECTED}, coalesce(captured_amount, 0) + coalesce(tip_amount, 0), 0)"
)

_PRIMARY_KEYS = {
    "dining_tables": "table_id",
    "menu_items": "item_id",
    "qr_sessions": "session_id",
    "dining_orders": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
}


def _sum_money(amount: str, condition: str = "true") -> str:
    return round_to_cents(f"coalesce(sum({amount}) FILTER ({condition}), 0)")


def _format_reference(prefix: str, column: str, width: int) -> str:
    return f"'{prefix}' || repeat('0', {width} - length({column}::VARCHAR)) || {column}"


def _with_line_amounts(lines_sql: str) -> str:
    return f"""
    SELECT *, {round_to_cents("coalesce(unit_price::DECIMAL(20,2) * quantity, 0)")} AS line_subtotal,
           {round_to_cents("coalesce(line_subtotal::DECIMAL(20,2) * tax_rate, 0)")} AS line_tax,
           {round_to_cents("line_subtotal + line_tax")} AS line_total
    FROM ({lines_sql})"""


def _with_order_amounts(subtotals_sql: str) -> str:
    """Add the service charge and total to a query of order IDs, subtotals and tax amounts."""
    amount_due = (
        "subtotal_amount + tax_amount + service_charge_amount - discount_amount"
    )
    service_charge = "subtotal_amount::DECIMAL(20,2) * coalesce(service_charge_rate, 0)"
    return f"""
    SELECT s.*, {round_to_cents(service_charge)} AS service_charge_amount,
           {round_to_cents(f"greatest({amount_due}, 0)")} AS total_amount
    FROM ({subtotals_sql}) s JOIN dining_orders USING (order_id) LEFT JOIN dining_tables USING (table_id)"""


_LINE_SUMS = f"""
    {_sum_money("line_subtotal", "item_status IS DISTINCT FROM 'VOIDED'")} AS subtotal_amount,
    {_sum_money("line_tax", "item_status IS DISTINCT FROM 'VOIDED'")} AS tax_amount"""


def _compute_order_totals(lines_sql: str) -> str:
    join_sql = f"dining_orders LEFT JOIN ({lines_sql}) USING (order_id)"
    return _with_order_amounts(
        f"SELECT order_id, {_LINE_SUMS} FROM {join_sql} GROUP BY 1"
    )


def _with_list_price_and_rate(lines_sql: str) -> str:
    return f"""
    SELECT l.*, m.base_price AS list_price, t.tax_rate AS list_rate
    FROM ({lines_sql}) l
    LEFT JOIN menu_items m ON m.item_id = l.menu_item_id
    LEFT JOIN dining_orders o ON o.order_id = l.order_id
    LEFT JOIN dining_tables t ON t.table_id = o.table_id"""


PRICE_LINES = _with_line_amounts(f"""
    SELECT order_item_id, order_id, menu_item_id, quantity, item_status,
           coalesce(unit_price, list_price) AS unit_price, coalesce(tax_rate, list_rate) AS tax_rate
    FROM ({_with_list_price_and_rate("FROM order_items")})
""")

ORDER_TOTALS = _compute_order_totals(PRICE_LINES)

SETTLE_ORDERS = f"""
WITH paid AS (
    SELECT order_id, total_amount, {_sum_money(_COLLECTED_AMOUNT)} AS paid_amount,
           total_amount > 0 AND paid_amount >= total_amount AS covered
    FROM ({ORDER_TOTALS}) LEFT JOIN payments USING (order_id) GROUP BY 1, 2
)
SELECT order_id, if(covered AND status <> 'CANCELLED', 'COMPLETED', status) AS status,
       coalesce(completed_at, if(covered, {_RUN_TIME}, NULL)) AS completed_at,
       total_amount, paid_amount
FROM dining_orders JOIN paid USING (order_id)
"""

# Version history of order lines and payments. Each version is valid from ``seq`` until ``next_seq``.
_INITIAL_SEQ = "-9223372036854775807"

_LINE_VERSIONS = _with_line_amounts(f"""
    WITH writes AS (
        SELECT order_item_id, {_INITIAL_SEQ} AS seq, 'INSERT' AS op, order_id, menu_item_id,
               quantity, item_status, unit_price, tax_rate
        FROM order_items
        UNION
        SELECT entity_id, seq, op, order_id, menu_item_id, quantity, status, unit_price, tax_rate
        FROM ledger_changes WHERE entity_type = 'ORDER_ITEM'
    ), marked AS (
        SELECT *, lag(op, 1, 'DELETE') OVER line = 'DELETE' AS creates,
               lead(seq) OVER line AS next_seq
        FROM ({_with_list_price_and_rate("FROM writes")}) WINDOW line AS (PARTITION BY order_item_id ORDER BY seq)
    )
    SELECT seq, next_seq, order_item_id, order_id, menu_item_id, quantity, item_status,
           if(creates, coalesce(unit_price, list_price),
              last_value(if(creates, coalesce(unit_price, list_price, 0), unit_price) IGNORE NULLS)
              OVER line)::DECIMAL(10,2) AS unit_price,
           if(creates, coalesce(tax_rate, list_rate),
              last_value(if(creates, coalesce(tax_rate, list_rate, 0), tax_rate) IGNORE NULLS)
              OVER line)::DECIMAL(5,4) AS tax_rate
    FROM marked WINDOW line AS (PARTITION BY order_item_id ORDER BY seq) QUALIFY op <> 'DELETE'
""")

_PAYMENT_VALUE_COLUMNS = (
    "order_id, method, provider, status, amount, tip_amount, captured_amount"
)

_PAYMENT_VERSIONS = f"""
    WITH writes AS (
        SELECT payment_id, {_INITIAL_SEQ} AS seq, 'INSERT' AS op, {_PAYMENT_VALUE_COLUMNS},
               created_at, updated_at
        FROM payments
        UNION
        SELECT entity_id, seq, op, {_PAYMENT_VALUE_COLUMNS}, changed_at, changed_at
        FROM ledger_changes WHERE entity_type = 'PAYMENT'
    ), marked AS (
        SELECT *, lag(op, 1, 'DELETE') OVER payment = 'DELETE' AS creates,
               lag(row({_PAYMENT_VALUE_COLUMNS})) OVER payment
                   IS DISTINCT FROM row({_PAYMENT_VALUE_COLUMNS}) AS differs,
               lead(seq) OVER payment AS next_seq
        FROM writes WINDOW payment AS (PARTITION BY payment_id ORDER BY seq)
    )
    SELECT seq, next_seq, payment_id, {_PAYMENT_VALUE_COLUMNS},
           last_value(if(creates, created_at, NULL) IGNORE NULLS) OVER payment AS created_at,
           last_value(if(creates OR differs, updated_at, NULL) IGNORE NULLS) OVER payment
               AS updated_at
    FROM marked WINDOW payment AS (PARTITION BY payment_id ORDER BY seq) QUALIFY op <> 'DELETE'
"""

REPRICE_LINES = (
    f"SELECT * EXCLUDE (seq, next_seq) FROM ({_LINE_VERSIONS}) WHERE next_seq IS NULL"
)

UPSERT_PAYMENTS = f"""
SELECT * EXCLUDE (seq, next_seq) FROM ({_PAYMENT_VERSIONS}) WHERE next_seq IS NULL
"""

APPLY_LINE_CHANGES = f"""
SELECT t.*, 1 + (SELECT count(*) FROM order_items WHERE order_id = t.order_id)
              + (SELECT count(DISTINCT seq) FROM ledger_changes
                 WHERE order_id = t.order_id AND entity_type = 'ORDER_ITEM') AS version_no
FROM ({_compute_order_totals(REPRICE_LINES)}) t
"""

_PAYMENT_WRITES = """
    SELECT DISTINCT order_id, seq, changed_at FROM ledger_changes WHERE entity_type = 'PAYMENT'"""


def _aggregate_as_of_payment_writes(versions_sql: str, agg_exprs: str) -> str:
    return f"""
    SELECT w.order_id, w.seq, w.changed_at, {agg_exprs}
    FROM ({_PAYMENT_WRITES}) w LEFT JOIN ({versions_sql}) s
         ON s.order_id = w.order_id AND s.seq <= w.seq AND coalesce(s.next_seq > w.seq, true)
    GROUP BY 1, 2, 3"""


def _settle_after_writes(as_of_totals_sql: str, current_totals_sql: str) -> str:
    as_of_paid_sql = _aggregate_as_of_payment_writes(
        _PAYMENT_VERSIONS, f"{_sum_money(_COLLECTED_AMOUNT)} AS paid"
    )
    return f"""
    WITH covered AS (
        SELECT order_id, arg_min(changed_at, seq) AS covered_at
        FROM ({as_of_paid_sql}) NATURAL JOIN ({as_of_totals_sql})
        WHERE total_amount > 0 AND paid >= total_amount GROUP BY 1
    ), paid AS (
        SELECT order_id, sum({_COLLECTED_AMOUNT}) AS paid FROM ({UPSERT_PAYMENTS}) GROUP BY 1
    )
    SELECT order_id,
           if(covered_at IS NOT NULL AND status <> 'CANCELLED', 'COMPLETED', status) AS status,
           coalesce(completed_at, covered_at) AS completed_at, t.total_amount,
           {round_to_cents("coalesce(paid, 0)")} AS paid_amount
    FROM ({SETTLE_ORDERS}) JOIN ({current_totals_sql}) t USING (order_id)
    LEFT JOIN covered USING (order_id) LEFT JOIN paid USING (order_id)"""


APPLY_PAYMENT_CHANGES = _settle_after_writes(ORDER_TOTALS, ORDER_TOTALS)

_TOTALS_AT_PAYMENT_WRITES = _with_order_amounts(
    _aggregate_as_of_payment_writes(_LINE_VERSIONS, _LINE_SUMS)
)

APPLY_LEDGER_CHANGES = f"""
SELECT s.*, version_no
FROM ({_settle_after_writes(_TOTALS_AT_PAYMENT_WRITES, APPLY_LINE_CHANGES)}) s
JOIN ({APPLY_LINE_CHANGES}) USING (order_id)
"""


def _aggregate_daily_sales(totals_sql: str, payments_sql: str) -> str:
    not_cancelled = "status <> 'CANCELLED'"
    return f"""
    SELECT branch_code, placed_at::DATE AS business_date, count(*) AS total_orders,
           count(*) FILTER (NOT {not_cancelled}) AS cancelled_orders,
           {_sum_money("subtotal_amount", not_cancelled)} AS net_subtotal,
           {_sum_money("tax_amount + service_charge_amount", not_cancelled)} AS taxes_and_service,
           {_sum_money("total_amount", not_cancelled)} AS gross_order_value,
           {mean(f"if({not_cancelled}, total_amount, NULL)")} AS avg_ticket_size,
           {_sum_money("cash")} AS cash_collected, {_sum_money("tips")} AS tips_collected,
           {ratio("100 * count(*) FILTER (failed)", "count(*)")} AS payment_issue_rate_pct
    FROM dining_orders JOIN dining_tables USING (table_id) JOIN ({totals_sql}) USING (order_id)
    LEFT JOIN (SELECT order_id, sum(captured_amount) FILTER ({_IS_COLLECTED}) AS cash,
                      sum(tip_amount) FILTER ({_IS_COLLECTED}) AS tips,
                      bool_or(status = 'FAILED') AS failed
               FROM ({payments_sql}) GROUP BY 1) USING (order_id)
    GROUP BY 1, 2"""


DAILY_BRANCH_SALES = _aggregate_daily_sales(ORDER_TOTALS, "FROM payments")

REFRESH_DAILY_SALES = _aggregate_daily_sales(APPLY_LINE_CHANGES, UPSERT_PAYMENTS)

MENU_ITEM_PERFORMANCE = f"""
SELECT *, {ratio("100 * gross_sales", "sum(gross_sales) OVER branch")} AS revenue_mix_pct,
       (dense_rank() OVER (branch ORDER BY gross_sales DESC))::INTEGER AS sales_rank_in_branch
FROM (
    SELECT branch_code, item_id, category_name, sku, name AS item_name,
           sum(quantity)::BIGINT AS units_sold, {_sum_money("line_subtotal")} AS gross_sales,
           {_sum_money("(unit_price - food_cost) * quantity")} AS gross_margin,
           {mean("unit_price")} AS avg_selling_price
    FROM ({PRICE_LINES}) JOIN dining_orders USING (order_id) JOIN dining_tables USING (table_id)
    JOIN menu_items ON item_id = menu_item_id
    WHERE item_status <> 'VOIDED' AND status <> 'CANCELLED'
    GROUP BY 1, 2, 3, 4, 5
) WINDOW branch AS (PARTITION BY branch_code)
"""

_SESSION_ORDERS = f"""
    SELECT s.session_id, s.table_id, s.status, started_at, closed_at, count(order_id) AS orders,
           {_sum_money("total_amount", "o.status <> 'CANCELLED'")} AS value
    FROM qr_sessions s
    LEFT JOIN (FROM dining_orders JOIN ({ORDER_TOTALS}) USING (order_id)) o USING (session_id)
    GROUP BY ALL"""

HOURLY_DEMAND = f"""
SELECT branch_code, started_at::DATE AS business_date, hour(started_at)::INTEGER AS hour_of_day,
       count(*) AS qr_scans, count(*) FILTER (status = 'ACTIVE') AS currently_active_sessions,
       sum(orders)::BIGINT AS orders_created, {_sum_money("value")} AS order_value
FROM ({_SESSION_ORDERS}) JOIN dining_tables USING (table_id) GROUP BY 1, 2, 3
"""

TABLE_TURNOVER = f"""
SELECT table_id, branch_code, table_number, zone, count(session_id) AS sessions_count,
       {mean("minutes", 1)} AS avg_session_minutes, max(minutes) AS max_session_minutes,
       {_sum_money("value")} AS total_revenue, {mean("value")} AS revenue_per_session
FROM dining_tables LEFT JOIN (
    SELECT *, date_sub('minute', started_at, coalesce(closed_at, {_RUN_TIME})) AS minutes
    FROM ({_SESSION_ORDERS})
) USING (table_id) GROUP BY 1, 2, 3, 4
"""

_FAILURE_RATE = ratio("100 * count(*) FILTER (status = 'FAILED')", "count(*)")

PAYMENT_FUNNEL = f"""
SELECT created_at::DATE AS business_date, method, provider, count(*) AS payment_attempts,
       count(*) FILTER (status = 'CAPTURED') AS captured_count,
       count(*) FILTER (status = 'PARTIALLY_REFUNDED') AS partially_refunded_count,
       count(*) FILTER (status = 'REFUNDED') AS refunded_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       {_sum_money(_COLLECTED_AMOUNT)} AS net_collected_amount, {_FAILURE_RATE} AS failure_rate_pct
FROM payments GROUP BY 1, 2, 3
"""

KPI_BOARD = f"""
SELECT business_date, branch_code, total_orders, cancelled_orders, gross_order_value,
       cash_collected, tips_collected, avg_ticket_size, payment_issue_rate_pct
FROM ({DAILY_BRANCH_SALES}) WHERE business_date >= DATE '2024-01-24' ORDER BY 1 DESC, 2
"""

PEAK_HOURS = f"""
SELECT branch_code, hour_of_day, sum(qr_scans)::BIGINT AS scans,
       sum(orders_created)::BIGINT AS orders, {_sum_money("order_value")} AS revenue
FROM ({HOURLY_DEMAND}) GROUP BY 1, 2 ORDER BY 1, 5 DESC
"""

REPRICE_SHORTLIST = f"""
SELECT * EXCLUDE (sku, avg_selling_price) FROM ({MENU_ITEM_PERFORMANCE})
WHERE revenue_mix_pct >= 3 AND gross_margin * sign(gross_sales) < 0.58 * abs(gross_sales)
ORDER BY branch_code, gross_sales DESC
"""

STAR_ITEMS = f"""
SELECT branch_code, item_id, item_name, units_sold, gross_sales, gross_margin,
       {ratio("100 * gross_margin", "gross_sales")} AS margin_pct
FROM ({MENU_ITEM_PERFORMANCE})
WHERE units_sold >= 30 AND gross_sales <> 0
  AND gross_margin * sign(gross_sales) >= 0.62 * abs(gross_sales)
ORDER BY branch_code, gross_margin DESC
"""

PAYMENT_RELIABILITY = f"""
SELECT method, provider, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       {_FAILURE_RATE} AS fail_rate_pct, {_sum_money(_COLLECTED_AMOUNT)} AS net_collected
FROM payments WHERE created_at >= DATE '2024-01-01' GROUP BY 1, 2 ORDER BY 5 DESC, 3 DESC
"""

TABLE_PRODUCTIVITY = f"""
SELECT table_id, branch_code, (row_number() OVER merit)::INTEGER AS position, table_number, zone,
       sessions_count, avg_session_minutes, total_revenue, revenue_per_session
FROM ({TABLE_TURNOVER})
WINDOW merit AS (
    PARTITION BY branch_code ORDER BY revenue_per_session DESC, sessions_count DESC, table_id)
ORDER BY 2, 3
"""

REPEAT_CUSTOMERS = f"""
SELECT customer_id, count(*) AS visit_count, {mean("total_amount")} AS avg_order_value,
       {_sum_money("total_amount")} AS lifetime_value
FROM dining_orders o JOIN ({ORDER_TOTALS}) USING (order_id) JOIN qr_sessions USING (session_id)
WHERE o.status <> 'CANCELLED' AND customer_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 3 ORDER BY 4 DESC, 1 LIMIT 25
"""

SESSION_CONVERSION = f"""
SELECT branch_code, count(DISTINCT s.session_id) AS sessions,
       count(DISTINCT o.session_id) AS sessions_with_order,
       {ratio("100 * sessions_with_order", "sessions")} AS conversion_rate_pct
FROM qr_sessions s JOIN dining_tables USING (table_id) LEFT JOIN dining_orders o USING (session_id)
GROUP BY 1 ORDER BY 4 DESC
"""

PAYMENT_RECONCILIATION = f"""
SELECT branch_code,
       CASE sign(kept - due) WHEN 0 THEN 'balanced' WHEN 1 THEN 'overpaid'
            ELSE if(kept = 0, 'unpaid', 'short') END AS outcome,
       count(*) AS orders, {_sum_money("due")} AS amount_due, {_sum_money("kept")} AS amount_kept,
       {_sum_money("kept - due")} AS difference
FROM (
    SELECT table_id, if(status = 'CANCELLED', 0, total_amount) AS due,
           (SELECT coalesce(sum(captured_amount), 0) FROM payments p
            WHERE p.order_id = o.order_id AND p.status IN ('CAPTURED', 'PARTIALLY_REFUNDED')) kept
    FROM dining_orders o JOIN ({ORDER_TOTALS}) USING (order_id)
) LEFT JOIN dining_tables USING (table_id) GROUP BY 1, 2
"""

ARCHIVE_ORDERS = union_all(f"""
    SELECT '{table}' AS table_name,
           if(o.status IN ('COMPLETED', 'CANCELLED') AND o.placed_at < DATE '2024-01-01',
              'archive', 'live') AS tier,
           date_trunc('month', o.placed_at)::DATE AS placed_month, count(*) AS row_count
    FROM {table} r LEFT JOIN dining_orders o USING (order_id) GROUP BY 2, 3
    """ for table in ("dining_orders", "order_items", "payments"))


def _select_violations(
    table: str, column: str, condition: str, extra_columns: str = ""
) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                      {_PRIMARY_KEYS[table]} AS row_key, {extra_columns} FROM {table} WHERE {condition}"""


_REQUIRED_COLUMNS = {
    "dining_tables": ("zone", "qr_code_token"),
    "menu_items": ("name",),
    "qr_sessions": ("session_token",),
    "dining_orders": ("order_number",),
    "payments": ("payment_reference", "provider", "idempotency_key"),
}
_MAX_LENGTHS = {
    "dining_tables": {
        "table_number": 20,
        "zone": 40,
        "qr_code_token": 36,
        "branch_code": 20,
        "branch_name": 100,
    },
    "menu_items": {"category_name": 60, "sku": 40, "name": 120, "description": 400},
    "qr_sessions": {"session_token": 36, "notes": 255},
    "dining_orders": {"order_number": 40},
    "order_items": {"special_request": 255},
    "payments": {
        "payment_reference": 50,
        "provider": 60,
        "provider_transaction_id": 80,
        "idempotency_key": 64,
        "failure_reason": 255,
    },
}
_MAX_VALUES = [
    ("dining_tables", "seat_capacity", 255),
    ("menu_items", "prep_time_minutes", 65535),
    ("qr_sessions", "party_size", 255),
    ("order_items", "quantity", 65535),
]

CHECK_COLUMNS = union_all(
    [
        *(
            _select_violations(table, column, f"{column} IS NULL", "'not_null' AS rule")
            for table, columns in _REQUIRED_COLUMNS.items()
            for column in columns
        ),
        *(
            _select_violations(
                table, column, f"length({column}) > {max_length}", "'length'"
            )
            for table, limits in _MAX_LENGTHS.items()
            for column, max_length in limits.items()
        ),
        *(
            _select_violations(
                table, column, f"{column} NOT BETWEEN 0 AND {max_value}", "'range'"
            )
            for table, column, max_value in _MAX_VALUES
        ),
    ]
)

CHECK_PREDICATES = union_all(
    _select_violations(table, column, f"NOT ({column} {rule})")
    for table, column, rule in [
        ("dining_tables", "seat_capacity", "BETWEEN 1 AND 20"),
        ("dining_tables", "tax_rate", "BETWEEN 0 AND 1"),
        ("dining_tables", "service_charge_rate", "BETWEEN 0 AND 1"),
        ("menu_items", "base_price", ">= 0"),
        ("menu_items", "food_cost", ">= 0"),
        ("menu_items", "prep_time_minutes", "BETWEEN 1 AND 180"),
        ("qr_sessions", "party_size", "BETWEEN 1 AND 20"),
        ("qr_sessions", "last_activity_at", ">= started_at"),
        ("dining_orders", "discount_amount", ">= 0"),
        ("order_items", "quantity", "BETWEEN 1 AND 100"),
        ("order_items", "unit_price", ">= 0"),
        ("order_items", "tax_rate", "BETWEEN 0 AND 1"),
        ("payments", "amount", ">= 0"),
        ("payments", "tip_amount", ">= 0"),
        ("payments", "captured_amount", ">= 0"),
    ]
)

CHECK_DOMAINS = union_all(
    _select_violations(
        table,
        column,
        f"{fold_case_and_accents(column)} NOT IN {allowed.split()}",
        f"{column} AS bad_value",
    )
    for table, column, allowed in [
        ("qr_sessions", "status", "active checkout_pending closed expired"),
        ("dining_orders", "status", "placed in_prep ready served completed cancelled"),
        ("order_items", "item_status", "pending preparing served voided"),
        (
            "payments",
            "method",
            "card cash apple_pay google_pay bank_transfer online_wallet",
        ),
        (
            "payments",
            "status",
            "initiated authorized captured failed refunded partially_refunded",
        ),
    ]
)

CHECK_UNIQUE = union_all(
    f"""
    SELECT '{table}' AS table_name, '{key_prefix}{column}' AS key_name, {_PRIMARY_KEYS[table]} AS row_key,
           min({_PRIMARY_KEYS[table]}) OVER (PARTITION BY {key_prefix} {fold_case_and_accents(column)}) AS first_row_key
    FROM {table} WHERE {column} IS NOT NULL QUALIFY row_key > first_row_key
    """
    for table, key_prefix, column in [
        ("dining_tables", "branch_id,", "table_number"),
        ("dining_tables", "", "qr_code_token"),
        ("menu_items", "branch_id,", "sku"),
        ("qr_sessions", "", "session_token"),
        ("dining_orders", "", "order_number"),
        ("payments", "", "payment_reference"),
        ("payments", "", "provider_transaction_id"),
        ("payments", "", "idempotency_key"),
    ]
)

# Foreign keys as (child table, child column, parent table, parent column).
_FOREIGN_KEYS = [
    ("menu_items", "branch_id", "dining_tables", "branch_id"),
    ("qr_sessions", "table_id", "dining_tables", "table_id"),
    ("dining_orders", "branch_id", "dining_tables", "branch_id"),
    ("dining_orders", "table_id", "dining_tables", "table_id"),
    ("dining_orders", "session_id", "qr_sessions", "session_id"),
    ("order_items", "order_id", "dining_orders", "order_id"),
    ("order_items", "menu_item_id", "menu_items", "item_id"),
    ("payments", "order_id", "dining_orders", "order_id"),
]

CHECK_FOREIGN_KEYS = union_all(
    _select_violations(
        child,
        foreign_key,
        f"{foreign_key} NOT IN (SELECT {parent_key} FROM {parent})",
        f"{foreign_key} AS missing_key",
    )
    for child, foreign_key, parent, parent_key in _FOREIGN_KEYS
)


def _build_accepted_cte(table: str) -> str:
    conditions = [
        f"{_PRIMARY_KEYS[table]} NOT IN (SELECT row_key FROM findings WHERE table_name = '{table}')",
        *(
            f"{foreign_key} IN (SELECT {parent_key} FROM accepted_{parent})"
            for child, foreign_key, parent, parent_key in _FOREIGN_KEYS
            if child == table
        ),
    ]
    return f"accepted_{table} AS MATERIALIZED (FROM {table} WHERE {' AND '.join(conditions)})"


_CHECKS = (
    CHECK_COLUMNS,
    CHECK_UNIQUE,
    CHECK_PREDICATES,
    CHECK_DOMAINS,
    CHECK_FOREIGN_KEYS,
)

_WITH_ACCEPTED = f"""
WITH findings AS MATERIALIZED (
    {union_all(f"SELECT table_name, row_key FROM ({check_sql})" for check_sql in _CHECKS)}
), {", ".join(map(_build_accepted_cte, _PRIMARY_KEYS))}
"""

QUARANTINE_LOAD = _WITH_ACCEPTED + union_all(f"""
    SELECT '{table}' AS table_name, {key} AS row_key,
           if(count(f.row_key) > 0, 'own', 'parent') AS reason,
           count(f.row_key)::INTEGER AS violation_count
    FROM {table} LEFT JOIN findings f ON f.table_name = '{table}' AND f.row_key = {key}
    WHERE {key} NOT IN (SELECT {key} FROM accepted_{table}) GROUP BY {key}
    """ for table, key in _PRIMARY_KEYS.items())

DELETE_WITH_ACTIONS = """
WITH order_fates AS (
    SELECT order_id, if(order_id IN (SELECT order_id FROM payments), 'blocked', 'deleted') AS action
    FROM dining_orders WHERE status = 'CANCELLED'
), orders_left AS (
    FROM dining_orders ANTI JOIN (FROM order_fates WHERE action = 'deleted') USING (order_id)
), session_fates AS (
    SELECT session_id,
           if(session_id IN (SELECT session_id FROM orders_left), 'blocked', 'deleted') AS action
    FROM qr_sessions WHERE status = 'EXPIRED'
), lapsed AS (
    SELECT customer_id FROM qr_sessions GROUP BY 1 HAVING max(started_at) < DATE '2023-12-01'
)
SELECT 'dining_orders' AS table_name, order_id AS row_key, action FROM order_fates
UNION ALL
SELECT 'order_items', order_item_id, 'cascaded'
FROM order_items JOIN order_fates USING (order_id) WHERE action = 'deleted'
UNION ALL
SELECT 'qr_sessions', session_id, action FROM session_fates
UNION ALL
SELECT 'qr_sessions', session_id, 'set_null' FROM qr_sessions JOIN lapsed USING (customer_id)
WHERE session_id NOT IN (SELECT session_id FROM session_fates WHERE action = 'deleted')
"""

EXPAND_SERIES = """
SELECT session_id, unnest(range(1, party_size + 1))::INTEGER AS guest_no, table_id, party_size
FROM qr_sessions WHERE party_size BETWEEN 1 AND 20
"""

ROLL_OUT_CATALOG = """
WITH master AS (SELECT DISTINCT ON (sku) * FROM menu_items ORDER BY item_id),
copies AS (
    SELECT branch_id, branch_code, unnest((SELECT list(master) FROM master)) AS dish
    FROM (SELECT DISTINCT ON (branch_id) * FROM dining_tables ORDER BY table_id)
)
SELECT branch_id, dish.sku AS template_sku, branch_code || '-' || dish.sku AS sku,
       dense_rank() OVER (ORDER BY branch_id, dish.category_name) AS category_id,
       dish.category_name, dish.name, dish.base_price, dish.food_cost
FROM copies
"""

ASSIGN_SEQUENCE_IDS = """
SELECT order_id, branch_id, placed_at,
       row_number() OVER (ORDER BY branch_id, placed_at, order_id) AS seq_no
FROM dining_orders
"""

ROUND_ROBIN_ASSIGN = """
SELECT session_id, branch_id, coalesce(len(pool), 0)::INTEGER AS pool_size,
       pool[(session_id % len(pool) + len(pool)) % len(pool) + 1] AS staff_id
FROM qr_sessions LEFT JOIN dining_tables USING (table_id)
LEFT JOIN (SELECT branch_id, list_sort(list(DISTINCT assigned_staff_id)) AS pool
           FROM dining_orders WHERE assigned_staff_id IS NOT NULL GROUP BY 1) USING (branch_id)
"""

BUSINESS_KEYS = f"""
SELECT payment_id,
       'ORD-' || strftime(placed_at, '%Y%m%d') || {_format_reference("-", "session_id", 6)} AS order_number,
       {_format_reference("PAY-", "order_id", 8)} AS payment_reference,
       {_format_reference("TXN-", "order_id", 10)} AS transaction_id,
       {_format_reference("RF-", "payment_id", 8)} AS refund_reference,
       sha256('idem-' || order_id) AS idempotency_key,
       'https://qr.example/scan/' || branch_code || '/' || table_number AS qr_url
FROM payments JOIN dining_orders USING (order_id) LEFT JOIN dining_tables USING (table_id)
"""

PROPAGATE_STATUS = """
WITH implied AS (
    SELECT order_id, started_at + INTERVAL 5 MINUTE AS placed_at,
           CASE WHEN o.status = 'CANCELLED' THEN o.status WHEN s.status = 'ACTIVE' THEN 'IN_PREP'
                WHEN s.status = 'CHECKOUT_PENDING' THEN 'SERVED' ELSE 'COMPLETED' END AS stage
    FROM dining_orders o JOIN qr_sessions s USING (session_id)
), stages(stage, line_status, accepted, served, completed) AS (
    VALUES ('CANCELLED', 'VOIDED', NULL, NULL, NULL), ('IN_PREP', 'PREPARING', 3, NULL, NULL),
           ('SERVED', 'SERVED', 3, 28, NULL), ('COMPLETED', 'SERVED', 3, 28, 55)
)
SELECT order_id, order_item_id, stage AS order_status,
       if(order_item_id IS NULL, NULL, line_status) AS item_status, placed_at,
       placed_at + to_minutes(accepted) AS accepted_at, placed_at + to_minutes(served) AS served_at,
       placed_at + to_minutes(completed) AS completed_at
FROM implied JOIN stages USING (stage) LEFT JOIN order_items USING (order_id)
"""

_RETAINED_FRACTION = (
    "CASE p.status WHEN 'FAILED' THEN 0 WHEN 'PARTIALLY_REFUNDED' THEN 0.75 ELSE 1 END"
)

DERIVE_PAYMENTS = f"""
SELECT order_id, method, if(method = 'CASH', 'InternalCashDesk', provider) AS provider,
       if(method = 'CASH' OR p.status = 'FAILED', NULL, {_format_reference("TXN-", "order_id", 10)})
           AS provider_transaction_id,
       p.status, total_amount AS amount, {round_to_cents("total_amount * 0.1")} AS tip_amount,
       {round_to_cents(f"total_amount * {_RETAINED_FRACTION}")} AS captured_amount,
       if(p.status = 'FAILED', NULL,
          coalesce(completed_at, served_at, placed_at + INTERVAL 45 MINUTE)) AS paid_at
FROM dining_orders o JOIN ({ORDER_TOTALS}) USING (order_id)
JOIN (SELECT DISTINCT ON (order_id) * FROM payments ORDER BY payment_id DESC) p USING (order_id)
WHERE o.status IN ('SERVED', 'COMPLETED') AND total_amount > 0
"""

DERIVE_REFUNDS = f"""
SELECT payment_id, {_format_reference("RF-", "payment_id", 8)} AS refund_reference, kind,
       {round_to_cents("owed")} AS amount, coalesce(paid_at, {_RUN_TIME}) + INTERVAL 5 MINUTE AS processed_at
FROM (SELECT *, 'FULL' AS kind, amount AS owed FROM payments WHERE status = 'REFUNDED'
      UNION ALL
      SELECT *, 'PARTIAL', amount - captured_amount FROM payments
      WHERE status = 'PARTIALLY_REFUNDED')
WHERE owed > 0
"""


def _build_json_payload(**fields: str) -> str:
    members = (
        f"""'"{name}":' || coalesce({expr}::VARCHAR, 'null')"""
        for name, expr in fields.items()
    )
    return f"'{{' || concat_ws(',', {', '.join(members)}) || '}}'"


_ORDER_PAYLOAD = _build_json_payload(
    order_number="to_json(order_number)",
    table_id="table_id",
    status="to_json(status)",
    total_amount="total_amount",
)

ORDER_AUDIT_EVENTS = f"""
SELECT 'ORDER' AS entity_type, order_id AS entity_id, 'ORDER_PLACED' AS event_type,
       assigned_staff_id AS actor_staff_id, {_ORDER_PAYLOAD} AS event_payload,
       placed_at AS created_at
FROM dining_orders JOIN ({ORDER_TOTALS}) USING (order_id)
"""

_PAYMENT_PAYLOAD = _build_json_payload(
    order_id="order_id",
    method="to_json(method)",
    status="to_json(p.status)",
    amount="amount",
    captured_amount="captured_amount",
)

PAYMENT_AUDIT_EVENTS = f"""
SELECT 'PAYMENT' AS entity_type, payment_id AS entity_id, 'PAYMENT_' || p.status AS event_type,
       assigned_staff_id AS actor_staff_id, {_PAYMENT_PAYLOAD} AS event_payload,
       coalesce(paid_at, created_at) AS created_at
FROM payments p JOIN dining_orders USING (order_id)
"""

ISSUE_REFUNDS = f"""
SELECT * REPLACE (amount::DECIMAL(18,2) AS amount), false AS is_new FROM refunds
UNION ALL
SELECT (SELECT greatest(max(refund_id), 0) FROM refunds) + row_number() OVER (ORDER BY payment_id),
       payment_id, refund_reference, amount,
       if(kind = 'FULL', 'Guest complaint - full goodwill refund',
          'Item unavailable - partial refund'),
       if(payment_id % 5 = 0, 'PENDING', 'SUCCESS'), if(payment_id % 5 = 0, NULL, processed_at),
       {_RUN_TIME}, {_RUN_TIME}, true
FROM ({DERIVE_REFUNDS}) due
ANTI JOIN refunds USING (payment_id)
ANTI JOIN refunds r ON {fold_case_and_accents("r.refund_reference")} = {fold_case_and_accents("due.refund_reference")}
"""

MERGE_DUPLICATE_CUSTOMERS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, kind || {fold_case_and_accents("value")} AS contact
    FROM customers UNPIVOT (value FOR kind IN (email, phone))
    WHERE replace(value, ' ', '') != ''
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN contacts a ON a.customer_id = other JOIN contacts b USING (contact)
)
SELECT customer_id, surviving_customer_id, count(*) OVER guest AS accounts,
       coalesce(sum(loyalty_points) OVER guest, 0)::BIGINT AS loyalty_points,
       coalesce(sum(visits) OVER guest, 0)::BIGINT AS sessions
FROM customers
JOIN (SELECT customer_id, min(other) AS surviving_customer_id FROM reach GROUP BY 1)
    USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS visits FROM qr_sessions GROUP BY 1) USING (customer_id)
WINDOW guest AS (PARTITION BY surviving_customer_id)
"""

_ACCEPTED_ALIAS_CTES = f"WITH {', '.join(f'{table} AS (FROM accepted_{table})' for table in _PRIMARY_KEYS)}"

RESTAURANT_SETUP_JOB = _WITH_ACCEPTED + union_all(
    f"""
    SELECT '{table}' AS table_name, count(*) AS stored_rows,
           {f"(SELECT count(*) FROM {table}) - count(*)" if table in _PRIMARY_KEYS else 0} AS rejected_rows,
           {_sum_money(column) if column else "NULL"}::DECIMAL(18,2) AS control_total,
           {"count(*) FILTER (status = 'COMPLETED')" if table == "dining_orders" else "NULL"}
               ::BIGINT AS completed_orders
    FROM ({_ACCEPTED_ALIAS_CTES} FROM ({query}))
    """
    for table, query, column in [
        ("dining_tables", "FROM dining_tables", None),
        ("menu_items", "FROM menu_items", None),
        ("qr_sessions", "FROM qr_sessions", None),
        ("dining_orders", SETTLE_ORDERS, "total_amount"),
        ("order_items", PRICE_LINES, "line_total"),
        ("payments", "FROM payments", "captured_amount"),
        ("refunds", DERIVE_REFUNDS, "amount"),
        ("audit_events", union_all([ORDER_AUDIT_EVENTS, PAYMENT_AUDIT_EVENTS]), None),
    ]
)

# Row counts and control totals for each KPI view over the tables published by the setup job.
PUBLISHED_VIEW_TOTALS = _WITH_ACCEPTED + union_all(
    f"""
    SELECT '{name}' AS name, {label} AS label, count(*) AS row_count,
           {_sum_money(column)} AS control_total
    FROM ({_ACCEPTED_ALIAS_CTES} FROM ({query})) GROUP BY 2
    """
    for name, query, label, column in [
        ("daily_branch_sales", DAILY_BRANCH_SALES, "branch_code", "gross_order_value"),
        ("menu_item_performance", MENU_ITEM_PERFORMANCE, "branch_code", "gross_sales"),
        ("hourly_demand", HOURLY_DEMAND, "branch_code", "order_value"),
        ("table_turnover", TABLE_TURNOVER, "branch_code", "total_revenue"),
        ("payment_funnel", PAYMENT_FUNNEL, "method", "net_collected_amount"),
    ]
)

RESTAURANT_REPORT_JOB = union_all(
    f"""
    SELECT '{name}' AS name, count(*) AS row_count, {_sum_money(column)} AS control_total FROM ({query})
    """
    for name, query, column in [
        ("daily_branch_sales", DAILY_BRANCH_SALES, "gross_order_value"),
        ("menu_item_performance", MENU_ITEM_PERFORMANCE, "gross_sales"),
        ("hourly_demand", HOURLY_DEMAND, "order_value"),
        ("table_turnover", TABLE_TURNOVER, "total_revenue"),
        ("payment_funnel", PAYMENT_FUNNEL, "net_collected_amount"),
        ("kpi_board", KPI_BOARD, "gross_order_value"),
        ("peak_hours", PEAK_HOURS, "revenue"),
        ("reprice_shortlist", REPRICE_SHORTLIST, "gross_sales"),
        ("star_items", STAR_ITEMS, "gross_sales"),
        ("payment_reliability", PAYMENT_RELIABILITY, "net_collected"),
        ("table_productivity", TABLE_PRODUCTIVITY, "total_revenue"),
        ("repeat_customers", REPEAT_CUSTOMERS, "lifetime_value"),
        ("session_conversion", SESSION_CONVERSION, "sessions_with_order"),
    ]
)
