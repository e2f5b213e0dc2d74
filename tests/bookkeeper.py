"""A row-by-row reference implementation of the ledger, used to verify the set-based replay."""

import random
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.plans.restaurant.replay import LINE_VALUE_COLUMNS, PAYMENT_VALUE_COLUMNS
from tests import restaurant_rows as make
from tests.support import assert_same_rows, collect_tuples

COMPARED_COLUMNS = {
    "order_items": (
        "order_item_id",
        *LINE_VALUE_COLUMNS,
        "line_total",
        "special_request",
        "created_at",
    ),
    "payments": (
        "payment_id",
        *PAYMENT_VALUE_COLUMNS,
        "idempotency_key",
        "created_at",
        "updated_at",
    ),
    "dining_orders": (
        "order_id",
        "status",
        "completed_at",
        "total_amount",
        "paid_amount",
        "version_no",
    ),
}


def round_to_cents(amount):
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


class ReferenceLedger:
    def __init__(self, tables, change_log):
        self.prices = {
            item["item_id"]: item["base_price"] for item in tables["menu_items"]
        }
        self.seating = {table["table_id"]: table for table in tables["dining_tables"]}
        self.orders = {
            o["order_id"]: {**o, "version_no": 1} for o in tables["dining_orders"]
        }
        self.payments = {
            payment["payment_id"]: payment for payment in tables["payments"]
        }
        self.lines = {}
        for line in tables["order_items"]:
            self.save_line(line["order_item_id"], line, line["created_at"])
            self.raise_version(line["order_id"])
        for order_id in self.orders:
            self.settle(order_id, make.RUN_TIME)
        for _, change in sorted(
            {change["seq"]: change for change in change_log}.items()
        ):
            self.apply(change)
        for order_id, order in self.orders.items():
            order.update(
                total_amount=self.total(order_id), paid_amount=self.paid(order_id)
            )

    def assert_agrees_with(self, snapshot):
        tables = {
            "order_items": self.lines,
            "payments": self.payments,
            "dining_orders": self.orders,
        }
        for name, columns in COMPARED_COLUMNS.items():
            expected = [tuple(map(row.get, columns)) for row in tables[name].values()]
            assert_same_rows(collect_tuples(snapshot.read(name), *columns), expected)

    def apply(self, change):
        key = change["entity_id"]
        time = change["changed_at"]
        is_delete = change["op"] == "DELETE"
        if change["entity_type"] == "ORDER_ITEM":
            if is_delete:
                self.lines.pop(key, None)
            else:
                values = {name: change.get(name) for name in LINE_VALUE_COLUMNS}
                self.save_line(key, {**values, "item_status": change["status"]}, time)
            self.raise_version(change["order_id"])
        elif change["entity_type"] == "PAYMENT":
            if is_delete:
                self.payments.pop(key, None)
            else:
                self.save_payment(
                    key,
                    {name: change.get(name) for name in PAYMENT_VALUE_COLUMNS},
                    time,
                )
            self.settle(change["order_id"], time)

    def save_line(self, key, values, time):
        existing = self.lines.get(key)
        line = {**(existing or {"order_item_id": key, "created_at": time}), **values}
        defaults = {
            "unit_price": self.prices.get(line["menu_item_id"]),
            "tax_rate": self.table_of(line["order_id"]).get("tax_rate"),
        }
        for name, value in defaults.items():
            if line[name] is None:
                line[name] = (existing[name] or 0) if existing else value
        line["subtotal"] = (line["unit_price"] or 0) * (line["quantity"] or 0)
        line["line_total"] = line["subtotal"] + round_to_cents(
            line["subtotal"] * (line["tax_rate"] or 0)
        )
        self.lines[key] = line

    def save_payment(self, key, values, time):
        existing = self.payments.get(key, {"payment_id": key, "created_at": time})
        if {**existing, **values} != existing:
            self.payments[key] = {**existing, **values, "updated_at": time}

    def raise_version(self, order_id):
        if order_id in self.orders:
            self.orders[order_id]["version_no"] += 1

    def settle(self, order_id, time):
        order = self.orders.get(order_id)
        if order and 0 < self.total(order_id) <= self.paid(order_id):
            order["completed_at"] = order["completed_at"] or time
            if order["status"] != "CANCELLED":
                order["status"] = "COMPLETED"

    def table_of(self, order_id):
        return self.seating.get(self.orders.get(order_id, {}).get("table_id"), {})

    def total(self, order_id):
        billable_lines = [
            line
            for line in self.lines.values()
            if line["order_id"] == order_id and line["item_status"] != "VOIDED"
        ]
        rate = self.table_of(order_id).get("service_charge_rate", 0)
        service_charge = round_to_cents(
            sum(line["subtotal"] for line in billable_lines) * rate
        )
        gross = sum(line["line_total"] for line in billable_lines) + service_charge
        return max(gross - self.orders[order_id]["discount_amount"], 0)

    def paid(self, order_id):
        return sum(
            (payment["captured_amount"] or 0) + (payment["tip_amount"] or 0)
            for payment in self.payments.values()
            if payment["order_id"] == order_id
            and payment["status"] in ("CAPTURED", "PARTIALLY_REFUNDED", "REFUNDED")
        )


def random_ledger(seed, writes=600):
    """Generate random tables and a shuffled change log.

    The log includes duplicates, rows moved between orders, nulls, orphaned rows and one hot key.
    """
    rng = random.Random(seed)

    def random_id(max_id):
        return rng.choice([1, rng.randint(1, max_id), rng.randint(1, max_id)])

    def random_amount(max_amount):
        return Decimal(rng.randint(0, max_amount * 100)) / 100

    def random_line_values():
        return {
            "menu_item_id": rng.randint(1, 4),
            "quantity": rng.choice([1, 1, 2, 3, -1]),
            "unit_price": rng.choice([None, None, Decimal(0), random_amount(20)]),
            "tax_rate": rng.choice([None, None, Decimal("0.0825")]),
        }

    def random_change(seq):
        entity_type = rng.choice(["ORDER_ITEM"] * 5 + ["PAYMENT"] * 5 + ["payment"])
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        if op == "DELETE" and rng.random() < 0.5:
            values = {}
        elif entity_type == "ORDER_ITEM":
            status = rng.choice(["SERVED", "VOIDED", None])
            quantity = rng.choice([None, 1, 2])
            values = {**random_line_values(), "status": status, "quantity": quantity}
        else:
            values = {
                "status": rng.choice(
                    ["CAPTURED", "CAPTURED", "REFUNDED", "FAILED", None]
                ),
                "captured_amount": rng.choice(
                    [None, Decimal(15), Decimal(15), random_amount(60)]
                ),
                "tip_amount": rng.choice([None, Decimal(2)]),
            }
        return make.change(
            seq, entity_type, op, random_id(120), random_id(64), **values
        )

    tables = make.restaurant_rows(
        dining_tables=[
            make.dining_table(1),
            make.dining_table(2, tax_rate=Decimal("0.15")),
        ],
        menu_items=[make.menu_item(n, base_price=random_amount(20)) for n in (1, 2, 3)],
        dining_orders=[
            make.order(
                n,
                table_id=rng.randint(1, 3),
                status=rng.choice(["SERVED", "SERVED", "CANCELLED"]),
                placed_at=make.NOON.replace(month=n % 4 + 1, day=n % 3 + 1),
                discount_amount=rng.choice([Decimal(0), random_amount(10)]),
            )
            for n in range(1, 61)
        ],
        order_items=[
            make.line(
                n,
                order_id=random_id(64),
                special_request="no salt",
                **random_line_values()
            )
            for n in range(1, 101)
        ],
        payments=[
            make.payment(n, random_amount(40), order_id=random_id(64))
            for n in range(1, 41)
        ],
    )
    change_log = [random_change(seq) for seq in range(1, writes + 1)]
    change_log += rng.sample(change_log, writes // 10)
    rng.shuffle(change_log)
    return tables, change_log
