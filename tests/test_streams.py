"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.restaurant import schema
from tallyhouse.plans.viewing.schema import WATCH_HISTORY
from tallyhouse.sources.spec import TableSpec
from tallyhouse.streaming import hourly_demand, payment_intake, watch_intake
from tallyhouse.streaming.ledger_upkeep import start_ledger_maintenance
from tallyhouse.streaming.runner import start_incremental_load, read_stream
from tests import restaurant_rows as make
from tests.bookkeeper import ReferenceLedger, random_ledger
from tests.support import (
    get_final_plan,
    make_df,
    count_rows_written,
    settings,
    collect_sorted_tuples,
    collect_tuples,
    write_parquet,
)


class FileStreamFixture:
    """Manage the input and checkpoint folders for a file-source streaming test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count()
        self.restart = str(root / "restart")

    def deliver(self, spec, *rows):
        write_parquet(
            self.root / spec.name / f"{next(self.numbers)}.parquet", spec, rows
        )

    def stream(self, spec):
        return read_stream(
            self.spark, str(self.root / spec.name), spec, files_per_batch=1
        )

    def forget_last_commit(self):
        """Simulate a crash between publishing a batch and committing it to the checkpoint."""
        commits_dir = self.root / "restart" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFixture(spark, tmp_path / "feed")


def test_batch_is_applied_exactly_once_across_failures(warehouse, feed):
    words_spec = TableSpec.of_text("words", "word")

    def append(load, batch_df):
        load.append("words", batch_df)

    def append_and_fail(load, batch_df):
        append(load, batch_df)
        raise OSError("made-up failure before publishing")

    def run_stream(apply_batch):
        start_incremental_load(
            warehouse, feed.stream(words_spec), apply_batch, feed.restart
        ).awaitTermination()

    feed.deliver(words_spec, ("a",))
    run_stream(append)
    feed.forget_last_commit()
    feed.deliver(words_spec, ("b",))
    with pytest.raises(StreamingQueryException):
        run_stream(append_and_fail)
    assert collect_tuples(warehouse.latest().read("words")) == [("a",)]
    run_stream(append)
    assert collect_sorted_tuples(warehouse.latest().read("words")) == [("a",), ("b",)]


def test_ledger_maintenance_resumes_and_matches_reference_ledger(
    spark, warehouse, feed, tmp_path
):
    tables, change_log = random_ledger(seed=5)
    exports_dir = make.export_restaurant(tmp_path / "exports", **tables)
    folders = (
        exports_dir,
        str(feed.root / "ledger_changes"),
        warehouse.root,
        feed.restart,
    )
    for start, end in [(0, 300), (250, None)]:
        feed.deliver(schema.LEDGER_CHANGES, *change_log[start:end])
        start_ledger_maintenance(spark, *folders, make.RUN_TIME).awaitTermination()
        ReferenceLedger(tables, change_log[:end]).assert_agrees_with(warehouse.latest())
        feed.forget_last_commit()


def test_late_original_payment_replaces_accepted_retry(warehouse, feed):
    def ingest(*payments):
        feed.deliver(
            schema.PAYMENTS, *(make.payment(n, idempotency_key=k) for n, k in payments)
        )
        stream = feed.stream(schema.PAYMENTS)
        payment_intake.start_payment_ingestion(
            warehouse, stream, feed.restart
        ).awaitTermination()
        accepted_df = warehouse.latest().read(payment_intake.ACCEPTED_PAYMENTS)
        return collect_sorted_tuples(accepted_df, "payment_id", "idempotency_key")

    assert ingest((5, "CLÉ"), (6, "cle"), (7, None), (8, "b")) == [(5, "CLÉ"), (8, "b")]
    accepted_rows = ingest((2, "cle"), (3, "cle "), (6, "cle"), (8, "b"), (9, "B"))
    assert accepted_rows == [(2, "cle"), (3, "cle "), (8, "b")]
    rejected_rows = collect_sorted_tuples(
        warehouse.latest().read(payment_intake.REJECTED_PAYMENTS),
        "payment_id",
        "reason",
    )
    assert rejected_rows == [(5, "retry"), (6, "retry"), (7, "no_key"), (9, "retry")]


def test_new_keys_are_appended_and_index_lookup_is_pruned(spark, warehouse):
    def ingest(payment_ids):
        load = warehouse.begin()
        batch_df = make_df(
            spark, schema.PAYMENTS.schema, map(make.payment, payment_ids)
        )
        payment_intake.admit_payments(load, batch_df)
        return load.publish()

    before = ingest(range(300))
    after = ingest([7, 300, 301])
    assert count_rows_written(before, after, payment_intake.ACCEPTED_PAYMENTS) == 2
    assert count_rows_written(before, after, payment_intake.KEY_INDEX) == 2
    retry_df = after.read(payment_intake.ACCEPTED_PAYMENTS).filter("payment_id = 7")
    scanned_rows = collect_tuples(
        payment_intake.prune_key_index(after, retry_df), "payment_id"
    )
    assert (7,) in scanned_rows and len(scanned_rows) < 30


def test_order_is_counted_once_whether_it_arrives_before_or_after_its_session(
    spark, warehouse, feed
):
    dining_tables_df = make.restaurant(spark)["dining_tables"]

    def ingest(sessions, orders):
        feed.deliver(schema.QR_SESSIONS, *sessions)
        feed.deliver(
            schema.DINING_ORDERS, *(make.order(n, session_id=s) for n, s in orders)
        )
        streams = feed.stream(schema.QR_SESSIONS), feed.stream(schema.DINING_ORDERS)
        query = hourly_demand.start_hourly_demand(
            warehouse, *streams, dining_tables_df, feed.restart
        )
        query.awaitTermination()
        return collect_tuples(warehouse.latest().read(hourly_demand.HOURLY_DEMAND))

    noon_key = ("B1", make.NOON.date(), 12)
    first_sessions = [make.session(1), make.session(3, table_id=9)]
    assert ingest(first_sessions, [(1, 1), (2, 2), (3, 3), (4, 8)]) == [
        (*noon_key, 1, 0, 1)
    ]
    second_sessions = [make.session(1), make.session(2, status="ACTIVE")]
    assert ingest(second_sessions, [(1, 1), (5, 1), (6, 2)]) == [(*noon_key, 2, 1, 4)]


def test_watch_ingestion_deduplicates_only_identical_raw_rows(warehouse, feed):
    dated_row = {
        "session_id": "s",
        "watch_date": "1/2/2024",
        "watch_duration_minutes": "10.25",
    }
    invalid_date_row = {"session_id": "t", "watch_date": "soon"}
    feed.deliver(WATCH_HISTORY, dated_row, dated_row, invalid_date_row)
    feed.deliver(
        WATCH_HISTORY,
        dated_row,
        {**dated_row, "session_id": "s "},
        {**invalid_date_row, "action": ""},
    )
    feed.deliver(WATCH_HISTORY, invalid_date_row)
    query = watch_intake.start_watch_ingestion(
        warehouse, feed.stream(WATCH_HISTORY), feed.restart
    )
    query.awaitTermination()

    snapshot = warehouse.latest()
    assert snapshot.version == 3
    assert snapshot.read(WATCH_HISTORY.name).count() == 4
    assert collect_sorted_tuples(snapshot.read(watch_intake.DAILY_WATCH_TIME)) == [
        (date(2024, 1, 2), "Unknown", 2, Decimal("20.60")),
        (None, "Unknown", 2, 0),
    ]


def test_large_batch_drops_duplicates_and_existing_rows_in_one_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.sources.warehouse.SMALL_BATCH_ROWS", 10, raising=False
    )
    load, plans = warehouse.begin(), []
    original_append = load.append

    def append_spy(name, df, *layout):
        plans.append(get_final_plan(df))
        return original_append(name, df, *layout)

    def ingest(session_numbers):
        rows = [
            {"session_id": f"s{n}", "watch_date": ("1/2/2024", None)[n % 2]}
            for n in session_numbers
        ]
        watch_intake.take_in_sessions(
            load, make_df(spark, WATCH_HISTORY.schema, rows), "watch_date"
        )

    ingest([*range(20), 0, 1])
    monkeypatch.setattr(load, "append", append_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingest([*range(10, 40), *range(15, 25)])

    # Expect one shuffle for the batch and one for the stored fingerprints.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]
    stored_rows = collect_sorted_tuples(load.read(WATCH_HISTORY.name), "session_id")
    assert stored_rows == sorted((f"s{n}",) for n in range(40))
    daily_counts = collect_sorted_tuples(
        load.read(watch_intake.DAILY_WATCH_TIME), "watch_date", "session_rows"
    )
    assert daily_counts == [(date(2024, 1, 2), 20), (None, 20)]
