"""Tests for reading exports and publishing warehouse loads atomically."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col, desc, lit, spark_partition_id

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.text import MISSING_MARKERS
from tallyhouse.plans.restaurant.schema import DINING_TABLES, ORDER_TABLES, QR_SESSIONS
from tallyhouse.sources import csv_structure, files, loads, scratch
from tallyhouse.sources.export import export_tables
from tallyhouse.sources.layouts import by_id_range
from tallyhouse.sources.spec import Field, TableSpec
from tests.restaurant_rows import RUN_TIME, dining_table, line, restaurant, session
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    settings,
    collect_sorted_tuples,
    collect_tuples,
    write_crlf_csv,
    write_parquet,
)

NOTES = TableSpec.of_text("notes", "note_id note_text")

# Synthetic values that cover CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    'say "hi"',
    '"',
    "a,b",
    " padded ",
    "c:\\",
    "#1 🎬",
    "a\0b",
    "\0",
    "long" * 50_000,
]
EDGE_CASE_TEXTS += ["x\r\ny", "x\ny", "ends\r", "\r", "\n", "\r\n"]
EDGE_CASE_ROWS = [(text, text) for text in EDGE_CASE_TEXTS] + [
    ("NOTE ID", "NOTE TEXT"),
    (None, None),
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    notes_df = make_df(spark, NOTES.schema, EDGE_CASE_ROWS)
    path = str(tmp_path / "notes")
    files.write_csv(notes_df.repartition(3).toDF("NOTE ID", "NOTE TEXT"), path)
    assert_same_rows(
        collect_tuples(files.read_csv(spark, path, NOTES, ())), EDGE_CASE_ROWS
    )


def test_crlf_csv_preserves_embedded_line_breaks(spark, tmp_path):
    write_crlf_csv(tmp_path / "notes.csv", NOTES, EDGE_CASE_ROWS)
    assert_same_rows(
        collect_tuples(files.read_export(spark, str(tmp_path), NOTES)), EDGE_CASE_ROWS
    )


def test_csv_files_may_differ_in_line_ending_and_header_format(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbf Note ID ,"NOTE_TEXT"\r\n1,"x\r\ny"\r\n2,NA\r\n'
    )
    (tmp_path / "b c.csv").write_bytes(b'note_id,note text\n3,"x\r\ny"\n4,na')
    loaded_df = files.read_csv(spark, str(tmp_path), NOTES, MISSING_MARKERS)
    assert collect_sorted_tuples(loaded_df) == [
        ("1", "x\r\ny"),
        ("2", None),
        ("3", "x\r\ny"),
        ("4", "na"),
    ]


@pytest.mark.parametrize(
    "start", ["note_text,note_id", "note_id", "1,a\nnote_id,note_text"]
)
def test_invalid_header_in_any_file_fails_read(spark, tmp_path, start):
    (tmp_path / "a.csv").write_text("note_id,note_text\n1,a\n")
    (tmp_path / "b.csv").write_text(f"{start}\n2,b\n")
    with pytest.raises(files.HeaderError, match="b.csv"):
        files.read_csv(spark, str(tmp_path), NOTES, ())


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"a,b,c\r\n1,2,3\n4,5,6\n7,8,9\n", "line 2 mixes LF and CRLF"),
        (b"a,b,c\r\n1,2,3\n", "line 2 mixes LF and CRLF"),
        (b"a,b,c\n1,2,3\r\n", "line 2 mixes LF and CRLF"),
        (
            b'a,b,c\n1,"x\ny",3\n\n1,2,3,4,5\n1\n',
            "line 5 ends a record that hasn't 3 fields",
        ),
        (b'a,b,c\n1,"2,3"', "line 2 ends a record that hasn't 3 fields"),
        (b'a,b,c\n1,2,"3\n4,5,6\n', "line 3 ends the file inside a quoted value"),
        (b'a,b,c\n1,5" disk,3\n4,8" disk,6\n', "line 2 has a stray quote"),
    ],
)
def test_malformed_csv_is_rejected_before_reading_columns(
    spark, tmp_path, content, complaint
):
    (tmp_path / "t.csv").write_bytes(content)
    with pytest.raises(files.FormatError, match=f"t.csv: {complaint}"):
        files.read_export(spark, str(tmp_path), TableSpec.of_text("t", "a b c"))


def test_multiline_values_are_validated_per_block(spark, tmp_path, monkeypatch):
    # Synthetic nine-line records, followed by a different valid or malformed ending per file.
    valid_csv = b"a,b,c\n" + (b'1,"' + b'x,""y"",z\n\n' * 4 + b'",3\n') * 5
    cases = {
        valid_csv: None,
        valid_csv + b"1,2," + b"3" * 200: None,
        b"\xef\xbb\xbf" + valid_csv.replace(b"\n", b"\r\n") + b"1,2,3": None,
        valid_csv + b"1,2\n" + valid_csv: "line 47 ends a record that hasn't 3 fields",
        valid_csv
        + b'1,2,"'
        + b"x\n" * 50
        + b'",4\n': "line 97 ends a record that hasn't 3 fields",
        valid_csv
        + b'1,2,"'
        + b"x\n" * 50: "line 96 ends the file inside a quoted value",
        valid_csv + b'1,5" disk,3\n' + valid_csv: "line 47 has a stray quote",
        valid_csv + b"1,2,3\r\n" * 20: "line 47 mixes LF and CRLF record ends",
    }
    for index, content in enumerate(cases):
        (tmp_path / f"{index}.csv").write_bytes(content)
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_final_plan(df))
        return scratch.materialize(df, purpose)

    monkeypatch.setattr(csv_structure, "materialize", materialize_spy, raising=False)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "47",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_partition_conf):
        file_summary_df = csv_structure.describe_files(
            spark, str(tmp_path), ["a", "b", "c"], True
        )
        plans.append(get_final_plan(file_summary_df))
        actual = [
            (row.has_header, row.fault) for row in sorted(file_summary_df.collect())
        ]
    assert actual == [(True, error) for error in cases.values()]
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^()]*)place#", "".join(plans)
    )
    assert {re.sub(r"#\w+", "", keys) for keys in window_partition_keys} == {
        "file_path, block_start, "
    }


def test_csv_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    rows = [(str(n), f'a "{n}", b') for n in range(500)]
    lines = (f'{n},"a ""{n}"", b"' + ("\n", "\r\n")[n % 2] for n in range(500))
    (tmp_path / "notes.csv").write_bytes(
        "".join(["note_id,note_text\n", *lines]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        loaded_df = files.read_csv(spark, str(tmp_path), NOTES, (), multi_line=False)
        assert loaded_df.select(spark_partition_id()).distinct().count() > 3
        assert_same_rows(collect_tuples(loaded_df), rows)
    (tmp_path / "more.csv").write_text('note_id,note_text\n1,"x\ny"\n')
    with pytest.raises(files.FormatError, match="more.csv: line 2 .* spans lines"):
        files.read_csv(spark, str(tmp_path), NOTES, (), multi_line=False)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_cast_nulls_missing_markers_and_raises_on_invalid_text(
    spark, tmp_path, ansi
):
    prices_spec = TableSpec("prices", (Field("price", "decimal(5,2)"),))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        (tmp_path / "prices.csv").write_text("price\n1.5\nNA\n")
        assert collect_tuples(files.read_export(spark, str(tmp_path), prices_spec)) == [
            (1.5,),
            (None,),
        ]
        (tmp_path / "prices.csv").write_text("price\n1.5\ncheap\n")
        with pytest.raises(
            SparkRuntimeException, match="prices.price isn't a decimal.*: cheap"
        ):
            files.read_export(spark, str(tmp_path), prices_spec).write.parquet(
                str(tmp_path / "out")
            )


def test_read_export_applies_declared_schema_to_csv_and_parquet(spark, tmp_path):
    typed_spec = replace(NOTES, fields=(Field("note_id", "int"), Field("note_text")))
    (tmp_path / "notes.csv").write_text("Note ID,Note Text\n7,NA\n")
    assert collect_tuples(files.read_export(spark, str(tmp_path), typed_spec)) == [
        (7, "NA")
    ]

    unnormalized_spec = replace(
        NOTES, fields=(Field("Note Text"), Field("NOTE_ID", "bigint"))
    )
    write_parquet(tmp_path / "notes.parquet", unnormalized_spec, [("b", 8)])
    assert collect_tuples(files.read_export(spark, str(tmp_path), typed_spec)) == [
        (8, "b")
    ]
    with pytest.raises(files.HeaderError, match="author"):
        files.read_export(
            spark, str(tmp_path), TableSpec.of_text("notes", "note_id author")
        )


def test_materialize_writes_to_checkpoint_folder(spark):
    file, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_data_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [partial(scratch.materialize, outer_df, "copy")]
        )
        assert scoped_df.count() == 3
    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert outer_df.count() == 3


def test_checkpoint_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_load_is_visible_only_after_publish(spark, warehouse):
    first_snapshot = warehouse.replace({"a": spark.range(1), "b": spark.range(1)})
    load = warehouse.begin()
    load.write("a", spark.range(2))
    assert warehouse.latest().read("a").count() == 1
    load.publish()
    assert [warehouse.latest().read(name).count() for name in "ab"] == [2, 1]
    assert first_snapshot.read("a").count() == warehouse.at(1).read("a").count() == 1


def test_multi_file_report_preserves_order_and_exports_idempotently(
    spark, warehouse, tmp_path
):
    ranking_df = spark.range(2000).selectExpr(
        "id", "repeat(md5(string(id)), int(id % 700)) AS padding"
    )
    for _ in range(2):
        load = warehouse.begin()
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            load.write_reports({"ranking": ranking_df.orderBy(desc("id"))})
        load.write("working_table", ranking_df.limit(1))
        snapshot = load.publish()
        (folder,) = export_tables(snapshot, str(tmp_path / "out")).values()
    assert len(snapshot.read("ranking").inputFiles()) > 1
    assert collect_tuples(warehouse.latest().read("ranking"), "id") == list(
        zip(range(1999, -1, -1))
    )
    assert export_tables(snapshot, str(tmp_path / "out")) == {"ranking": folder}
    assert spark.read.parquet(folder).count() == 2000


def test_folder_is_superseded_when_no_retained_version_references_it(spark, warehouse):
    first_snapshot = warehouse.replace({"a": spark.range(1), "b": spark.range(1)})
    warehouse.replace({"a": spark.range(2)})
    (old_folder,) = first_snapshot.tables["a"].folders[""]
    assert warehouse.superseded_folders() == [f"{warehouse.root}/{old_folder}"]
    assert warehouse.superseded_folders(keep_versions=2) == []


def test_failed_write_preserves_existing_tables(spark, warehouse):
    warehouse.replace({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(5).filter(assert_true(col("id") < 3).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace({"a": spark.range(9), "b": failing_df})
    assert warehouse.latest().read("a").count() == 1
    assert warehouse.replace({"a": spark.range(4)}).version == 2


def test_concurrent_publish_fails_on_version_conflict(warehouse):
    for version in range(1, 12):
        assert warehouse.begin().publish().version == version
    slow_load = warehouse.begin()
    fast_load = warehouse.begin()
    fast_load.publish()
    with pytest.raises(FileExistsError):
        slow_load.publish()


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    load = warehouse.begin()
    load.write(
        "t", spark.range(8).withColumn("v", lit("old")), by_id_range("id", width=2)
    )
    before = load.tables["t"].folders
    updates_df = make_df(spark, "id bigint, v string", [(2, "new"), (20, "new")])
    replaced_keys_df = make_df(spark, "id bigint", [(2,), (20,), (6,), (7,)])
    load.upsert("t", updates_df, ["id"], replacing=replaced_keys_df)

    expected = [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "old"),
        (4, "old"),
        (5, "old"),
        (20, "new"),
    ]
    assert collect_sorted_tuples(load.read("t")) == expected
    after = load.tables["t"].folders
    assert [
        partition for partition in before if before[partition] == after.get(partition)
    ] == ["0", "2"]
    assert all(
        "=1/" in file
        for file in load.matching("t", spark.range(2, 3), ["id"]).inputFiles()
    )


def test_add_to_sums_accumulates_per_key_including_null(spark, warehouse):
    load = warehouse.begin()
    for rows in ([("a", 1), (None, 2)], [(None, 3), ("b", 4), ("b", 1)]):
        load.add_to_sums("t", make_df(spark, "k string, n bigint", rows), ["k"])
    assert collect_sorted_tuples(load.read("t")) == [("a", 1), ("b", 5), (None, 5)]


@pytest.mark.parametrize("small_batch", [0, 10])
def test_append_new_skips_existing_keys_for_any_batch_size(
    spark, warehouse, monkeypatch, small_batch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.SMALL_BATCH_ROWS", small_batch)
    load = warehouse.begin()
    for rows in ([("a", 1), (None, 2)], [("a", 3), (None, 4), ("b", 5), ("b", 5)], []):
        load.append_new("t", make_df(spark, "k string, n bigint", rows), ["k"], "k")
    assert collect_sorted_tuples(load.read("t")) == [
        ("a", 1),
        ("b", 5),
        ("b", 5),
        (None, 2),
    ]


def test_compaction_merges_fragmented_partitions(spark, warehouse):
    load = warehouse.begin()
    for end in (1, 2, 3, 11):
        load.append_new("t", spark.range(end), ["id"], by_id_range("id", width=10))
    load.compact(max_folders=3)
    assert [len(folders) for folders in load.tables["t"].folders.values()] == [1, 1]
    assert collect_sorted_tuples(load.read("t")) == [(number,) for number in range(11)]


def test_append_rejects_schema_mismatch(spark, warehouse):
    load = warehouse.begin()
    load.append("t", spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        load.append("t", spark.range(1).selectExpr("string(id) AS id"))


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    sessions_df = make_df(
        spark, "session_id int, started_at timestamp_ntz", [(1, None)]
    )
    filled_df = loads.apply_defaults(sessions_df, QR_SESSIONS, RUN_TIME)
    columns = ("status", "started_at", "last_activity_at", "notes")
    assert collect_tuples(filled_df, *columns) == [("ACTIVE", None, RUN_TIME, None)]
    with pytest.raises(ValueError, match="colour"):
        loads.apply_defaults(
            sessions_df.withColumn("colour", lit("red")), QR_SESSIONS, RUN_TIME
        )


def test_append_validates_constraints_against_existing_rows_and_parent_tables(
    spark, warehouse
):
    def append(spec, *rows):
        return loads.append_rows(
            warehouse, spec, make_df(spark, spec.schema, rows), RUN_TIME
        )

    append(DINING_TABLES, dining_table())
    append(QR_SESSIONS, session(1), session(2, party_size=21))
    snapshot = append(
        QR_SESSIONS,
        session(1, session_token="fresh"),
        session(3, session_token="VISIT-1"),
        session(4, table_id=9),
        session(5),
    )
    assert collect_sorted_tuples(snapshot.read("qr_sessions"), "session_id") == [
        (1,),
        (5,),
    ]
    rejected_df = snapshot.read(loads.rejected_table_name("qr_sessions"))
    assert collect_sorted_tuples(
        rejected_df, "session_id", "rejection.broken_rules"
    ) == [
        (1, ["key(session_id)"]),
        (2, ["check(party_size)"]),
        (3, ["unique(session_token)"]),
        (4, ["foreign_key(table_id)"]),
    ]


def test_reload_with_foreign_key_violation_is_not_published(spark, warehouse):
    def reload(*order_items):
        tables = restaurant(spark, order_items=order_items)
        named_tables = [(spec.name, tables[spec.name]) for spec in ORDER_TABLES]
        loads.reload_tables(warehouse, named_tables, ORDER_TABLES)

    reload(line(1))
    with pytest.raises(loads.IntegrityError, match="order_items"):
        reload(line(2), line(3, order_id=9))
    assert collect_tuples(warehouse.latest().read("order_items"), "order_item_id") == [
        (1,)
    ]
    reload(line(4))
    assert collect_tuples(warehouse.latest().read("order_items"), "order_item_id") == [
        (4,)
    ]
