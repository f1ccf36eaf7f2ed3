"""Tests for order storage in databases, catalog tables and exports, and for legacy order migration."""

import json

import pytest

from ledgerloom.jobs import orders as jobs
from ledgerloom.schemas import LEGACY_ORDER, ORDER
from ledgerloom.sources import catalog, exports, order_store, releases
from ledgerloom.sources.tables import table_path
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    START,
    make_order_fields,
    frame,
    item,
    make_order,
    write_tables,
)

EDGE_CASE_ORDERS = [
    make_order(
        2**62 + 1, "A", items=[item('"\\\n🎁'), item(None, None)], amount=0.1 + 0.2
    ),
    make_order(-1, "A ", items=[], delivery_address="", status="\u2028\r"),
    make_order(3, "", delivery_address="я" * 70_000),
]


def test_json_export_nests_items_and_overwrites_previous_export(spark, tmp_path):
    orders = frame(spark, "order_book", EDGE_CASE_ORDERS)
    for _ in range(2):
        exports.write_json_lines(orders, str(tmp_path))
    records = [
        json.loads(line)
        for part in tmp_path.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert {record["id"]: record for record in records} == {
        row["id"]: row for row in EDGE_CASE_ORDERS
    }
    assert_same_rows(exports.read_json_lines(spark, str(tmp_path), ORDER), orders)


def test_varchar_overflow_is_rejected_even_for_trailing_spaces(spark):
    table = f"{catalog.create_scratch_database(spark)}.names"
    catalog.create_table(spark, table, "id BIGINT, name VARCHAR(3)")
    valid = [(1, "🎁🎁🎁"), (2, "a"), (3, None)]
    too_long = [(4, "abc "), (5, "abcd")]
    rejected_df = catalog.append_within_limits(
        spark.createDataFrame(valid + too_long, "id bigint, name string"), table
    )
    assert_same_rows(spark.table(table), valid)
    assert_same_rows(rejected_df, too_long)


def test_add_status_column_applies_default_and_preserves_explicit_null(spark):
    table = f"{catalog.create_scratch_database(spark)}.orders"
    spark.range(1, 2).write.saveAsTable(table)
    jobs.add_status_column(spark, table)
    spark.sql(f"INSERT INTO {table} (id) VALUES (2)")
    spark.sql(f"INSERT INTO {table} VALUES (3, NULL), (4, 'отменён')")
    assert_same_rows(
        jobs.add_status_column(spark, table),
        [(1, "новый"), (2, "новый"), (3, None), (4, "отменён")],
    )


def test_merge_legacy_is_idempotent(spark, tmp_path):
    legacy_orders = [
        make_order(7, "C", items='["lamp"]'),
        make_order(2, "B", items="[]"),
        make_order(1, "A", items="[]"),
    ]
    data_dir = write_tables(
        tmp_path / "in", order_book=[make_order(5, "A")], legacy_orders=legacy_orders
    )
    source = table_path(data_dir, "order_book")
    for target in (str(tmp_path / "once"), str(tmp_path / "twice")):
        book = jobs.merge_legacy(
            spark, source, table_path(data_dir, "legacy_orders"), target
        )
        expected = [(5, "A", ["kettle"]), (6, "B", []), (7, "C", ["lamp"])]
        assert_same_rows(
            book.orders.select("id", "order_number", "items.name"), expected
        )
        assert book.last_id == 7
        source = target


def test_submit_forms_stores_trimmed_item_names_and_rejection_reasons(spark, tmp_path):
    forms = [
        make_order_fields(
            number,
            form_id=form_id,
            submitted_at=START,
            items_text=text,
            status="ignored",
        )
        for form_id, (number, text) in enumerate(
            [("B", " \n"), ("B", " lamp \nзонт"), ("B", "x"), ("B!", "x")]
        )
    ]
    data_dir = write_tables(
        tmp_path / "in",
        legacy_orders=[make_order(5, "A", items="[]")],
        order_forms=forms,
    )
    target = str(tmp_path / "out")
    jobs.submit_forms(
        spark,
        table_path(data_dir, "legacy_orders"),
        table_path(data_dir, "order_forms"),
        target,
    )
    stored_df = order_store.read_orders(spark, target, LEGACY_ORDER)
    assert_same_rows(
        stored_df.select("id", "items"), [(5, "[]"), (6, '["lamp","зонт"]')]
    )
    rejected_df = (
        releases.find(spark, target).table("refused").select("form_id", "reason")
    )
    assert_same_rows(
        rejected_df, [(0, "incomplete"), (2, "duplicate_number"), (3, "invalid")]
    )
