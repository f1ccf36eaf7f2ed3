"""Test cart processing against a pure-Python reference model, with and without session chunking."""

from random import Random
from unittest.mock import Mock

from pyspark.sql.functions import col, lit, when

from ledgerloom.functions.items import items_text, total_quantity
from ledgerloom.jobs import orders as jobs
from ledgerloom.operators import carts, long_sessions
from ledgerloom.queries import carts as queries
from ledgerloom.sources import releases
from ledgerloom.sources.tables import read_table
from tests.support import odd_rows, order_model
from tests.support.compare import assert_same_rows, check_concurrently
from tests.support.tables import action, make_order_fields, frame, read_rows, settings


def assert_matches_cart_model(spark, events, piece_size):
    expected_checkouts, expected_open_items = order_model.replay_carts(events)
    events_df = frame(spark, "cart_events", events)
    items_col = col("items")
    checkouts_df = carts.build_checkouts(events_df, piece_size)
    assert_same_rows(
        checkouts_df.select(
            "seq",
            "session_id",
            "outcome",
            items_text(items_col),
            total_quantity(items_col),
        ),
        expected_checkouts,
    )
    assert_same_rows(
        carts.with_item_positions(
            carts.apply_cart_events(events_df, piece_size=piece_size)
        ),
        expected_open_items,
    )


def test_checkouts_and_open_carts_match_reference_model(
    spark, medium_dir, odd_dir, empty_dir
):
    def check(data_dir):
        expected_checkouts, expected_open_items = order_model.replay_carts(
            read_rows(data_dir, "cart_events")
        )
        assert_same_rows(queries.checkout(spark, data_dir), expected_checkouts)
        assert_same_rows(queries.open_carts(spark, data_dir), expected_open_items)

    check_concurrently(check, [medium_dir, odd_dir, empty_dir])


def test_long_sessions_match_reference_model_across_chunks_and_arrow_batches(spark):
    def check(invalid_fraction):
        events = odd_rows.cart_events(
            Random(4), size=900, sessions=12, faulty_share=invalid_fraction
        )
        assert_matches_cart_model(spark, events, piece_size=55)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        check_concurrently(check, [0.0, 0.01, 0.2])


def test_cart_blocked_across_chunks_recovers_after_invalid_item_is_removed(spark):
    add = ("add", {"item_name": "lamp", "quantity": 1})
    submit = ("submit", make_order_fields("N", status=None))
    add_invalid = ("add", {"item_name": "crate", "quantity": 10_001})
    remove_invalid = ("remove", {"item_index": 0})
    steps = (
        [add, submit] * 5
        + [add_invalid]
        + [add, submit] * 9
        + [remove_invalid]
        + [add, submit] * 9
        + [add]
    )
    assert_matches_cart_model(
        spark,
        [action(seq, 1, op, **fields) for seq, (op, fields) in enumerate(steps)],
        piece_size=5,
    )


def test_large_cart_is_compacted_into_few_runs_for_replay(spark, monkeypatch):
    event_count = 40_000
    seq = col("id")
    empty_df = frame(spark, "cart_events", [])
    columns = {
        "seq": seq,
        "session_id": lit(1),
        "item_name": lit("lamp"),
        "item_index": (seq * 0.9).cast("int"),
    }
    events_df = spark.range(event_count).withColumns(
        columns | {"op": when(seq % 9000 == 8999, "remove").otherwise("add")}
    )
    events_df = events_df.drop("id").unionByName(empty_df, allowMissingColumns=True)
    monkeypatch.setattr(
        long_sessions, "_replay", replay_spy := Mock(wraps=long_sessions._replay)
    )
    _, expected_open_items = order_model.replay_carts(events_df.toArrow().to_pylist())
    assert sorted(
        map(
            tuple,
            carts.with_item_positions(carts.apply_cart_events(events_df)).collect(),
        )
    ) == sorted(expected_open_items)
    assert replay_spy.call_args.args[0].count() < 30


def test_placed_carts_become_valid_create_requests(spark, odd_dir, tmp_path):
    placed_df = jobs.check_out_carts(
        read_table(spark, odd_dir, "cart_events"), str(tmp_path)
    ).where("outcome = 'placed'")
    create_requests = (
        releases.find(spark, str(tmp_path)).table("create_requests").collect()
    )
    request_items = [
        (
            row.seq,
            order_model.items_text(
                order_model.parse_request_fields("create", row.body)["items"]
            ),
        )
        for row in create_requests
    ]
    assert request_items
    assert_same_rows(placed_df.select("seq", items_text(col("items"))), request_items)
