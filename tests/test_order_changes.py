"""Tests for batch order changes and serial replay against a pure-Python reference model of the service."""

from random import Random
from unittest.mock import Mock

import pytest

from ledgerloom.jobs import orders as jobs
from ledgerloom.operators.orders import changes, history, serial
from ledgerloom.operators.orders.book import OrderBook
from ledgerloom.operators.orders.reports import with_items_as_text
from ledgerloom.operators.orders.requests import ALL_OPS
from ledgerloom.queries import order_changes
from ledgerloom.sources import order_store, releases
from ledgerloom.sources.tables import table_path
from tests.support import odd_rows, order_model
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    check_concurrently,
    to_tuples,
)
from tests.support.tables import (
    make_order_fields,
    frame,
    make_order,
    read_rows,
    make_request,
    write_tables,
)


def apply_request_log(spark, stored_orders, request_log, **options):
    book = OrderBook.of(frame(spark, "order_book", stored_orders))
    return changes.apply_requests(
        book, frame(spark, "order_requests", request_log), ALL_OPS, **options
    )


def rename(seq, order_id, order_number):
    return make_request(seq, "patch", order_id, {"order_number": order_number})


def test_random_batches_match_reference_model_and_diff_reproduces_result(
    spark, as_if_large
):
    def check(seed):
        stored_orders = odd_rows.generate_stored_orders(Random(seed))
        request_log = odd_rows.requests(Random(seed))
        orders_by_id = {row["id"]: row for row in stored_orders}
        orders, last_id, responses = order_model.apply_batch(
            orders_by_id, max(orders_by_id), request_log
        )
        batch = apply_request_log(spark, stored_orders, request_log)
        updated_book = batch.after()
        assert_same_rows(batch.responses(), responses)
        assert_same_rows(
            with_items_as_text(updated_book.orders), order_model.listed(orders)
        )
        assert updated_book.last_id == last_id and all(batch.tally.values())
        replayed_df = history.apply_diff(batch.before, history.diff_batch(batch))
        assert_same_rows(replayed_df, updated_book.orders)

    check_concurrently(check, [1, 2, 3])


def test_small_batch_on_large_order_book_matches_reference_model(spark):
    request_log = odd_rows.requests(Random(4), size=200)
    stored_orders = odd_rows.generate_stored_orders(Random(4)) + [
        make_order(i, f"BULK-{i}") for i in range(100, 6000)
    ]
    _, _, responses = order_model.apply_batch(
        {row["id"]: row for row in stored_orders}, 5999, request_log
    )
    assert_same_rows(
        apply_request_log(spark, stored_orders, request_log).responses(), responses
    )


def test_read_once_preserves_results_with_null_keys_duplicates_and_empty_inputs(
    spark, as_if_large
):
    duplicate = make_order(500, "TWICE")
    edge_case_orders = [
        *odd_rows.generate_stored_orders(Random(5)),
        make_order(None, "NO-ID"),
        make_order(501, None),
        duplicate,
        duplicate,
    ]
    request_log = odd_rows.requests(Random(5), size=200) + [
        make_request(9001, "create", body=make_order_fields("NO-ID")),
        make_request(9002, "create", body=make_order_fields("TWICE")),
        make_request(9003, "patch", 501, {"status": "unnumbered"}),
        make_request(9004, "delete", None),
        rename(9005, 501, "NO-ID"),
    ]

    def check(case):
        baseline, single_scan = (
            apply_request_log(spark, *case, read_once=read_once)
            for read_once in (False, True)
        )
        assert_same_rows(single_scan.responses(), baseline.responses())
        assert_same_rows(
            with_items_as_text(single_scan.delta()),
            with_items_as_text(baseline.delta()),
        )
        assert_same_rows(
            with_items_as_text(single_scan.after().orders),
            with_items_as_text(baseline.after().orders),
        )
        assert_same_rows(
            *(
                history.diff_batch(batch).select("id", "change_type")
                for batch in (single_scan, baseline)
            )
        )

    check_concurrently(
        check,
        [(edge_case_orders, request_log), ([], request_log), (edge_case_orders, [])],
    )
    with pytest.raises(changes.RequestCountMismatchError):
        apply_request_log(
            spark, edge_case_orders, [make_request(1, "delete", 500)], read_once=True
        )


def test_order_number_conflicts_and_order_visibility_within_batch(spark):
    cases = [
        (rename(1, 1, "NEW"), "duplicate_number"),
        (make_request(2, "delete", 3), "not_found"),
        (make_request(3, "create", body=make_order_fields("NEW", amount=0)), "invalid"),
        (make_request(4, "create", body=make_order_fields("NEW")), "created"),
        (make_request(5, "create", body=make_order_fields("NEW")), "duplicate_number"),
        (make_request(6, "get", 3), "found"),
        (make_request(7, "delete", 2), "deleted"),
        (make_request(8, "delete", 2), "not_found"),
        (rename(9, 2, "FREE"), "not_found"),
        (rename(10, 1, "B"), "duplicate_number"),
        (rename(11, 1, "FREE"), "updated"),
        (rename(12, 1, "A"), "updated"),
        (rename(13, 3, "FREE"), "duplicate_number"),
    ]
    batch = apply_request_log(
        spark,
        [make_order(1, "A"), make_order(2, "B")],
        [request for request, _ in cases],
    )
    assert [row.outcome for row in batch.responses().orderBy("seq").collect()] == [
        outcome for _, outcome in cases
    ]
    updated_df = batch.after().orders.select("id", "order_number", "status")
    assert_same_rows(updated_df, [(1, "A", "новый"), (3, "NEW", "новый")])


def test_duplicate_order_id_raises_request_count_mismatch(spark):
    with pytest.raises(changes.RequestCountMismatchError):
        apply_request_log(
            spark,
            [make_order(1, "A"), make_order(1, "B")],
            [make_request(1, "delete", 1)],
        )


def test_deleted_id_is_not_reused_by_next_job(spark, tmp_path):
    request_log = [
        make_request(1, "delete", 9),
        make_request(2, "delete", 4),
        make_request(3, "create", body=make_order_fields("B")),
    ]
    tables = write_tables(
        tmp_path / "in",
        order_book=[make_order(1, "A"), make_order(9, "B")],
        order_requests=request_log,
    )
    orders_path = table_path(tables, "order_book")
    requests_path = table_path(tables, "order_requests")
    first_output = str(tmp_path / "first")
    second_output = str(tmp_path / "second")
    jobs.apply_changes(spark, orders_path, requests_path, first_output, ["delete"])
    assert to_tuples(
        releases.find(spark, first_output).table("rejected").select("seq", "reason")
    ) == [(2, "not_found")]
    for _ in range(2):
        jobs.apply_changes(
            spark, first_output, requests_path, second_output, ["create"]
        )
        book = order_store.read_book(spark, second_output)
        assert_same_rows(
            book.orders.select("id", "order_number"), [(1, "A"), (10, "B")]
        )
        assert book.last_id == 10


def test_job_rejects_overlapping_paths_and_incomplete_input(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        jobs.apply_changes(spark, str(tmp_path), str(tmp_path / "log"), str(tmp_path))
    (tmp_path / "_manifest.json").write_text('{"schemas": {"ord')
    with pytest.raises(ValueError, match="not finished"):
        order_store.read_book(spark, str(tmp_path))


def test_status_history_matches_sql_when_hot_key_is_split(spark, odd_dir, as_if_large):
    assert_matches_sql(
        order_changes.status_history(spark, odd_dir),
        order_changes.STATUS_HISTORY_SQL,
        odd_dir,
    )


def assert_matches_serial_model(spark, stored_orders, request_log, **options):
    actual_df = serial.compute_serial_outcomes(
        frame(spark, "order_book", stored_orders),
        frame(spark, "order_requests", request_log),
        **options,
    )
    assert_same_rows(actual_df, order_model.serial_outcomes(stored_orders, request_log))


def test_serial_replay_matches_reference_model(spark, medium_dir, odd_dir, empty_dir):
    def check(tables):
        expected = order_model.serial_outcomes(
            read_rows(tables, "order_book"), read_rows(tables, "order_requests")
        )
        assert_same_rows(order_changes.serial_replay(spark, tables), expected)

    check_concurrently(check, [medium_dir, odd_dir, empty_dir])


def generate_order_number_conflicts(rng, tables, turns):
    """Generate orders and requests for independent groups of four orders contending for six order numbers.

    ``tables`` is the number of groups and ``turns`` is the average number of requests per group.
    """
    stored_orders = [
        make_order(10 * group + i, f"T{group}-{i}")
        for group in range(tables)
        for i in range(4)
    ]
    request_log = []
    for seq in range(tables * turns):
        group = rng.randrange(tables)
        order_id = 10 * group + rng.randrange(4)
        order_number = f"T{group}-{rng.randrange(6)}"
        create = make_request(seq, "create", body=make_order_fields(order_number))
        delete = make_request(seq, "delete", order_id)
        candidates = [
            rename(seq, order_id, order_number),
            make_request(seq, "patch", order_id, {}),
            create,
            delete,
        ]
        request_log += rng.choices(candidates, [85, 7, 4, 4])
    return stored_orders, request_log


def test_serial_replay_handles_high_contention_and_long_dependency_chain(spark):
    stored_orders, request_log = generate_order_number_conflicts(
        Random(1), tables=150, turns=40
    )
    chain_ids = range(10_000, 12_000)
    stored_orders += [make_order(order_id, f"L{order_id}") for order_id in chain_ids]
    request_log += [
        rename(order_id, order_id, f"L{order_id - 1}") for order_id in chain_ids
    ]
    assert_matches_serial_model(spark, stored_orders, request_log)


def test_serial_replay_chunks_oversized_conflict_groups_and_prunes_resolved_claims(
    spark, monkeypatch
):
    monkeypatch.setattr(
        serial, "_grant_unopposed", grant_spy := Mock(wraps=serial._grant_unopposed)
    )
    assert_matches_serial_model(
        spark,
        *generate_order_number_conflicts(Random(2), tables=60, turns=25),
        claims_at_once=12,
    )
    first_count, *_, last_count = (
        call.args[0].count() for call in grant_spy.call_args_list
    )
    assert last_count < first_count / 3


def test_serial_replay_resolves_repeated_noop_renames_in_few_passes(spark, monkeypatch):
    conflicting_creates = {
        seq: make_request(seq, "create", body=make_order_fields("A"))
        for seq in range(5, 1000, 50)
    }
    renames = {
        300: rename(300, 1, "B"),
        900: rename(900, 1, "C"),
        901: rename(901, 2, "A"),
    }
    request_log = [
        (conflicting_creates | renames).get(seq, rename(seq, 1, "A"))
        for seq in range(1000)
    ]
    replay_spy = Mock(wraps=serial._play_out)
    monkeypatch.setattr(serial, "_play_out", replay_spy)
    assert_matches_serial_model(
        spark, [make_order(1, "A"), make_order(2, "B")], request_log, claims_at_once=10
    )
    assert replay_spy.call_count <= 3
