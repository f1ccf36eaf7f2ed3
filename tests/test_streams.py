"""Streams lose and repeat nothing when they are stopped, also between storing a batch and committing it."""

import os
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from ledgerloom import filesystem
from ledgerloom.operators.carts import with_item_positions
from ledgerloom.operators.orders.book import OrderBook
from ledgerloom.operators.orders.reports import with_items_as_text
from ledgerloom.queries import order_changes
from ledgerloom.queries.payment_streams import (
    MONITORED_HOURS_SQL,
    OUTLIER_ALERTS_SQL,
    WATCHED_RECIPIENTS_SQL,
)
from ledgerloom.queries.queues import HOURLY_TRAFFIC_SQL, ROUTED_MESSAGES_SQL
from ledgerloom.schemas import LOADED_PAYMENT, MESSAGE, ORDER_REQUEST
from ledgerloom.sources import order_store
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.streaming import carts, feeds, orders, payments, queues
from ledgerloom.streaming.sinks import KeyedTable
from tests.support import order_model
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    check_concurrently,
    to_tuples,
)
from tests.support.tables import (
    HEADER,
    make_order_fields,
    delete_last_commit,
    frame,
    make_order,
    read_rows,
    make_request,
    write_tables,
)

TOP_WATCHED_SQL = (
    f"{WATCHED_RECIPIENTS_SQL} ORDER BY total_received DESC NULLS LAST LIMIT 10"
)


def replay_with_redelivery(table, by, folder, job):
    """Replay a table in three instalments, of which the first two are each delivered twice, and return the target."""
    target = folder / "target"
    for number, part in enumerate(feeds.split_by_range(table, by, parts=3)):
        if number:
            delete_last_commit(target)
        feeds.replay(
            [part], str(folder / "feed"), lambda stream: job(stream, str(target))
        )
    return str(target)


def test_payment_streams_survive_repeated_batches(spark, small_dir, tmp_path):
    results = {
        payments.monitor_fraud: (
            lambda at: payments.hourly_fraud_table(spark, at).read(),
            MONITORED_HOURS_SQL,
        ),
        payments.alert_on_outliers: (
            lambda at: payments.read_alerts(spark, at),
            OUTLIER_ALERTS_SQL,
        ),
        payments.watch_recipients: (
            lambda at: payments.watch_list(spark, at),
            TOP_WATCHED_SQL,
        ),
    }

    def check(job):
        result, sql = results[job]
        loads = read_table(spark, small_dir, "transactions")
        assert_matches_sql(
            result(
                replay_with_redelivery(loads, "load_day", tmp_path / job.__name__, job)
            ),
            sql,
            small_dir,
        )

    check_concurrently(check, results)


def test_a_stream_that_runs_for_many_batches_compacts_its_table_and_leaves_no_scratch(
    spark, small_dir, tmp_path
):
    feed = str(tmp_path / "feed")
    target = str(tmp_path / "target")
    scratch = tmp_path / "scratch"
    read_table(spark, small_dir, "transactions").repartition(
        KeyedTable.rewrite_every + 2
    ).write.parquet(feed)
    file_by_file = (
        spark.readStream.option("maxFilesPerTrigger", 1)
        .schema(LOADED_PAYMENT)
        .parquet(feed)
    )
    with patch("ledgerloom.plans.scratch.shared_folder", return_value=str(scratch)):
        feeds.run_available_now(payments.monitor_fraud(file_by_file, target))
    assert_matches_sql(
        payments.hourly_fraud_table(spark, target).read(),
        MONITORED_HOURS_SQL,
        small_dir,
    )
    assert list(scratch.iterdir()) == []


def test_each_landed_file_is_ingested_once_however_old_it_and_its_hours_are(
    spark, tmp_path
):
    folder = tmp_path / "landing"
    target = tmp_path / "target"
    folder.mkdir()
    (folder / "first.txt").write_text(f"{HEADER}\n1\tA\n2\tA\n")
    feeds.run_available_now(payments.ingest_files(spark, str(folder), str(target)))
    delete_last_commit(target)
    (folder / "second.csv").write_text("step,type\n1,B\n1,B\n")
    os.utime(folder / "second.csv", (1e9, 1e9))
    for _ in range(2):
        feeds.run_available_now(payments.ingest_files(spark, str(folder), str(target)))
    table = payments.read_ingested_payments(spark, str(target))
    assert_same_rows(
        table.select("step", "type"), [(1, "A"), (2, "A"), (1, "B"), (1, "B")]
    )


def test_queue_streams_survive_repeated_batches_without_broadcasts(
    spark, odd_dir, tmp_path, as_if_large
):
    messages = read_table(spark, odd_dir, "queue_messages")
    declared = read_table(spark, odd_dir, "declared_queues")

    def run(job, known):
        return replay_with_redelivery(
            messages,
            "seq",
            tmp_path / job.__name__,
            lambda feed, at: job(feed, known, at),
        )

    store = run(queues.route, table_path(odd_dir, "declared_queues"))
    assert_matches_sql(
        queues.read_stored_messages(spark, store), ROUTED_MESSAGES_SQL, odd_dir
    )
    traffic = queues.hourly_traffic_table(
        spark, run(queues.count_traffic, declared)
    ).read()
    assert_matches_sql(traffic, HOURLY_TRAFFIC_SQL, odd_dir)


def test_a_message_is_delivered_and_counted_once_however_late_it_is_repeated(
    spark, tmp_path
):
    feed, store, inbox, traffic = (
        str(tmp_path / name) for name in ("feed", "store", "inbox", "traffic")
    )
    declared = frame(
        spark,
        "declared_queues",
        [{"queue_name": name, "durable": True} for name in ("jobs", "Jobs")],
    )
    queues.declare_queues(declared, registry := str(tmp_path / "registry"))

    def publish_and_consume(*sent):
        rows = frame(
            spark,
            "queue_messages",
            [{"seq": seq, "routing_key": key, "payload": "я"} for seq, key in sent],
        )
        feeds.replay(
            [rows], feed, lambda messages: queues.route(messages, registry, store)
        )
        feeds.run_available_now(
            queues.count_traffic(
                feeds.read_feed(spark, feed, MESSAGE), declared, traffic
            )
        )
        feeds.run_available_now(queues.consume(spark, store, "jobs", inbox))
        return sorted(
            row.seq for row in queues.read_delivered_messages(spark, inbox).collect()
        )

    assert publish_and_consume((9, "undeclared")) == []
    assert publish_and_consume((5, "jobs"), (5, "jobs"), (6, "jobs"), (7, "Jobs")) == [
        5,
        6,
    ]
    delete_last_commit(tmp_path / "inbox")
    assert publish_and_consume((5, "jobs"), (1, "jobs")) == [1, 5, 6]
    assert publish_and_consume() == [1, 5, 6]
    assert queues.read_stored_messages(spark, store).count() == 6
    assert_same_rows(
        queues.hourly_traffic_table(spark, traffic).read(),
        [("jobs", None, 3, 6), ("Jobs", None, 1, 2)],
    )


def test_carts_survive_repeated_batches(spark, odd_dir, tmp_path):
    target = replay_with_redelivery(
        read_table(spark, odd_dir, "cart_events"), "seq", tmp_path, carts.follow_carts
    )
    _, left = order_model.replay_carts(read_rows(odd_dir, "cart_events"))
    assert_same_rows(
        with_item_positions(carts.open_carts_table(spark, target).read()), left
    )


def expected_statistics(books):
    totals = defaultdict(list)
    for batch_no, book in books.items():
        for row in book.values():
            units = sum(entry["quantity"] or 0 for entry in row["items"] if entry)
            totals[batch_no, row["status"]].append((1, row["amount"], units))
    return [(*key, *map(sum, zip(*rows))) for key, rows in totals.items()]


def test_the_order_streams_match_the_model(spark, small_dir, odd_dir, empty_dir):
    def check(case):
        query, tables = case
        books = order_model.books_by_batch(
            read_rows(tables, "order_book"), read_rows(tables, "order_requests")
        )
        final = order_model.listed(books[max(books)] if books else {})
        assert_same_rows(
            query(spark, tables),
            (
                final
                if query is order_changes.changes_stream
                else expected_statistics(books)
            ),
        )

    streams = (order_changes.changes_stream, order_changes.dashboard_stream)
    check_concurrently(
        check,
        [
            (query, tables)
            for tables in (small_dir, odd_dir, empty_dir)
            for query in streams
        ],
    )


def test_readers_keep_the_last_whole_book_while_the_order_stream_is_down(
    spark, tmp_path
):
    log = [
        make_request(5, "delete", 2, batch_no=1),
        make_request(6, "create", body=make_order_fields("B"), batch_no=1),
        make_request(1, "create", body=make_order_fields("B"), batch_no=2),
    ]
    tables = write_tables(
        tmp_path / "in",
        order_book=[make_order(1, "A"), make_order(2, "B")],
        order_requests=log,
    )
    start = table_path(tables, "order_book")
    target = str(tmp_path / "target")
    feed = feeds.read_feed(spark, table_path(tables, "order_requests"), ORDER_REQUEST)
    write_text = filesystem.write_text

    def stop_before_the_second_book_is_complete(session, path, text):
        if '"batch_no": 2' in text:
            raise OSError("made-up outage")
        write_text(session, path, text)

    outage = patch.object(
        filesystem, "write_text", stop_before_the_second_book_is_complete
    )
    with outage, pytest.raises(StreamingQueryException, match="made-up outage"):
        feeds.run_available_now(orders.process_request_stream(feed, start, target))
    assert to_tuples(
        orders.read_current_book(spark, start, target).orders.select("id")
    ) == [(1,)]

    feeds.run_available_now(orders.process_request_stream(feed, start, target))
    book = orders.read_current_book(spark, start, target)
    assert_same_rows(book.orders.select("id", "order_number"), [(1, "A"), (3, "B")])
    assert to_tuples(
        orders.read_rejected_requests(spark, target).select("seq", "reason")
    ) == [(6, "duplicate_number")]


def test_the_order_stream_does_not_depend_on_how_or_when_a_delivery_arrives(
    spark, tmp_path
):
    delete = make_request(5, "delete", 2)
    create = make_request(6, "create", body=make_order_fields("B"))
    arrivals = [
        [delete],
        [
            create,
            delete,
            make_request(7, "create", body=make_order_fields("C"), batch_no=2),
        ],
        [make_request(9, "patch", 100, {"status": "first new"}, batch_no=3)],
        [make_request(8, "create", body=make_order_fields("LATE"))],
    ]
    stored = [
        make_order(2, "B"),
        *(make_order(number, f"N{number}") for number in range(3, 100)),
    ]
    start = table_path(write_tables(tmp_path / "in", order_book=stored), "order_book")
    target = tmp_path / "target"

    def follow(feed):
        return orders.process_request_stream(
            feed, start, str(target), with_statistics=True, rewrite_every=1
        )

    for count, arrived in enumerate(arrivals, 1):
        feeds.replay(
            [frame(spark, "order_requests", arrived)], str(tmp_path / "feed"), follow
        )
        delete_last_commit(target)
        books = order_model.books_by_batch(stored, sum(arrivals[:count], []))
        book = orders.read_current_book(spark, start, str(target))
        assert_same_rows(
            with_items_as_text(book.orders), order_model.listed(books[max(books)])
        )
        assert_same_rows(
            orders.read_statistics_history(spark, str(target)),
            expected_statistics(books),
        )
    assert to_tuples(
        orders.read_rejected_requests(spark, str(target)).select("seq", "reason")
    ) == [(6, "duplicate_number")]
    assert [
        release.table("changes").count()
        for release in orders.list_applied_batches(spark, str(target))
    ] == [2, 1, 1]
    assert len(list(target.rglob("orders"))) == 2


def with_read_counter(rows, key):
    """The same rows, and an accumulator of how many of them have been read."""
    reads = rows.sparkSession.sparkContext.accumulator(0)

    def seen(_):
        reads.add(1)
        return True

    return (
        rows.where(udf(seen, "boolean", useArrow=False).asNondeterministic()(key)),
        reads,
    )


@pytest.mark.parametrize(("with_statistics", "passes"), [(False, 1), (True, 2)])
def test_a_delivery_reads_the_book_once_and_once_more_for_statistics(
    spark, tmp_path, with_statistics, passes
):
    stored = [make_order(number, f"N{number}") for number in range(1, 11)]
    log = [
        make_request(1, "create", body=make_order_fields("NEW")),
        make_request(2, "patch", 1, {"order_number": "N2"}),
        make_request(3, "patch", 3, {"amount": 7.5}),
        make_request(4, "delete", 4),
    ]
    counted, reads = with_read_counter(frame(spark, "order_book", stored), "id")
    feed = str(tmp_path / "feed")
    target = str(tmp_path / "target")
    with patch.object(order_store, "read_book", return_value=OrderBook(counted, 10)):
        arrived = [frame(spark, "order_requests", log)]
        feeds.replay(
            arrived,
            feed,
            lambda stream: orders.process_request_stream(
                stream, "unused", target, with_statistics
            ),
        )
    assert reads.value == passes * len(stored)
    assert to_tuples(
        orders.read_rejected_requests(spark, target).select("seq", "reason")
    ) == [(2, "duplicate_number")]


def test_a_backlog_of_deliveries_is_read_from_the_stream_once(spark, tmp_path):
    twice = make_request(1, "patch", 1, {"status": "sent"})
    log = [
        twice,
        twice,
        make_request(2, "delete", None, batch_no=2),
        make_request(3, "create", body=None, batch_no=3),
    ]
    tables = write_tables(
        tmp_path / "in", order_book=[make_order(1, "A")], order_requests=log
    )
    start = table_path(tables, "order_book")
    target = str(tmp_path / "target")
    feed, reads = with_read_counter(
        feeds.read_feed(spark, table_path(tables, "order_requests"), ORDER_REQUEST),
        "seq",
    )
    feeds.run_available_now(orders.process_request_stream(feed, start, target))
    assert reads.value == len(log)
    assert to_tuples(
        orders.read_current_book(spark, start, target).orders.select("id", "status")
    ) == [(1, "sent")]
    rejected = orders.read_rejected_requests(spark, target).select("seq", "reason")
    assert_same_rows(rejected, [(2, "not_found"), (3, "invalid")])


def test_a_keyed_table_reads_the_same_before_and_after_it_is_rewritten(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], keep="value > 0", rewrite_every=3
    )
    expected = {}
    batches = [
        {"a": 1, None: 1},
        {None: 2, "b": 2},
        {"a": 0, None: 3},
        {"b": 0},
        {"a": 5},
        {"c": 6},
        {"a": 0},
    ]
    for batch_id, changed in enumerate(batches):
        table.upsert(spark.createDataFrame(list(changed.items()), schema), batch_id)
        table.upsert(spark.createDataFrame([("stale", 9)], schema), batch_id)
        expected |= changed
        assert_same_rows(
            table.read(), [(key, value) for key, value in expected.items() if value]
        )
    assert len(list(tmp_path.rglob("rows"))) == 2 * table.rewrite_every


def test_the_watch_list_reads_all_recipients_only_when_a_listed_total_falls(
    spark, tmp_path
):
    target = str(tmp_path / "target")
    totals = defaultdict(float)
    loads = [
        {f"R{number}": 10.0 * number for number in range(1, 13)} | {None: 500.0},
        {"R1": 95.0, None: 1.0},
    ]
    for day, (received, full_reads) in enumerate(
        zip([*loads, {None: -600.0}], [0, 0, 1]), 1
    ):
        rows = [
            {"type": "TRANSFER", "namedest": to, "amount": paid, "load_day": day}
            for to, paid in received.items()
        ]
        with patch.object(
            KeyedTable, "read", autospec=True, side_effect=KeyedTable.read
        ) as read:
            arrived = [frame(spark, "transactions", rows)]
            feeds.replay(
                arrived,
                str(tmp_path / "feed"),
                lambda stream: payments.watch_recipients(stream, target),
            )
        assert read.call_count == full_reads
        for name, amount in received.items():
            totals[name] += amount
        highest = sorted(totals.items(), key=lambda total: -total[1])[:10]
        assert (
            to_tuples(
                payments.watch_list(spark, target).select("namedest", "total_received")
            )
            == highest
        )
