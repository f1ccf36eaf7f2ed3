"""End-to-end tests for the CLI commands."""

import json
import uuid

import pytest

from ledgerloom import queries
from ledgerloom.cli import main
from ledgerloom.commands import COMMANDS
from ledgerloom.sources import catalog, order_store
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.streaming import queues
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    HEADER,
    make_order_fields,
    delete_last_commit,
    make_order,
    make_request,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__.replace("_", "-"), "--help"])
    assert (
        exc_info.value.code == 0
        and command.__doc__.split()[0] in capsys.readouterr().out
    )


def test_lists_queries_and_shows_or_writes_results(run, spark, small_dir, tmp_path):
    assert len(run("list-queries").splitlines()) == len(queries.discover_queries())
    assert "fraud_percent" in run("query", "fraud_reports.fraud_rate", small_dir)
    run(
        "query", "fraud_reports.top_recipients", small_dir, "--output", tmp_path / "top"
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit, match="no query"):
        run("query", "fraud_rate", small_dir)


def test_fraud_runbook_reads_landing_dir_and_writes_partitioned_output(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "day.txt").write_text(f"{HEADER}\n1\tTRANSFER\t12.5\n")
    assert "12.5" in run("fraud-runbook", tmp_path / "landing", tmp_path / "out")
    assert (tmp_path / "out" / "payments" / "step=1").is_dir()


def test_registered_table_reflects_reloaded_partitions(run, spark, tmp_path):
    table = f"{catalog.create_scratch_database(spark)}.payments"
    for command, lines in [
        ("load-landing", "1,A,1\n2,A,2"),
        ("reload-hours", "2,A,20\n3,A,30"),
    ]:
        (tmp_path / command).mkdir()
        (tmp_path / command / "day.csv").write_text(f"step,type,amount\n{lines}")
        run(command, tmp_path / command, tmp_path / "hourly")
        run("register-payments", tmp_path / "hourly", table)
    assert_same_rows(
        spark.sql(f"SELECT step, amount FROM {table}"), [(1, 1.0), (2, 20.0), (3, 30.0)]
    )


def test_ingest_register_and_reload_share_one_table(run, spark, tmp_path):
    table = f"{catalog.create_scratch_database(spark)}.payments"
    hourly_path = tmp_path / "stream" / "payments"

    def load_and_get_steps(command, folder, lines, target):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / f"{uuid.uuid4().hex}.csv").write_text(
            f"step,type\n{lines}"
        )
        run(command, tmp_path / folder, target)
        run("register-payments", hourly_path, table)
        return sorted(
            step for (step,) in spark.sql(f"SELECT step FROM {table}").collect()
        )

    assert load_and_get_steps(
        "ingest-files", "landing", "1,A\n2,A\n2,A", hourly_path.parent
    ) == [1, 2, 2]
    assert load_and_get_steps("reload-hours", "restated", "2,B", hourly_path) == [1, 2]
    delete_last_commit(hourly_path.parent)
    assert load_and_get_steps(
        "ingest-files", "landing", "1,C\n3,C", hourly_path.parent
    ) == [1, 1, 2, 3]


def test_rejects_incompatible_partitioning_without_modifying_table(
    run, spark, tmp_path
):
    spark.sql("SELECT 1 step, 0 arrival, 'A' type").write.partitionBy(
        "step", "arrival"
    ).parquet(f"{tmp_path}/t")
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "day.csv").write_text("step,type\n1,B")
    paths_before = sorted(tmp_path.rglob("*"))
    for command in (
        ("reload-hours", tmp_path / "landing", tmp_path / "t"),
        ("register-payments", tmp_path / "t", "t"),
    ):
        with pytest.raises(ValueError, match="not partitioned by step alone"):
            run(*command)
    assert sorted(
        tmp_path.rglob("*")
    ) == paths_before and not spark.catalog.tableExists("t")


def test_credit_report_is_reproducible_from_saved_portfolio(run, tmp_path):
    run("credit-generate", tmp_path / "drawn", "--size", 150, "--seed", 3)
    run("credit-report", tmp_path / "drawn" / "clients", tmp_path / "again")
    report = json.loads((tmp_path / "drawn" / "report.json").read_text())
    assert report["sample_size"] == 150 and report == json.loads(
        (tmp_path / "again" / "report.json").read_text()
    )


def test_applied_changes_support_pagination_lookups_and_reports(run, tmp_path):
    request_log = [make_request(1, "create", body=make_order_fields("B"))]
    tables = write_tables(
        tmp_path / "in", order_book=[make_order(1, "A")], order_requests=request_log
    )
    input_paths = table_path(tables, "order_book"), table_path(tables, "order_requests")
    assert (
        json.loads(run("apply-changes", *input_paths, tmp_path / "out"))["created"] == 1
    )
    assert json.loads(run("orders-page", tmp_path / "out", "--skip", 1)) == make_order(
        2, "B"
    )
    assert json.loads(run("get-order", tmp_path / "out", 1)) == make_order(1, "A")
    with pytest.raises(SystemExit, match="no order 3"):
        run("get-order", tmp_path / "out", 3)
    run("refresh-reports", tmp_path / "out", tmp_path / "reports")
    assert "№ заказа" in run("show-listing", tmp_path / "reports")
    assert "$10.00" in run("show-dashboard", tmp_path / "reports")


def test_apply_legacy_changes_uses_legacy_rules(run, spark, tmp_path):
    request_log = [
        make_request(
            1,
            "create",
            body=make_order_fields("B", items=["зонт", ""], status="not stored"),
        ),
        make_request(2, "create", body=make_order_fields("C", items=[])),
        make_request(3, "create", body=make_order_fields("D")),
        make_request(4, "patch", 1, {"status": "отменён"}),
        make_request(5, "patch", 2, {"items": []}),
        make_request(6, "create", body=make_order_fields("E", items=["x"])),
        make_request(7, "delete", 4),
    ]
    legacy_orders = [
        make_order(1, "A", items='[ "\\u0061" ]'),
        make_order(2, "Z", items='["lamp"]'),
    ]
    tables = write_tables(
        tmp_path / "in", legacy_orders=legacy_orders, order_requests=request_log
    )
    input_paths = table_path(tables, "legacy_orders"), table_path(
        tables, "order_requests"
    )
    assert (
        json.loads(run("apply-legacy-changes", *input_paths, tmp_path / "once"))[
            "invalid"
        ]
        == 2
    )
    empty_log_path = table_path(write_tables(tmp_path / "none"), "order_requests")
    run("apply-legacy-changes", tmp_path / "once", empty_log_path, tmp_path / "twice")
    book = order_store.read_book(spark, str(tmp_path / "twice"))
    expected = [
        (1, legacy_orders[0]["items"], "отменён"),
        (2, "[]", "новый"),
        (3, '["зонт",""]', "новый"),
    ]
    assert_same_rows(book.orders.select("id", "items", "status"), expected)
    assert book.last_id == 4


def test_orders_round_trip_through_jdbc(run, spark, small_dir, tmp_path):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    run("load-database", table_path(small_dir, "order_book"), url)
    run("extract-database", url, tmp_path, "--last-id", 10**9)
    assert order_store.read_book(spark, str(tmp_path)).last_id == 10**9
    assert_same_rows(
        order_store.read_orders(spark, str(tmp_path)),
        read_table(spark, small_dir, "order_book"),
    )


def test_messages_are_routed_and_consumed(run, spark, odd_dir, tmp_path):
    run(
        "route",
        table_path(odd_dir, "queue_messages"),
        table_path(odd_dir, "declared_queues"),
        tmp_path / "store",
    )
    run("consume", tmp_path / "store", "audit/zone 2", tmp_path / "inbox")
    sent_df = (
        read_table(spark, odd_dir, "queue_messages")
        .where("routing_key = 'audit/zone 2'")
        .drop("routing_key")
    )
    assert_same_rows(
        queues.read_delivered_messages(spark, str(tmp_path / "inbox")),
        sent_df.distinct(),
    )


def test_redeclaring_queue_is_noop(run, spark, tmp_path):
    run("declare-queue", tmp_path / "registry", "jobs", "--no-durable")
    run("declare-queue", tmp_path / "registry", "jobs")
    assert_same_rows(
        queues.read_declared_queues(spark, str(tmp_path / "registry")),
        [("jobs", False)],
    )
