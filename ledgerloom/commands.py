"""Batch and streaming entry points that take a session and paths, for use from the CLI or a scheduler.

Inputs are Parquet tables with the schemas in ``schemas``. Commands that read orders also accept the ``target`` of a
previous order job. A ``feed`` is a streaming source directory of Parquet files.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import filesystem, queries, schemas
from ledgerloom.jobs import credit, orders, payments
from ledgerloom.operators.orders import reports
from ledgerloom.operators.orders.book import OrderBook
from ledgerloom.sources import catalog, exports, order_store
from ledgerloom.sources.database import OrderDatabase
from ledgerloom.sources.payment_tables import read_payments
from ledgerloom.sources.tables import read_parquet
from ledgerloom.streaming import carts as cart_streams
from ledgerloom.streaming import orders as order_streams
from ledgerloom.streaming import payments as payment_streams
from ledgerloom.streaming import queues
from ledgerloom.streaming.feeds import read_feed


def list_queries() -> str:
    """List the built-in queries."""
    return "\n".join(
        f"{name:40}{query.__doc__.splitlines()[0]}"
        for name, query in queries.discover_queries().items()
    )


def query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame | None:
    """Run a built-in query on the standard tables, and show the result or write it to a new Parquet directory."""
    available_queries = queries.discover_queries()
    if name not in available_queries:
        raise SystemExit(f"There is no query {name}; list-queries shows the names")
    result = available_queries[name](spark, data_dir)
    return result.write.parquet(output) if output else result


def register_payments(spark: SparkSession, table_path: str, table: str) -> None:
    """Register the hourly payment table in the catalog for SQL access. Rerun after loading new partitions."""
    catalog.register_partitioned_table(
        spark, table, table_path, schemas.PAYMENT, by="step"
    )


def fraud_model(
    spark: SparkSession, table_path: str, target: str, last_training_step: int = 240
) -> DataFrame:
    """Train the fraud model on payments up to the last training step, and score all later payments."""
    return payments.fraud_model(
        read_payments(spark, table_path), target, last_training_step
    )


def monitor_fraud(spark: SparkSession, feed: str, target: str) -> DataStreamWriter:
    """Maintain hourly fraud counts and flag accuracy from a payment stream."""
    return payment_streams.monitor_fraud(
        read_feed(spark, feed, schemas.LOADED_PAYMENT), target
    )


def watch_recipients(spark: SparkSession, feed: str, target: str) -> DataStreamWriter:
    """Maintain per-recipient totals and the list of suspected mule accounts from a payment stream."""
    return payment_streams.watch_recipients(
        read_feed(spark, feed, schemas.LOADED_PAYMENT), target
    )


def alert_on_outliers(spark: SparkSession, feed: str, target: str) -> DataStreamWriter:
    """Raise alerts for unusually large amounts in a payment stream."""
    return payment_streams.alert_on_outliers(
        read_feed(spark, feed, schemas.LOADED_PAYMENT), target
    )


def credit_report(spark: SparkSession, clients_path: str, target: str) -> DataFrame:
    """Write the credit portfolio report as JSON."""
    return credit.write_report(
        read_parquet(spark, clients_path, schemas.CLIENT), target
    )


def credit_generate(
    spark: SparkSession, target: str, size: int = 100_000, seed: int = 42
) -> None:
    """Generate a synthetic credit portfolio and write it to ``clients``, alongside its report."""
    credit.generate_and_report(spark, target, size, seed).write.parquet(
        f"{target}/clients", mode="overwrite"
    )


def credit_model(spark: SparkSession, clients_path: str, target: str) -> DataFrame:
    """Train the overdue model and score every client."""
    return credit.overdue_model(
        read_parquet(spark, clients_path, schemas.CLIENT), target
    )


def apply_changes(
    spark: SparkSession,
    orders_path: str,
    requests_path: str,
    target: str,
    ops: str = "create,patch,delete",
) -> str:
    """Merge a request log into the orders as one batch, and report counts by outcome."""
    return json.dumps(
        orders.apply_changes(
            spark, orders_path, requests_path, target, ops.split(",")
        ).tally
    )


def set_statuses(
    spark: SparkSession, orders_path: str, requests_path: str, target: str
) -> str:
    """Merge only the status updates from a request log, and report counts by outcome."""
    return json.dumps(
        orders.merge_status_updates(spark, orders_path, requests_path, target).tally
    )


def apply_legacy_changes(
    spark: SparkSession, legacy_path: str, requests_path: str, target: str
) -> str:
    """Merge a request log into the legacy orders using the legacy rules, and report counts by outcome."""
    return json.dumps(
        orders.apply_legacy_changes(spark, legacy_path, requests_path, target).tally
    )


def merge_legacy(
    spark: SparkSession, orders_path: str, legacy_path: str, target: str
) -> DataFrame:
    """Merge legacy orders into the current orders by order number."""
    return orders.merge_legacy(spark, orders_path, legacy_path, target).orders


def check_out_carts(spark: SparkSession, events_path: str, target: str) -> DataFrame:
    """Validate submitted carts and write the accepted ones as create requests."""
    return orders.check_out_carts(
        read_parquet(spark, events_path, schemas.CART_EVENT), target
    )


def orders_page(
    spark: SparkSession, orders_path: str, skip: int = 0, limit: int = reports.PAGE_SIZE
) -> str:
    """Print one page of orders, sorted by id, as JSON Lines."""
    return _to_json_lines(
        reports.get_page(order_store.read_orders(spark, orders_path), skip, limit)
    )


def get_order(spark: SparkSession, orders_path: str, order_id: int) -> str:
    """Print one order as JSON."""
    order_json = _to_json_lines(
        order_store.read_orders(spark, orders_path).where(col("id") == order_id)
    )
    if not order_json:
        raise SystemExit(f"There is no order {order_id}")
    return order_json


def _to_json_lines(small_df: DataFrame) -> str:
    return "\n".join(
        line for (line,) in small_df.select(to_json(struct("*"))).collect()
    )


def export_orders(spark: SparkSession, orders_path: str, folder: str) -> None:
    """Export all orders as JSON Lines, overwriting any previous export in the directory."""
    filesystem.validate_no_overlap(spark, folder, orders_path)
    exports.write_json_lines(order_store.read_orders(spark, orders_path), folder)


def load_database(
    spark: SparkSession, orders_path: str, url: str, table: str = "orders"
) -> None:
    """Load the orders into a JDBC table, creating the table if it does not exist."""
    database = OrderDatabase(spark, url, table)
    database.create_table()
    database.load(order_store.read_orders(spark, orders_path))


def extract_database(
    spark: SparkSession, url: str, target: str, table: str = "orders", last_id: int = 0
) -> None:
    """Extract all orders from a JDBC table.

    Pass the last id assigned by the database. Otherwise, if the latest order was deleted, its id will be reused.
    """
    orders_df, max_id = OrderBook.of(OrderDatabase(spark, url, table).extract())
    order_store.publish_book(OrderBook(orders_df, max(max_id, last_id)), target)


def follow_requests(
    spark: SparkSession, feed: str, orders_path: str, target: str
) -> DataStreamWriter:
    """Maintain the orders and their statistics history from a request stream."""
    requests = read_feed(spark, feed, schemas.ORDER_REQUEST)
    return order_streams.process_request_stream(
        requests, orders_path, target, with_statistics=True
    )


def follow_carts(spark: SparkSession, feed: str, target: str) -> DataStreamWriter:
    """Maintain the open carts from a cart event stream."""
    return cart_streams.follow_carts(read_feed(spark, feed, schemas.CART_EVENT), target)


def declare_queue(
    spark: SparkSession, queues_path: str, name: str, durable: bool = True
) -> None:
    """Declare a queue in the registry if it does not exist. An active routing query picks it up in its next batch."""
    queues.declare_queues(
        spark.createDataFrame([(name, durable)], schemas.QUEUE), queues_path
    )


def route(
    spark: SparkSession, feed: str, queues_path: str, store: str
) -> DataStreamWriter:
    """Route a message stream into the declared queues."""
    return queues.route(read_feed(spark, feed, schemas.MESSAGE), queues_path, store)


def count_traffic(
    spark: SparkSession, feed: str, queues_path: str, target: str
) -> DataStreamWriter:
    """Maintain hourly message and byte counts per queue from a message stream."""
    queues_df = read_parquet(spark, queues_path, schemas.QUEUE)
    return queues.count_traffic(
        read_feed(spark, feed, schemas.MESSAGE), queues_df, target
    )


COMMANDS = (
    list_queries,
    query,
    payments.fraud_runbook,
    payments.declare_raw_table,
    payments.load_landing,
    payments.reload_hours,
    register_payments,
    fraud_model,
    payment_streams.ingest_files,
    monitor_fraud,
    watch_recipients,
    alert_on_outliers,
    credit_report,
    credit_generate,
    credit_model,
    apply_changes,
    set_statuses,
    orders.refresh_reports,
    orders.show_listing,
    orders.show_dashboard,
    apply_legacy_changes,
    merge_legacy,
    orders.submit_forms,
    check_out_carts,
    orders_page,
    get_order,
    export_orders,
    load_database,
    extract_database,
    follow_requests,
    follow_carts,
    declare_queue,
    route,
    queues.consume,
    count_traffic,
)
