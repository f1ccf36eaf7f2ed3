"""Batch jobs that apply changes to orders.

Inputs are never modified. Each job publishes a new order book under ``target``, which the next job can read, so an
interrupted run leaves the previous table intact and reruns are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from ledgerloom import filesystem
from ledgerloom.functions import order_rules
from ledgerloom.operators import carts
from ledgerloom.operators.orders import changes, legacy, reports, requests
from ledgerloom.operators.orders.book import OrderBook
from ledgerloom.operators.orders.changes import ChangeBatch
from ledgerloom.plans.scratch import materialize
from ledgerloom.schemas import LEGACY_ORDER, ORDER_FORM, ORDER_REQUEST
from ledgerloom.sources import catalog, order_store, releases
from ledgerloom.sources.releases import Release
from ledgerloom.sources.tables import read_parquet


def publish_changes(batch: ChangeBatch, target: str) -> Release:
    """Publish the updated, annotated ``orders``, the ``rejected`` requests, the id counter and the outcome counts."""
    book = OrderBook(batch.annotated(), batch.last_id)
    return order_store.publish_book(
        book, target, {"rejected": batch.rejected()}, outcomes=batch.tally
    )


def apply_changes(
    spark: SparkSession,
    orders_path: str,
    requests_path: str,
    target: str,
    ops: Sequence[str] = requests.CHANGE_OPS,
) -> ChangeBatch:
    """Merge a request log as one batch. ``ops`` selects the operations: create, patch and delete by default."""
    filesystem.validate_no_overlap(spark, target, orders_path, requests_path)
    request_log = read_parquet(spark, requests_path, ORDER_REQUEST)
    batch = changes.apply_requests(
        order_store.read_book(spark, orders_path), request_log, ops
    )
    publish_changes(batch, target)
    return batch


def merge_status_updates(
    spark: SparkSession, orders_path: str, requests_path: str, target: str
) -> ChangeBatch:
    """Merge only the status updates from a request log."""
    filesystem.validate_no_overlap(spark, target, orders_path, requests_path)
    request_log = read_parquet(spark, requests_path, ORDER_REQUEST)
    batch = changes.apply_status_updates(
        order_store.read_book(spark, orders_path), request_log
    )
    publish_changes(batch, target)
    return batch


def apply_legacy_changes(
    spark: SparkSession, legacy_path: str, requests_path: str, target: str
) -> ChangeBatch:
    """Merge a request log into the legacy orders using the legacy rules. A missing status defaults to new."""
    filesystem.validate_no_overlap(spark, target, legacy_path, requests_path)
    legacy_orders, last_id = order_store.read_book(spark, legacy_path, schema=None)
    request_log = read_parquet(spark, requests_path, ORDER_REQUEST)
    batch = changes.apply_legacy_requests(
        OrderBook(legacy.add_status_if_missing(legacy_orders), last_id), request_log
    )
    publish_changes(batch, target)
    return batch


def refresh_reports(spark: SparkSession, orders_path: str, target: str) -> None:
    """Publish the order ``listing`` and ``dashboard``, replacing both previous reports in a single release."""
    filesystem.validate_no_overlap(spark, target, orders_path)
    orders = order_store.read_orders(spark, orders_path)
    releases.publish(
        target,
        {"listing": reports.display(orders), "dashboard": reports.dashboard(orders)},
    )


def show_listing(spark: SparkSession, reports_path: str) -> DataFrame:
    """Show the latest published listing with Russian column headers."""
    return (
        releases.require_release(spark, reports_path)
        .table("listing")
        .withColumnsRenamed(reports.DISPLAY_LABELS)
    )


def show_dashboard(spark: SparkSession, reports_path: str) -> DataFrame:
    """Show the latest published dashboard, with the most frequent status first."""
    return (
        releases.require_release(spark, reports_path)
        .table("dashboard")
        .orderBy(desc("order_count"), "status")
    )


def write_typed_requests(request_log: DataFrame, target: str) -> DataFrame:
    """Publish creates and patches as typed ``requests``, and the raw text of malformed bodies as ``quarantine``."""
    parsed = requests.parse_bodies(
        requests.deduplicate_requests(request_log, *requests.BODY_OPS)
    )
    parsed = materialize(parsed.withColumn("body", when(~col("parsed"), col("body"))))
    tables = {
        "requests": parsed.drop("body"),
        "quarantine": parsed.where(~col("parsed")).select("seq", "body"),
    }
    return releases.publish(target, tables).table("requests")


def merge_legacy(
    spark: SparkSession, orders_path: str, legacy_path: str, target: str
) -> OrderBook:
    """Merge legacy orders into the order book by order number."""
    filesystem.validate_no_overlap(spark, target, orders_path, legacy_path)
    legacy_orders = order_store.read_orders(spark, legacy_path, LEGACY_ORDER)
    merged_book = legacy.merge_into(
        order_store.read_book(spark, orders_path), legacy_orders
    )
    return order_store.read_order_book(order_store.publish_book(merged_book, target))


def submit_forms(
    spark: SparkSession, legacy_path: str, forms_path: str, target: str
) -> DataFrame:
    """Add accepted forms to the legacy orders, write rejected ones to ``refused``, and return each form's outcome."""
    filesystem.validate_no_overlap(spark, target, legacy_path, forms_path)
    forms = read_parquet(spark, forms_path, ORDER_FORM)
    outcomes_df, book = legacy.submit_forms(
        order_store.read_book(spark, legacy_path, LEGACY_ORDER), forms
    )
    rejected_df = (
        outcomes_df.where(col("outcome") != "created")
        .drop("id")
        .withColumnRenamed("outcome", "reason")
    )
    order_store.publish_book(book, target, {"refused": rejected_df})
    return outcomes_df


def add_status_column(spark: SparkSession, table: str) -> DataFrame:
    """Add a status column in place to a catalog table of legacy orders, if missing, and return the table."""
    catalog.add_column(
        spark,
        table,
        "status",
        f"VARCHAR({order_rules.MAX_STATUS_LENGTH})",
        order_rules.NEW_STATUS,
    )
    return spark.table(table)


def check_out_carts(events: DataFrame, target: str) -> DataFrame:
    """Publish accepted carts as ``create_requests``, and return every checkout attempt with its outcome."""
    checkouts = materialize(carts.build_checkouts(events))
    releases.publish(target, {"create_requests": carts.create_requests(checkouts)})
    return checkouts
