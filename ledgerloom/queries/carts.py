"""Queries that rebuild shopping carts from ``cart_events``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.items import items_text, total_quantity
from ledgerloom.jobs import orders as jobs
from ledgerloom.operators.carts import with_item_positions
from ledgerloom.plans.scratch import new_scratch_path, temporary_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import carts, feeds


def checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted cart and write the accepted ones as order creation requests."""
    submitted = jobs.check_out_carts(
        read_table(spark, data_dir, "cart_events"), new_scratch_path(spark, "checkout")
    )
    items = col("items")
    item_cols = [
        items_text(items).alias("items_text"),
        total_quantity(items).alias("total_quantity"),
    ]
    return submitted.select("seq", "session_id", "outcome", *item_cols)


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cart state from an event stream across a restart, and return the items in open carts."""
    output_path = new_scratch_path(spark, "stream")
    event_batches = feeds.split_by_range(
        read_table(spark, data_dir, "cart_events"), "seq"
    )
    feeds.replay(
        event_batches,
        temporary_folder(spark).path,
        lambda stream: carts.follow_carts(stream, output_path),
    )
    return with_item_positions(carts.open_carts_table(spark, output_path).read())
