"""Maintain open carts from a stream of cart events.

Spark's per-key state would send all of a session's new events to one task. The batch operator splits long sessions
instead, so cart state is stored in a table with one row per item. Each micro-batch writes only added or removed items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.operators.carts import (
    CART_ITEM_SCHEMA,
    CART_ITEM_KEY,
    compute_cart_changes,
)
from ledgerloom.streaming.sinks import KeyedTable, foreach_batch_writer


def open_carts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``follow_carts``, with one row per item currently in a cart."""
    return KeyedTable(
        spark,
        f"{target}/carts",
        CART_ITEM_SCHEMA,
        CART_ITEM_KEY,
        keep="name IS NOT NULL",
    )


def follow_carts(events: DataFrame, target: str) -> DataStreamWriter:
    """Apply events to carts, which never expire. Batches must be in ``seq`` order; rows within a batch need not be."""
    table = open_carts_table(events.sparkSession, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.holds(batch_id):
            table.upsert(compute_cart_changes(batch_df, table.read()), batch_id)

    return foreach_batch_writer(events, target, upsert_batch)
