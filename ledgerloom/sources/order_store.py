"""Order book storage: a release containing the ``orders`` table, the id counter, and any related tables.

The readers accept either the output of a previous job or a plain Parquet table of orders. If ``schema`` is None, the
schema of a plain table is inferred.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.operators.orders.book import OrderBook
from ledgerloom.operators.orders.changes import ANNOTATION_COLUMNS
from ledgerloom.schemas import ORDER
from ledgerloom.sources import releases
from ledgerloom.sources.releases import Release
from ledgerloom.sources.tables import read_parquet


def publish_book(
    book: OrderBook,
    path: str,
    extra_tables: dict[str, DataFrame] | None = None,
    **facts: Any
) -> Release:
    """Atomically publish an order book and any ``extra_tables``."""
    return releases.publish(
        path,
        {"orders": book.orders, **(extra_tables or {})},
        last_id=book.last_id,
        **facts
    )


def read_order_book(release: Release) -> OrderBook:
    """Read the order book from a release, dropping the annotation columns added by its last batch."""
    return OrderBook(
        release.table("orders").drop(*ANNOTATION_COLUMNS), release.facts["last_id"]
    )


def read_book(
    spark: SparkSession, path: str, schema: StructType | None = ORDER
) -> OrderBook:
    """Read the orders and their id counter. For a plain table, the counter is the maximum id."""
    if releases.is_release_dir(spark, path):
        return read_order_book(releases.require_release(spark, path))
    return OrderBook.of(read_orders(spark, path, schema))


def read_orders(
    spark: SparkSession, path: str, schema: StructType | None = ORDER
) -> DataFrame:
    """Read the orders without the id counter."""
    if releases.is_release_dir(spark, path):
        return read_order_book(releases.require_release(spark, path)).orders
    return read_parquet(spark, path, schema) if schema else spark.read.parquet(path)
