"""Listings, lookups and statistics over stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgerloom.functions import items, order_rules
from ledgerloom.functions.numbers import money_text
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.ordered import with_rank
from ledgerloom.plans.scratch import materialize, stage

# User-facing column headers for the order listing.
DISPLAY_LABELS = {
    "id": "ID",
    "order_number": "№ заказа",
    "items_text": "Товары",
    "total_quantity": "Общее кол-во",
    "amount": "Сумма ($)",
    "delivery_address": "Адрес",
    "status": "Статус",
}
PAGE_SIZE = 100
# Spark executes an offset by passing all skipped rows through one task, so it only suits small offsets.
_MAX_PLAIN_OFFSET = 10_000


def with_items_as_text(orders: DataFrame) -> DataFrame:
    """Replace ``items`` with a human-readable ``items_text`` column."""
    return orders.withColumn("items", items.items_text(col("items"))).withColumnRenamed(
        "items", "items_text"
    )


def display(orders: DataFrame, labelled: bool = False) -> DataFrame:
    """Format orders for display, optionally with Russian column headers."""
    with_totals = orders.withColumn(
        "total_quantity", items.total_quantity(col("items"))
    )
    listing = with_items_as_text(with_totals).select(*DISPLAY_LABELS)
    return listing.toDF(*DISPLAY_LABELS.values()) if labelled else listing


def find_orders(orders: DataFrame, requests: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``requests`` to orders on ``join_key`` (id or order number), adding a ``found`` flag."""
    # Materializing gives Spark the key set's size, so it can broadcast a small one and avoid shuffling the orders.
    keys = materialize(requests.select(join_key).distinct())
    matched = orders.join(keys, join_key, "left_semi").withColumn("found", lit(True))
    return lookup(requests, matched, [join_key]).fillna({"found": False})


def paginate(orders: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Add each order's page offset (``page_skip``) and position within the page (``page_row``), ordered by id."""
    page_row = col("rank") % limit
    ranked = with_rank(orders, ["id"]).frame
    return ranked.withColumns(
        {"page_skip": col("rank") - page_row, "page_row": page_row.cast("int")}
    ).drop("rank")


def get_page(orders: DataFrame, skip: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """Return one page of full orders, sorted by id. For large offsets, only the ids are ranked to locate the page."""
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit cannot be negative")
    if skip + limit <= _MAX_PLAIN_OFFSET:
        return orders.orderBy("id").offset(skip).limit(limit)
    page_ids = with_rank(orders.select("id"), ["id"]).frame.where(
        col("rank").between(skip, skip + limit - 1)
    )
    min_id, max_id = page_ids.agg(F.min("id"), F.max("id")).first()
    return orders.where(col("id").between(min_id, max_id)).orderBy("id")


def summarize_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and items sold by status."""
    return orders.groupBy("status").agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("revenue"),
        F.sum(items.sum_quantities(col("items"))).alias("items_sold"),
    )


def dashboard(orders: DataFrame) -> DataFrame:
    """Return order counts by status, most frequent first, with grand totals on each row, in a single scan.

    The totals include cancelled orders.
    """
    per_status = stage(
        summarize_by_status(orders),
        orders=F.sum("order_count"),
        revenue=F.sum("revenue"),
        items=F.sum("items_sold"),
    )
    totals = per_status.metrics
    revenue = lit(totals["revenue"]).cast("double")
    return per_status.frame.select(
        "status",
        "order_count",
        lit(totals["orders"]).cast("bigint").alias("total_orders"),
        revenue.alias("total_revenue"),
        money_text(revenue).alias("revenue_text"),
        lit(totals["items"]).cast("bigint").alias("total_items_sold"),
    ).orderBy(desc("order_count"), "status")


def find_invalid_orders(orders: DataFrame) -> DataFrame:
    """Return stored orders that violate the create rules (possible after a patch), with the failing fields."""
    errors = order_rules.get_failed_fields(order_rules.create_rules(orders))
    return orders.select("id", "order_number", errors.alias("errors")).where(
        col("errors") != ""
    )


def summarize_item_sales(orders: DataFrame) -> DataFrame:
    """Return each product's order count, units, cancelled units and rank by units. Ties share a rank."""
    sales = orders.select(
        "status", items.filter_complete_items(col("items")).alias("items")
    )
    # Add a null-quantity marker per distinct product in each order, to count distinct orders without shuffling ids.
    names = array_distinct("items.name")
    order_markers = transform(
        names, lambda name: struct(name.alias("name"), lit(None).alias("quantity"))
    )
    cancelled_quantity = when(
        col("status") == order_rules.CANCELLED_STATUS, col("quantity")
    )
    products = (
        sales.select("status", inline(concat("items", order_markers)))
        .groupBy("name")
        .agg(
            count_if(col("quantity").isNull()).alias("order_count"),
            F.sum("quantity").alias("units"),
            zeroifnull(F.sum(cancelled_quantity)).alias("cancelled_units"),
        )
    )
    ranked = with_rank(products, [desc("units"), "name"]).frame
    rank_by_units = ranked.groupBy("units").agg((F.min("rank") + 1).alias("sales_rank"))
    return lookup(ranked, rank_by_units, ["units"]).select(
        *products.columns, "sales_rank"
    )
