"""Listing, lookup and statistics queries over the ``order_book`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators.orders import baskets, reports, requests
from ledgerloom.schemas import ORDER_FIELDS
from ledgerloom.sources.tables import read_table

# SQL expressions over order columns, shared by several queries.
ITEMS_TEXT_SQL = """
coalesce(list_aggregate([item.name || ' (' || item.quantity || ')' FOR item IN items], 'string_agg', ', '), '')
"""
LISTED_COLUMNS_SQL = f"id, order_number, {ITEMS_TEXT_SQL} AS items_text, amount, delivery_address, status"
VALID_NUMBER_SQL = r"""
(regexp_full_match(order_number, '[-_\pL\pN]{1,50}') AND regexp_matches(order_number, '[\pL\pN]'))
"""
VALID_ITEMS_SQL = """
len(items) = len([item FOR item IN items IF length(item.name) BETWEEN 1 AND 100 AND item.quantity BETWEEN 1 AND 10000])
"""


def display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all orders for display, with their items as text and their total quantity."""
    return reports.display(read_table(spark, data_dir, "order_book"))


DISPLAY_SQL = f"""
SELECT id, order_number, {ITEMS_TEXT_SQL} AS items_text,
       coalesce(list_sum([item.quantity FOR item IN items IF item.name IS NOT NULL]), 0)::BIGINT AS total_quantity,
       amount, delivery_address, status
FROM order_book
"""


def by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the order for each ``get`` request by ID, flagging requests with no match."""
    get_requests = requests.deduplicate_requests(
        read_table(spark, data_dir, "order_requests"), "get"
    )
    lookup_keys = get_requests.select("seq", col("order_id").alias("id"))
    results = reports.find_orders(
        read_table(spark, data_dir, "order_book"), lookup_keys, "id"
    )
    return reports.with_items_as_text(
        results.select("seq", col("id").alias("order_id"), "found", *ORDER_FIELDS)
    )


LOOKUPS_BY_ID_SQL = f"""
SELECT seq, order_id, id IS NOT NULL AS found, order_number, items_text, amount, delivery_address, status
FROM (SELECT DISTINCT seq, order_id FROM order_requests WHERE op = 'get')
LEFT JOIN (SELECT {LISTED_COLUMNS_SQL} FROM order_book) ON id = order_id
"""


def by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each form's order number, returning whether it exists and the matching order."""
    orders = read_table(spark, data_dir, "order_book").select(
        "id", "order_number", "amount", "status"
    )
    lookup_keys = read_table(spark, data_dir, "order_forms").select(
        "form_id", "order_number"
    )
    results = reports.find_orders(orders, lookup_keys, "order_number")
    return results.select("form_id", "order_number", "found", "id", "amount", "status")


LOOKUPS_BY_NUMBER_SQL = """
SELECT form_id, order_number, id IS NOT NULL AS found, id, order_book.amount, order_book.status
FROM order_forms LEFT JOIN order_book USING (order_number)
"""


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all orders to stable pages of 100 rows, matching offset-based pagination."""
    return reports.paginate(
        read_table(spark, data_dir, "order_book").select("id", "order_number")
    )


PAGES_SQL = """
SELECT id, order_number, place - place % 100 AS page_skip, (place % 100)::INT AS page_row
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM order_book)
"""


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per status, with overall totals for orders, revenue and items sold."""
    return reports.dashboard(read_table(spark, data_dir, "order_book"))


DASHBOARD_SQL = """
SELECT status, count(*) AS order_count, (sum(count(*)) OVER ())::BIGINT AS total_orders,
       sum(sum(amount)) OVER () AS total_revenue, format('${:,.2f}', total_revenue) AS revenue_text,
       coalesce(sum(sum(list_sum([item.quantity FOR item IN items]))) OVER (), 0)::BIGINT AS total_items_sold
FROM order_book GROUP BY status ORDER BY order_count DESC
"""


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that violate the create validation rules, which the service would fail to return."""
    return reports.find_invalid_orders(read_table(spark, data_dir, "order_book"))


AUDIT_SQL = f"""
SELECT id, order_number, concat_ws(',',
    if({VALID_NUMBER_SQL}, NULL, 'order_number'),
    if({VALID_ITEMS_SQL}, NULL, 'items'),
    if(amount > 0, NULL, 'amount'),
    if(length(delivery_address) >= 5, NULL, 'delivery_address'),
    if(length(status) <= 50, NULL, 'status')) AS errors
FROM order_book WHERE errors <> ''
"""


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, cancelled units and sales rank for each product."""
    return reports.summarize_item_sales(read_table(spark, data_dir, "order_book"))


ITEM_SALES_SQL = """
SELECT item.name AS name, count(DISTINCT id) AS order_count, sum(item.quantity)::BIGINT AS units,
       coalesce(sum(item.quantity) FILTER (status = 'отменён'), 0)::BIGINT AS cancelled_units,
       rank() OVER (ORDER BY sum(item.quantity) DESC) AS sales_rank
FROM (SELECT id, status, unnest(items) AS item FROM order_book)
WHERE item.name IS NOT NULL AND item.quantity IS NOT NULL GROUP BY 1
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are frequently ordered together, with their lift."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "order_book"))
