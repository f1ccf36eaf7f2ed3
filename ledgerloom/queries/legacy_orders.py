"""Queries over the legacy database, ``legacy_orders``, and its form submissions, ``order_forms``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ledgerloom.functions.items import join_names
from ledgerloom.jobs import orders as jobs
from ledgerloom.operators.orders import legacy
from ledgerloom.operators.orders.reports import with_items_as_text
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.queries.order_reports import LISTED_COLUMNS_SQL, VALID_NUMBER_SQL
from ledgerloom.sources import catalog, releases
from ledgerloom.sources.tables import read_table, table_path

_DECODED_SQL = """
SELECT * REPLACE (list_filter([CASE
    WHEN json_type(element) = 'VARCHAR' THEN struct_pack(name := element ->> '$', quantity := 1)
    WHEN json_type(element, '$.name') = 'VARCHAR' AND json_type(element, '$.quantity') IN ('BIGINT', 'UBIGINT')
    THEN struct_pack(name := element ->> '$.name', quantity := TRY_CAST(element ->> '$.quantity' AS INT)) END
    FOR element IN coalesce(json_extract(TRY_CAST(items AS JSON), '$[*]'), [])],
    lambda item: item.quantity IS NOT NULL) AS items)
FROM legacy_orders
"""
_FORM_ITEM_NAMES_SQL = r"""
list_filter([regexp_replace(line, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
             FOR line IN string_split(coalesce(items_text, ''), chr(10))], lambda name: name <> '')
"""


def display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format legacy orders for display, with item names as text and a default for the missing status."""
    return legacy.format_for_display(read_table(spark, data_dir, "legacy_orders"))


DISPLAY_SQL = f"""
SELECT id, order_number, coalesce(list_aggregate([item.name FOR item IN items], 'string_agg', ', '), '') AS item_names,
       amount, delivery_address, 'новый' AS status
FROM ({_DECODED_SQL})
"""


def decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy table with items re-encoded in the current JSON schema, and return one row per item."""
    reencoded = legacy.reencode_items(read_table(spark, data_dir, "legacy_orders"))
    return legacy.explode_stored_items(
        releases.publish(
            new_scratch_path(spark, "recoded"), {"orders": reencoded}
        ).table("orders")
    )


DECODED_ITEMS_SQL = f"""
SELECT id, item_no::INT AS item_no, item.name AS name, item.quantity AS quantity
FROM (SELECT id, unnest(range(len(items))) AS item_no, unnest(items) AS item FROM ({_DECODED_SQL}))
"""


def add_status_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save legacy orders as a catalog table, then add a status column in place."""
    table_name = f"{catalog.create_scratch_database(spark)}.orders"
    read_table(spark, data_dir, "legacy_orders").write.saveAsTable(
        table_name, format="parquet"
    )
    return jobs.add_status_column(spark, table_name)


MIGRATED_ORDERS_SQL = "SELECT *, 'новый' AS status FROM legacy_orders"


def merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy orders and merge them into ``order_book`` on order number; ``legacy_id`` records lineage."""
    paths = table_path(data_dir, "order_book"), table_path(data_dir, "legacy_orders")
    merged = jobs.merge_legacy(spark, *paths, new_scratch_path(spark, "orders"))
    return with_items_as_text(
        legacy.with_legacy_ids(
            merged.orders, read_table(spark, data_dir, "legacy_orders")
        )
    )


MERGED_ORDERS_SQL = f"""
SELECT {LISTED_COLUMNS_SQL}, legacy_id
FROM (SELECT * FROM order_book
      UNION ALL
      SELECT (SELECT coalesce(max(id), 0) FROM order_book) + row_number() OVER (ORDER BY id),
             order_number, items, amount, delivery_address, 'новый'
      FROM ({_DECODED_SQL}) ANTI JOIN order_book USING (order_number))
LEFT JOIN (SELECT order_number, id AS legacy_id FROM legacy_orders) USING (order_number)
"""


def form_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each form's free text into trimmed, non-empty item names."""
    return legacy.parse_form_items(read_table(spark, data_dir, "order_forms"))


FORM_ITEMS_SQL = f"""
SELECT form_id, unnest(range(len(names)))::INT AS item_no, unnest(names) AS name
FROM (SELECT form_id, {_FORM_ITEM_NAMES_SQL} AS names FROM order_forms)
"""


def submit_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create legacy orders from the forms, and return each form with its new order id or rejection reason."""
    paths = table_path(data_dir, "legacy_orders"), table_path(data_dir, "order_forms")
    item_names = col("items")
    return jobs.submit_forms(spark, *paths, new_scratch_path(spark, "orders")).select(
        "form_id",
        "outcome",
        "id",
        size(item_names).alias("item_count"),
        join_names(item_names).alias("item_names"),
    )


FORM_OUTCOMES_SQL = f"""
WITH checked AS (
    SELECT form_id, order_number, {_FORM_ITEM_NAMES_SQL} AS names, CASE
        WHEN (order_number <> '' AND delivery_address <> '' AND amount >= 0.01 AND len(names) > 0) IS NOT TRUE
        THEN 'incomplete'
        WHEN NOT {VALID_NUMBER_SQL} OR length(delivery_address) < 5 THEN 'invalid' END AS refusal
    FROM order_forms),
judged AS (
    SELECT *, coalesce(refusal, if(
        form_id > min(form_id) OVER (PARTITION BY order_number, refusal)
        OR order_number IN (SELECT order_number FROM legacy_orders), 'duplicate_number', 'created')) AS outcome
    FROM checked)
SELECT form_id, outcome,
       if(outcome = 'created', row_number() OVER (PARTITION BY outcome ORDER BY form_id), NULL)
           + (SELECT coalesce(max(id), 0) FROM legacy_orders) AS id,
       len(names)::INT AS item_count, coalesce(list_aggregate(names, 'string_agg', ', '), '') AS item_names
FROM judged
"""
