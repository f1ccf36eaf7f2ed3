"""Operators for the legacy order database (no status column, JSON-encoded items) and its entry form."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, posexplode_outer, when

from ledgerloom.functions import items, json_values, order_rules
from ledgerloom.operators.orders.book import OrderBook, allocate_order_ids
from ledgerloom.plans.scratch import materialize
from ledgerloom.schemas import LEGACY_ORDER, ORDER

# User-facing column headers for the legacy order listing.
DISPLAY_LABELS = {
    "id": "ID",
    "order_number": "Номер заказа",
    "item_names": "Товары",
    "amount": "Сумма",
    "delivery_address": "Адрес доставки",
    "status": "Статус",
}


def add_status_if_missing(orders: DataFrame) -> DataFrame:
    """Mark all orders as new if the table has no status column. An existing column is unchanged, including nulls."""
    return (
        orders
        if "status" in orders.columns
        else orders.withColumn("status", lit(order_rules.NEW_STATUS))
    )


def upgrade_schema(legacy: DataFrame) -> DataFrame:
    """Convert legacy orders to the current schema, with typed items and a status."""
    json_values.allow_duplicate_keys(legacy.sparkSession)
    return add_status_if_missing(legacy).withColumn(
        "items", items.decode_items(col("items"))
    )


def reencode_items(legacy: DataFrame) -> DataFrame:
    """Re-encode every item list in the legacy table as JSON objects with a name and quantity."""
    return (
        upgrade_schema(legacy)
        .withColumn("items", items.encode_items(col("items")))
        .select(legacy.columns)
    )


def explode_stored_items(legacy: DataFrame) -> DataFrame:
    """Explode legacy orders into one row per item, with a 0-based ``item_no``."""
    # With an inner explode, Spark would infer a non-empty filter that decodes every list a second time.
    exploded = upgrade_schema(legacy).select(
        "id", posexplode_outer("items").alias("item_no", "item")
    )
    return exploded.where(col("item_no").isNotNull()).select("id", "item_no", "item.*")


def format_for_display(legacy: DataFrame, labelled: bool = False) -> DataFrame:
    """Format legacy orders for display, listing items by name only, optionally with Russian column headers."""
    listing = (
        upgrade_schema(legacy)
        .withColumn("item_names", items.join_names(col("items.name")))
        .select(*DISPLAY_LABELS)
    )
    return listing.toDF(*DISPLAY_LABELS.values()) if labelled else listing


def merge_into(book: OrderBook, legacy: DataFrame) -> OrderBook:
    """Insert legacy orders whose number is not in the order book, with new ids and no validation. Idempotent."""
    candidates = legacy.withColumnRenamed("id", "legacy_id")
    new_ids = allocate_order_ids(book, candidates, "legacy_id")
    inserts = upgrade_schema(
        candidates.join(new_ids.frame.drop("order_number"), "legacy_id")
    )
    return OrderBook(
        book.orders.unionByName(inserts.select(ORDER.names)),
        book.last_id + new_ids.rows,
    )


def with_legacy_ids(orders: DataFrame, legacy: DataFrame) -> DataFrame:
    """Add ``legacy_id``, the id of the legacy order with the same order number, if any."""
    legacy_ids = legacy.select("order_number", col("id").alias("legacy_id"))
    return orders.join(legacy_ids, "order_number", "left").select(
        *orders.columns, "legacy_id"
    )


def parse_form_items(forms: DataFrame) -> DataFrame:
    """Return one row per item name entered in a form, with a 0-based ``item_no``."""
    return forms.select(
        "form_id",
        posexplode(items.names_from_text(col("items_text"))).alias("item_no", "name"),
    )


class SubmissionResult(NamedTuple):
    """Every form with its ``items``, ``outcome`` and new ``id``, and the legacy table including the created orders."""

    forms: DataFrame
    book: OrderBook


def submit_forms(book: OrderBook, forms: DataFrame) -> SubmissionResult:
    """Apply forms to the legacy table, marking each ``incomplete``, ``invalid``, ``duplicate_number`` or ``created``."""
    parsed = forms.withColumn("items", items.names_from_text(col("items_text")))
    # The legacy service never stores the status of a form.
    fields = {name: col(name) for name in LEGACY_ORDER.names} | {
        "status": lit(order_rules.NEW_STATUS)
    }
    reject_reason = order_rules.refusal(
        order_rules.intake_rules(fields), order_rules.create_rules(fields, legacy=True)
    )
    validated = materialize(
        parsed.withColumn("refusal", reject_reason).drop("items_text")
    )

    new_ids = allocate_order_ids(
        book, validated.where(col("refusal").isNull()), "form_id"
    )
    outcome = coalesce(
        "refusal", when(col("id").isNull(), "duplicate_number").otherwise("created")
    )
    forms_with_ids = validated.join(
        new_ids.frame.drop("order_number"), "form_id", "left"
    )
    evaluated = forms_with_ids.withColumn("outcome", outcome).drop("refusal")
    created = evaluated.where(col("id").isNotNull()).withColumn(
        "items", items.encode_items(col("items"))
    )
    orders = book.orders.unionByName(
        created.withColumn("status", fields["status"]).select(book.orders.columns)
    )
    return SubmissionResult(evaluated, OrderBook(orders, book.last_id + new_ids.rows))
