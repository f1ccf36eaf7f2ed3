"""Lists of ordered items: arrays of ``(name, quantity)`` in entry order, in which equal names are never merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from ledgerloom.functions import json_values
from ledgerloom.functions.text import is_filled, strip


def filter_complete_items(items: Column) -> Column:
    """Return the items with a non-null name and quantity."""
    return F.filter(
        items, lambda item: item["name"].isNotNull() & item["quantity"].isNotNull()
    )


def join_names(names: Column) -> Column:
    """Join names as ``mouse, laptop``, or return an empty string if there are none."""
    return concat_ws(", ", names)


def items_text(items: Column) -> Column:
    """Format complete items as ``mouse (10), laptop (2)``. An empty array yields an empty string; null yields null."""
    labels = transform(
        items, lambda item: concat(item["name"], lit(" ("), item["quantity"], lit(")"))
    )
    return array_join(labels, ", ")


def total_quantity(items: Column) -> Column:
    """Return the total quantity of the complete items, or 0 if there are none."""
    return sum_quantities(filter_complete_items(items))


def sum_quantities(items: Column) -> Column:
    """Sum all non-null quantities, including those of unnamed items. Return 0 if there are none."""
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(items["quantity"], zero, lambda acc, qty: acc + coalesce(qty, zero)),
        zero,
    )


def names_from_text(text: Column) -> Column:
    """Split newline-delimited text into names, stripping whitespace and dropping blank lines."""
    return F.filter(transform(split(coalesce(text, lit("")), "\n"), strip), is_filled)


def build_item(name: Column, quantity: Column) -> Column:
    """Build an item struct from customer input, stripping the name and defaulting the quantity to 1."""
    return struct(
        strip(name).alias("name"), coalesce(quantity, lit(1)).alias("quantity")
    )


def append_item(items: Column, item: Column) -> Column:
    """Append an item to the array, unless its name is null or empty."""
    return when(is_filled(item["name"]), concat(items, array(item))).otherwise(items)


def remove_item_at(items: Column, index: Column) -> Column:
    """Remove the item at a 0-based index. A null or out-of-range index leaves the array unchanged."""
    return when(
        (index >= 0) & (index < size(items)),
        concat(F.slice(items, 1, index), F.slice(items, index + 2, size(items))),
    ).otherwise(items)


def decode_items(text: Column) -> Column:
    """Parse items from a JSON array in either storage format: plain names (quantity 1) or name/quantity objects.

    Other elements are skipped. Input that is not a JSON array yields an empty array.
    """

    def decode_item(element: Column) -> Column:
        plain_name = json_values.as_text(element)
        quantity = json_values.as_integer(
            json_values.get_field(element, "quantity")
        ).try_cast("int")
        return struct(
            coalesce(
                json_values.as_text(json_values.get_field(element, "name")), plain_name
            ).alias("name"),
            coalesce(quantity, when(plain_name.isNotNull(), 1)).alias("quantity"),
        )

    elements = json_values.as_array(json_values.parse(text))
    return coalesce(filter_complete_items(transform(elements, decode_item)), array())


def encode_items(items: Column) -> Column:
    """Serialize an array of items or plain names to JSON."""
    return to_json(items)
