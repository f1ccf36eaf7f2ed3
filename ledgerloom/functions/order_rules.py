"""Validation rules for the order service and its entry form.

A rule set maps each field to a predicate; a null result counts as a failure. Lengths are measured in code points,
without trimming. ``legacy`` selects the rules of the legacy service, whose items are plain names of any length.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    forall,
    isnan,
    length,
    lit,
    when,
)

from ledgerloom.functions.text import is_filled

# Statuses available in the entry form: new, processing, shipped, delivered, cancelled.
STATUSES = ("новый", "в обработке", "отправлен", "доставлен", "отменён")
NEW_STATUS = STATUSES[0]
CANCELLED_STATUS = STATUSES[-1]

# Order field limits.
MAX_NUMBER_LENGTH = 50
MAX_ITEM_NAME_LENGTH = 100
MAX_QUANTITY = 10_000
MIN_ADDRESS_LENGTH = 5
MAX_STATUS_LENGTH = 50
MIN_FORM_AMOUNT = 0.01

Rules = Mapping[str, Column]
# Any object that returns a column when indexed by field name: a struct column, a DataFrame or a mapping.
Fields = Column | DataFrame | Mapping[str, Column]


def is_valid_number(number: Column) -> Column:
    """Check an order number's length and format.

    Only Unicode letters, digits, ``-`` and ``_`` are allowed, and at least one letter or digit is required.
    """
    return (length(number) <= MAX_NUMBER_LENGTH) & number.rlike(
        r"\A[-_]*[\p{L}\p{N}][-_\p{L}\p{N}]*\z"
    )


def item_rules(item: Fields) -> Rules:
    """Return the service's validation rules for a single item."""
    return {
        "name": length(item["name"]).between(1, MAX_ITEM_NAME_LENGTH),
        "quantity": item["quantity"].between(1, MAX_QUANTITY),
    }


def _all_items_valid(items: Column, legacy: bool) -> Column:
    return forall(
        items, lambda item: item.isNotNull() if legacy else passes(item_rules(item))
    )


def create_rules(order: Fields, legacy: bool = False) -> Rules:
    """Return the service's rules for a new order. Status is optional, and only the legacy service requires an item."""
    items_valid = _all_items_valid(order["items"], legacy)
    return {
        "order_number": is_valid_number(order["order_number"]),
        "items": (
            items_valid & (array_size(order["items"]) > 0) if legacy else items_valid
        ),
        "amount": (order["amount"] > 0) & ~isnan(order["amount"]),
        "delivery_address": length(order["delivery_address"]) >= MIN_ADDRESS_LENGTH,
        "status": order["status"].isNull()
        | (length(order["status"]) <= MAX_STATUS_LENGTH),
    }


def patch_rules(order: Fields, legacy: bool = False) -> Rules:
    """Return the service's rules for the fields supplied in a patch.

    Supplied fields must be non-null. The order number and address are not otherwise validated.
    """
    unchecked = dict.fromkeys(("order_number", "delivery_address"), lit(True))
    rules = {
        **create_rules(order, legacy),
        **unchecked,
        "items": _all_items_valid(order["items"], legacy),
    }
    return {field: order[field].isNotNull() & rule for field, rule in rules.items()}


def intake_rules(order: Fields) -> Rules:
    """Return the client-side rules that the entry form applies before submission."""
    return {
        "order_number": is_filled(order["order_number"]),
        "items": array_size(order["items"]) > 0,
        "amount": (order["amount"] >= MIN_FORM_AMOUNT) & ~isnan(order["amount"]),
        "delivery_address": is_filled(order["delivery_address"]),
        "status": order["status"].isNull() | order["status"].isin(*STATUSES),
    }


def passes(rules: Rules) -> Column:
    """Check whether all rules pass. The result is never null."""
    return reduce(and_, rules.values()).eqNullSafe(True)


def refusal(form_rules: Rules, service_rules: Rules) -> Column:
    """Return the rejection reason: ``incomplete`` if form rules fail, ``invalid`` if service rules fail, else null."""
    return when(~passes(form_rules), "incomplete").when(
        ~passes(service_rules), "invalid"
    )


def get_failed_fields(rules: Rules) -> Column:
    """Return the comma-separated names of fields that fail validation, or an empty string if all pass."""
    return concat_ws(
        ",", *(when(~rule.eqNullSafe(True), field) for field, rule in rules.items())
    )
