"""Parse and validate order service requests. A malformed body marks its row invalid and never fails the job."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    isnotnull,
    posexplode_outer,
    struct,
    transform,
    when,
)

from ledgerloom.functions import json_values, order_rules
from ledgerloom.functions.items import encode_items
from ledgerloom.functions.order_rules import Rules
from ledgerloom.schemas import ORDER_FIELDS

BODY_OPS = ("create", "patch")
CHANGE_OPS = (*BODY_OPS, "delete")
ALL_OPS = (*CHANGE_OPS, "get")


def is_op(*ops: str) -> Column:
    """Return whether the request's ``op`` is one of ``ops``."""
    return col("op").isin(*ops)


def deduplicate_requests(requests: DataFrame, *ops: str) -> DataFrame:
    """Filter requests to the given operations and drop duplicate deliveries, leaving one row per ``seq``.

    Rows with the same ``seq`` are identical. ``distinct`` allows a hash aggregate, whereas deduplicating by key sorts.
    """
    if unknown_ops := sorted(set(ops) - set(ALL_OPS)):
        raise ValueError(
            f"{unknown_ops} is not among the kinds of request {list(ALL_OPS)}"
        )
    return requests.where(is_op(*ops)).distinct()


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse create and patch bodies into typed order columns. Missing, null or wrongly typed fields become null.

    ``parsed`` is true if the body is a single JSON object. ``set_fields`` lists the fields present in the body, and
    ``filled_fields`` lists those with a non-null value.
    """
    return _with_parsed_body(requests).select(*requests.columns, *_typed_body_columns())


def validate_creates(requests: DataFrame) -> DataFrame:
    """Deduplicate and parse creates, adding ``errors`` and ``valid`` based on the service's rules."""
    return _with_validation_result(
        parse_bodies(deduplicate_requests(requests, "create")), _create_errors()
    )


def validate_patches(requests: DataFrame) -> DataFrame:
    """Deduplicate and parse patches, adding ``errors`` and ``valid``. Does not check that the order exists."""
    return _with_validation_result(
        parse_bodies(deduplicate_requests(requests, "patch")), _patch_errors()
    )


def validate_intake(requests: DataFrame) -> DataFrame:
    """Deduplicate and parse creates, adding ``errors`` and ``valid`` based on the intake form's rules."""
    parsed = parse_bodies(deduplicate_requests(requests, "create"))
    return _with_validation_result(
        parsed, _validation_errors(order_rules.intake_rules(_order_field_columns()))
    )


def compare_versions(requests: DataFrame) -> DataFrame:
    """Validate distinct creates and patches against the current (``errors``) and legacy (``legacy_errors``) rules.

    The legacy service took items as plain names. A request that passes only the legacy rules indicates an outdated client.
    """
    parsed = _with_parsed_body(deduplicate_requests(requests, *BODY_OPS)).select(
        "seq", "op", "members", *_typed_body_columns()
    )
    return (
        parsed.withColumn("errors", _request_errors())
        .withColumn("items", _item_names())
        .select(
            "seq", "op", "errors", _request_errors(legacy=True).alias("legacy_errors")
        )
    )


def validate_legacy_requests(requests: DataFrame) -> DataFrame:
    """Like ``validate_requests``, but for the legacy service, which stores items as a JSON array of names.

    The legacy service validates the status of a create but does not store it.
    """
    with_members = _with_parsed_body(deduplicate_requests(requests, *CHANGE_OPS))
    parsed = with_members.select(
        *requests.columns, "members", *_typed_body_columns()
    ).withColumn("items", _item_names())
    storage_columns = {
        "items": encode_items(col("items")),
        "status": when(is_op("patch"), col("status")),
    }
    validated = _with_validation_result(parsed, _request_errors(legacy=True))
    return validated.withColumns(storage_columns).drop(
        "body", "members", "filled_fields"
    )


def validate_requests(requests: DataFrame, *ops: str) -> DataFrame:
    """Deduplicate, parse and validate requests for ``ops`` using each operation's rules, then drop the raw body."""
    parsed = parse_bodies(deduplicate_requests(requests, *ops))
    return _with_validation_result(parsed, _request_errors()).drop(
        "body", "filled_fields"
    )


def validate_items(requests: DataFrame) -> DataFrame:
    """Return one row per submitted item, with its 0-based ``item_no`` and validation ``errors``."""
    parsed = parse_bodies(deduplicate_requests(requests, *BODY_OPS))
    # With an inner explode, Spark would infer a non-empty filter that parses every body a second time.
    exploded = parsed.select("seq", posexplode_outer("items").alias("item_no", "item"))
    errors = order_rules.get_failed_fields(order_rules.item_rules(col("item")))
    return exploded.where(col("item_no").isNotNull()).select(
        "seq", "item_no", "item.*", errors.alias("errors")
    )


def _with_parsed_body(requests: DataFrame) -> DataFrame:
    json_values.allow_duplicate_keys(requests.sparkSession)
    body = when(is_op(*BODY_OPS), col("body"))
    return requests.withColumn(
        "members", json_values.as_object(json_values.parse(body), ORDER_FIELDS)
    )


def _parse_items(value: Column) -> Column:
    return transform(
        json_values.as_objects(value, ["name", "quantity"]),
        lambda item: struct(
            json_values.as_text(item["name"]).alias("name"),
            json_values.as_whole_number(item["quantity"]).alias("quantity"),
        ),
    )


# Cache the large expressions: building one takes hundreds of JVM calls, and streaming jobs need them repeatedly.
@cache
def _typed_body_columns() -> tuple[Column, ...]:
    members = col("members")
    parsers = dict.fromkeys(ORDER_FIELDS, json_values.as_text) | {
        "items": _parse_items,
        "amount": json_values.as_number,
    }

    def filter_fields(predicate: Callable[[Column], Column]) -> Column:
        matching = array(
            *(when(predicate(members[field]), field) for field in ORDER_FIELDS)
        )
        return when(members.isNotNull(), array_compact(matching))

    return (
        members.isNotNull().alias("parsed"),
        filter_fields(isnotnull).alias("set_fields"),
        filter_fields(json_values.has_value).alias("filled_fields"),
        *(parse(members[field]).alias(field) for field, parse in parsers.items()),
    )


@cache
def _create_errors(legacy: bool = False) -> Column:
    """Return the invalid fields of a parsed create. The status may be missing or null, but not wrongly typed."""
    rules = order_rules.create_rules(_order_field_columns(), legacy)
    has_valid_status_type = col("status").isNotNull() | ~array_contains(
        "filled_fields", "status"
    )
    return _validation_errors(
        {**rules, "status": rules["status"] & has_valid_status_type}
    )


@cache
def _patch_errors(legacy: bool = False) -> Column:
    """Return the invalid fields of a parsed patch. Omitted fields always pass."""
    rules = order_rules.patch_rules(_order_field_columns(), legacy)
    return _validation_errors(
        {
            field: ~array_contains("set_fields", field) | rule
            for field, rule in rules.items()
        }
    )


def _request_errors(legacy: bool = False) -> Column:
    return (
        when(is_op("create"), _create_errors(legacy))
        .when(is_op("patch"), _patch_errors(legacy))
        .otherwise("")
    )


def _item_names() -> Column:
    return transform(json_values.as_array(col("members.items")), json_values.as_text)


def _order_field_columns() -> dict[str, Column]:
    return {field: col(field) for field in ORDER_FIELDS}


def _validation_errors(rules: Rules) -> Column:
    return when(col("parsed"), order_rules.get_failed_fields(rules)).otherwise("body")


def _with_validation_result(parsed: DataFrame, errors: Column) -> DataFrame:
    return parsed.withColumn("errors", errors).withColumn("valid", col("errors") == "")
