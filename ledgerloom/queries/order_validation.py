"""Queries that parse and validate the JSON request bodies in ``order_requests``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size

from ledgerloom.jobs import orders as jobs
from ledgerloom.operators.orders import requests
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.queries.order_reports import VALID_ITEMS_SQL, VALID_NUMBER_SQL
from ledgerloom.schemas import ORDER_FIELDS
from ledgerloom.sources.tables import read_table

_VALIDATION_COLUMNS = ("seq", "valid", "errors")


def _text_sql(json_expr: str, key: str) -> str:
    return f"if(json_type({json_expr}, '$.{key}') = 'VARCHAR', {json_expr} ->> '$.{key}', NULL)"


def _number_sql(json_expr: str, key: str) -> str:
    numeric_text = f"regexp_extract({json_expr} ->> '$.{key}', '^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$')"
    return f"list_filter([TRY_CAST({numeric_text} AS DOUBLE)], lambda number: isfinite(number))[1]"


_QUANTITY_SQL = _number_sql("element", "quantity")
TYPED_REQUESTS_SQL = f"""
SELECT * EXCLUDE (body), doc IS NOT NULL AS parsed,
       [field FOR field IN {list(ORDER_FIELDS)} IF list_contains(json_keys(doc), field)] AS set_fields,
       {_text_sql("doc", "order_number")} AS order_number,
       [struct_pack(name := {_text_sql("element", "name")},
                    quantity := if({_QUANTITY_SQL} % 1 = 0, TRY_CAST({_QUANTITY_SQL} AS BIGINT), NULL))
        FOR element IN if(json_type(doc, '$.items') = 'ARRAY', json_extract(doc, '$.items[*]'), NULL)] AS items,
       {_number_sql("doc", "amount")} AS amount,
       {_text_sql("doc", "delivery_address")} AS delivery_address,
       {_text_sql("doc", "status")} AS status
FROM (SELECT *, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AND op IN ('create', 'patch'), body, NULL)::JSON AS doc
      FROM (SELECT DISTINCT * FROM order_requests))
"""
VALIDATED_REQUESTS_SQL = f"""
SELECT *, CASE
    WHEN op NOT IN ('create', 'patch') THEN ''
    WHEN NOT parsed THEN 'body'
    WHEN op = 'create' THEN concat_ws(',',
        if({VALID_NUMBER_SQL}, NULL, 'order_number'),
        if({VALID_ITEMS_SQL}, NULL, 'items'),
        if(amount > 0, NULL, 'amount'),
        if(length(delivery_address) >= 5, NULL, 'delivery_address'),
        if(length(status) <= 50 OR coalesce(json_type(doc, '$.status'), 'NULL') = 'NULL', NULL, 'status'))
    ELSE concat_ws(',',
        if('order_number' NOT IN set_fields OR order_number IS NOT NULL, NULL, 'order_number'),
        if('items' NOT IN set_fields OR {VALID_ITEMS_SQL}, NULL, 'items'),
        if('amount' NOT IN set_fields OR amount > 0, NULL, 'amount'),
        if('delivery_address' NOT IN set_fields OR delivery_address IS NOT NULL, NULL, 'delivery_address'),
        if('status' NOT IN set_fields OR length(status) <= 50, NULL, 'status')) END AS errors,
    errors = '' AS valid
FROM ({TYPED_REQUESTS_SQL})
"""


def read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write create and patch bodies as typed columns, quarantine malformed ones, and return each request's fields."""
    typed_df = jobs.write_typed_requests(
        read_table(spark, data_dir, "order_requests"),
        new_scratch_path(spark, "typed_requests"),
    )
    return typed_df.select(
        "seq",
        "parsed",
        array_join("set_fields", ",").alias("set_fields"),
        "order_number",
        array_size("items").alias("item_count"),
        "amount",
        "delivery_address",
        "status",
    )


REQUEST_FIELDS_SQL = f"""
SELECT seq, parsed, if(parsed, coalesce(list_aggregate(set_fields, 'string_agg', ','), ''), NULL) AS set_fields,
       order_number, len(items)::INT AS item_count, amount, delivery_address, status
FROM ({TYPED_REQUESTS_SQL}) WHERE op IN ('create', 'patch')
"""


def validate_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each create request against the service's rules and list its invalid fields."""
    return requests.validate_creates(
        read_table(spark, data_dir, "order_requests")
    ).select(*_VALIDATION_COLUMNS)


CREATE_VALIDATION_SQL = (
    f"SELECT seq, valid, errors FROM ({VALIDATED_REQUESTS_SQL}) WHERE op = 'create'"
)


def validate_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each patch request and list its invalid fields. Explicit nulls fail; omitted fields are allowed."""
    return requests.validate_patches(
        read_table(spark, data_dir, "order_requests")
    ).select(*_VALIDATION_COLUMNS)


PATCH_VALIDATION_SQL = (
    f"SELECT seq, valid, errors FROM ({VALIDATED_REQUESTS_SQL}) WHERE op = 'patch'"
)


def validate_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each create request against the entry form's rules and list its invalid fields."""
    return requests.validate_intake(
        read_table(spark, data_dir, "order_requests")
    ).select(*_VALIDATION_COLUMNS)


INTAKE_VALIDATION_SQL = f"""
SELECT seq, errors = '' AS valid, errors FROM (
    SELECT seq, if(NOT parsed, 'body', concat_ws(',',
        if(order_number <> '', NULL, 'order_number'),
        if(len(items) > 0, NULL, 'items'),
        if(amount >= 0.01, NULL, 'amount'),
        if(delivery_address <> '', NULL, 'delivery_address'),
        if(status NOT IN ('новый', 'в обработке', 'отправлен', 'доставлен', 'отменён'), 'status', NULL))) AS errors
    FROM ({TYPED_REQUESTS_SQL}) WHERE op = 'create')
"""


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate create and patch requests against the current and legacy service rules to find outdated clients."""
    return requests.compare_versions(read_table(spark, data_dir, "order_requests"))


VERSION_COMPARISON_SQL = f"""
SELECT seq, op, errors, if(NOT parsed, 'body', coalesce(list_aggregate([field FOR field IN {list(ORDER_FIELDS)} IF CASE
    WHEN field <> 'items' THEN field IN string_split(errors, ',')
    WHEN op = 'patch' AND field NOT IN set_fields THEN false
    ELSE items IS NULL OR (op = 'create' AND len(items) = 0)
         OR NOT list_has_all(['VARCHAR'], json_type(doc, '$.items[*]')) END], 'string_agg', ','), '')) AS legacy_errors
FROM ({VALIDATED_REQUESTS_SQL}) WHERE op IN ('create', 'patch')
"""


def validate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request item, with its array index and any name or quantity validation errors."""
    return requests.validate_items(read_table(spark, data_dir, "order_requests"))


ITEM_VALIDATION_SQL = f"""
SELECT seq, item_no::INT AS item_no, item.name AS name, item.quantity AS quantity, concat_ws(',',
    if(length(item.name) BETWEEN 1 AND 100, NULL, 'name'),
    if(item.quantity BETWEEN 1 AND 10000, NULL, 'quantity')) AS errors
FROM (SELECT seq, unnest(range(len(items))) AS item_no, unnest(items) AS item FROM ({TYPED_REQUESTS_SQL}))
"""
