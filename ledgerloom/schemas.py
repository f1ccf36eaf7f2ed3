"""Explicit schemas for the standard tables, so readers can skip schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()

# ``step`` is the hour number. ``isfraud`` is the ground-truth label; ``isflaggedfraud`` is the source system's alert.
PAYMENT = _build_struct_type(
    step=_INT,
    type=_STRING,
    amount=_DOUBLE,
    nameorig=_STRING,
    oldbalanceorg=_DOUBLE,
    newbalanceorig=_DOUBLE,
    namedest=_STRING,
    oldbalancedest=_DOUBLE,
    newbalancedest=_DOUBLE,
    isfraud=_INT,
    isflaggedfraud=_INT,
)
LOADED_PAYMENT = StructType([*PAYMENT, StructField("load_day", _INT)])
LANDED_LINE = _build_struct_type(file_id=_LONG, line_no=_LONG, line_text=_STRING)

CLIENT = _build_struct_type(
    client_id=_LONG, credit_score=_INT, income=_INT, debt=_INT, overdue=_STRING
)

ITEMS = ArrayType(_build_struct_type(name=_STRING, quantity=_INT))
ORDER = _build_struct_type(
    id=_LONG,
    order_number=_STRING,
    items=ITEMS,
    amount=_DOUBLE,
    delivery_address=_STRING,
    status=_STRING,
)
# Order fields that a request can set.
ORDER_FIELDS = tuple(name for name in ORDER.names if name != "id")
# Orders from the legacy database have no status and store their items as a JSON string.
LEGACY_ORDER = _build_struct_type(
    id=_LONG,
    order_number=_STRING,
    items=_STRING,
    amount=_DOUBLE,
    delivery_address=_STRING,
)
ORDER_REQUEST = _build_struct_type(
    seq=_LONG,
    batch_no=_INT,
    received_at=_TIMESTAMP_NTZ,
    op=_STRING,
    order_id=_LONG,
    body=_STRING,
)
ORDER_FORM = _build_struct_type(
    form_id=_LONG,
    submitted_at=_TIMESTAMP_NTZ,
    order_number=_STRING,
    items_text=_STRING,
    amount=_DOUBLE,
    delivery_address=_STRING,
    status=_STRING,
)
CART_EVENT = _build_struct_type(
    seq=_LONG,
    session_id=_LONG,
    happened_at=_TIMESTAMP_NTZ,
    op=_STRING,
    item_name=_STRING,
    quantity=_INT,
    item_index=_INT,
    order_number=_STRING,
    amount=_DOUBLE,
    delivery_address=_STRING,
    status=_STRING,
)

MESSAGE = _build_struct_type(
    seq=_LONG, published_at=_TIMESTAMP_NTZ, routing_key=_STRING, payload=_STRING
)
QUEUE = _build_struct_type(queue_name=_STRING, durable=BooleanType())

TABLES = {
    "transactions": LOADED_PAYMENT,
    "tx_landing": LANDED_LINE,
    "tx_redelivery": LANDED_LINE,
    "credit_clients": CLIENT,
    "order_book": ORDER,
    "legacy_orders": LEGACY_ORDER,
    "order_requests": ORDER_REQUEST,
    "order_forms": ORDER_FORM,
    "cart_events": CART_EVENT,
    "queue_messages": MESSAGE,
    "declared_queues": QUEUE,
}
