"""Queries that apply the ``order_requests`` log to ``order_book`` in batch, serial or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.jobs import orders as jobs
from ledgerloom.operators.orders import changes, history, legacy, serial
from ledgerloom.operators.orders.book import OrderBook
from ledgerloom.operators.orders.changes import ChangeBatch
from ledgerloom.operators.orders.reports import with_items_as_text
from ledgerloom.operators.orders.requests import ALL_OPS, CHANGE_OPS
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import new_scratch_path, temporary_folder
from ledgerloom.queries.legacy_orders import DISPLAY_SQL as LEGACY_DISPLAY_SQL
from ledgerloom.queries.order_reports import (
    DASHBOARD_SQL,
    DISPLAY_SQL,
    LISTED_COLUMNS_SQL,
)
from ledgerloom.queries.order_validation import (
    VALIDATED_REQUESTS_SQL,
    VERSION_COMPARISON_SQL,
)
from ledgerloom.schemas import ORDER, ORDER_FIELDS
from ledgerloom.sources import order_store, releases
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.streaming import feeds
from ledgerloom.streaming import orders as streams


def _inputs(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "order_book"), table_path(data_dir, "order_requests")


def _evaluate_requests(
    spark: SparkSession, data_dir: str, ops: Sequence[str] = CHANGE_OPS
) -> ChangeBatch:
    book = OrderBook.of(read_table(spark, data_dir, "order_book"))
    return changes.apply_requests(
        book, read_table(spark, data_dir, "order_requests"), ops
    )


def _publish_and_read(df: DataFrame, table_name: str) -> DataFrame:
    return releases.publish(
        new_scratch_path(df.sparkSession, table_name), {table_name: df}
    ).table(table_name)


def _merge_and_read(
    spark: SparkSession, data_dir: str, ops: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Merge the requests whose operation is in ``ops`` and read back the resulting orders table."""
    output_path = new_scratch_path(spark, "orders")
    jobs.apply_changes(spark, *_inputs(data_dir), output_path, ops)
    return with_items_as_text(
        releases.require_release(spark, output_path)
        .table("orders")
        .select(*ORDER.names, *extra_cols)
    )


def _batch_sql(
    condition: str = "op IN ('create', 'patch', 'delete')",
    book: str = "order_book",
    log: str = VALIDATED_REQUESTS_SQL,
) -> str:
    """Build a WITH clause defining the ``outcomes`` of requests matching ``condition`` and the ``final`` orders."""
    latest_values_sql = ", ".join(
        f"arg_max({field}, seq) FILTER ('{field}' IN set_fields) AS {field}"
        for field in ORDER_FIELDS
    )
    merged_fields_sql = ", ".join(
        f"coalesce(edits.{field}, known.{field}) AS {field}" for field in ORDER_FIELDS
    )
    return f"""
WITH calls AS MATERIALIZED (SELECT * FROM ({log}) WHERE {condition}),
created AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM {book}) + row_number() OVER (ORDER BY seq) AS id
    FROM (SELECT * FROM calls ANTI JOIN {book} USING (order_number) WHERE op = 'create' AND valid
          QUALIFY seq = min(seq) OVER (PARTITION BY order_number))),
known AS (
    SELECT *, NULL::BIGINT AS created_seq, NULL::TIMESTAMP AS created_at FROM {book}
    UNION ALL
    SELECT id, order_number, items, amount, delivery_address, coalesce(status, 'новый'), seq, received_at FROM created),
reaching AS (
    SELECT calls.* FROM calls JOIN known ON id = order_id AND (created_seq IS NULL OR created_seq < seq)
    WHERE op <> 'create'
    QUALIFY (seq > min(seq) FILTER (op = 'delete') OVER (PARTITION BY id)) IS NOT TRUE),
owners AS (
    SELECT order_number, first(id ORDER BY seq NULLS FIRST) AS owner
    FROM (SELECT order_number, id, NULL AS seq FROM known
          UNION ALL
          SELECT order_number, order_id, seq FROM reaching WHERE valid)
    GROUP BY order_number),
outcomes AS (
    SELECT calls.* REPLACE (if(calls.op = 'create', created.id, calls.order_id) AS order_id), CASE
        WHEN NOT calls.valid THEN 'invalid'
        WHEN calls.op = 'create' THEN if(created.id IS NULL, 'duplicate_number', 'created')
        WHEN seq NOT IN (SELECT seq FROM reaching) THEN 'not_found'
        WHEN owner <> calls.order_id THEN 'duplicate_number'
        ELSE CASE calls.op WHEN 'patch' THEN 'updated' WHEN 'delete' THEN 'deleted' ELSE 'found' END END AS outcome
    FROM calls LEFT JOIN created USING (seq) LEFT JOIN owners ON owners.order_number = calls.order_number),
edits AS (SELECT order_id AS id, count(*) AS patches, {latest_values_sql} FROM outcomes WHERE outcome = 'updated' GROUP BY 1),
final AS (
    SELECT id, {merged_fields_sql}, created_seq, coalesce(patches, 0) AS patches FROM known LEFT JOIN edits USING (id)
    WHERE id NOT IN (SELECT order_id FROM outcomes WHERE outcome = 'deleted'))
"""


def insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk insert orders: validate, reject duplicate order numbers and assign ids. New orders have ``created_seq``."""
    return _merge_and_read(spark, data_dir, ["create"], "created_seq")


INSERTED_ORDERS_SQL = (
    _batch_sql("op = 'create'") + f"SELECT {LISTED_COLUMNS_SQL}, created_seq FROM final"
)


def patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk update orders, overwriting only the supplied fields. ``patches`` counts accepted updates per order."""
    return _merge_and_read(spark, data_dir, ["patch"], "patches")


PATCHED_ORDERS_SQL = (
    _batch_sql("op = 'patch'") + f"SELECT {LISTED_COLUMNS_SQL}, patches FROM final"
)


def set_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status-only updates and return each order's old status, new status and update count."""
    output_path = new_scratch_path(spark, "orders")
    jobs.merge_status_updates(spark, *_inputs(data_dir), output_path)
    orders = releases.require_release(spark, output_path).table("orders")
    return orders.select("id", "old_status", "status", col("patches").alias("updates"))


UPDATED_STATUSES_SQL = (
    _batch_sql("op = 'patch' AND set_fields = ['status']")
    + "SELECT id, old.status AS old_status, final.status, patches AS updates FROM order_book old JOIN final USING (id)"
)


def delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk delete orders by id, rejecting unmatched requests, and return the remaining orders."""
    return _merge_and_read(spark, data_dir, ["delete"])


REMAINING_ORDERS_SQL = (
    _batch_sql("op = 'delete'") + f"SELECT {LISTED_COLUMNS_SQL} FROM final"
)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all creates, patches and deletes into the orders table in one batch and read back the result."""
    return _merge_and_read(spark, data_dir, CHANGE_OPS)


CHANGED_ORDERS_SQL = _batch_sql() + f"SELECT {LISTED_COLUMNS_SQL} FROM final"


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes, refresh the listing and dashboard, and return the listing joined to per-status metrics."""
    orders_path = new_scratch_path(spark, "orders")
    reports_path = new_scratch_path(spark, "reports")
    jobs.apply_changes(spark, *_inputs(data_dir), orders_path)
    jobs.refresh_reports(spark, orders_path, reports_path)
    release = releases.require_release(spark, reports_path)
    listing = release.table("listing")
    metrics = release.table("dashboard").drop("revenue_text")
    return lookup(listing, metrics, ["status"]).select(
        *listing.columns, *metrics.drop("status").columns
    )


REFRESHED_REPORTS_SQL = f"""{_batch_sql()}
FROM (WITH order_book AS (FROM final)
      SELECT * EXCLUDE (revenue_text) FROM ({DISPLAY_SQL}) JOIN ({DASHBOARD_SQL}) USING (status))
"""


def apply_legacy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into ``legacy_orders`` using the legacy rules and read back the result with item names."""
    output_path = new_scratch_path(spark, "orders")
    requests_path = table_path(data_dir, "order_requests")
    jobs.apply_legacy_changes(
        spark, table_path(data_dir, "legacy_orders"), requests_path, output_path
    )
    return legacy.format_for_display(order_store.read_orders(spark, output_path))


_LEGACY_REQUESTS_SQL = f"""
SELECT calls.* REPLACE (coalesce(legacy_errors = '', true) AS valid, if(calls.op = 'patch', status, NULL) AS status,
                        coalesce(list_aggregate(doc ->> '$.items[*]', 'string_agg', ', '), '') AS items)
FROM ({VALIDATED_REQUESTS_SQL}) calls LEFT JOIN ({VERSION_COMPARISON_SQL}) USING (seq)
"""
CHANGED_LEGACY_ORDERS_SQL = (
    _batch_sql(
        book=f"(SELECT * RENAME (item_names AS items) FROM ({LEGACY_DISPLAY_SQL}))",
        log=_LEGACY_REQUESTS_SQL,
    )
    + "SELECT id, order_number, items AS item_names, amount, delivery_address, status FROM final"
)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a response log with the outcome of every request in the batch, including lookups."""
    return _publish_and_read(
        _evaluate_requests(spark, data_dir, ALL_OPS).responses(), "responses"
    )


REQUEST_OUTCOMES_SQL = (
    _batch_sql("op IN ('create', 'patch', 'delete', 'get')")
    + "SELECT seq, op, order_id, outcome FROM outcomes"
)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batch's net inserts, updates and deletes for systems that replicate the orders table."""
    return _publish_and_read(
        history.diff_batch(_evaluate_requests(spark, data_dir)), "diff"
    ).select("id", "change_type", "changed_fields")


_CHANGED_FIELDS_SQL = ", ".join(
    f"if(old.{field} IS DISTINCT FROM new.{field}, '{field}', NULL)"
    for field in ORDER_FIELDS
)
SNAPSHOT_DIFF_SQL = f"""{_batch_sql()}
SELECT coalesce(old.id, new.id) AS id,
       CASE WHEN old.id IS NULL THEN 'insert' WHEN new.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       if(change_type = 'update', concat_ws(',', {_CHANGED_FIELDS_SQL}), NULL) AS changed_fields
FROM order_book old FULL JOIN final new ON old.id = new.id WHERE changed_fields IS DISTINCT FROM ''
"""


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each order's status history (SCD Type 2), rebuilt from the accepted requests."""
    return _publish_and_read(
        history.build_status_history(_evaluate_requests(spark, data_dir)), "history"
    )


STATUS_HISTORY_SQL = f"""{_batch_sql()},
turns AS (
    SELECT * FROM (
        SELECT id, NULL AS seq, status, created_at AS valid_from FROM known
        UNION ALL
        SELECT order_id, seq, status, received_at FROM outcomes WHERE outcome = 'updated' AND status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT id, (row_number() OVER in_turn)::INT AS version, status, valid_from,
       coalesce(lead(valid_from) OVER in_turn, deleted_at) AS valid_to
FROM turns
LEFT JOIN (SELECT order_id AS id, received_at AS deleted_at FROM outcomes WHERE outcome = 'deleted') USING (id)
WINDOW in_turn AS (PARTITION BY id ORDER BY seq NULLS FIRST)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between order statuses, with the mean time spent in the previous status."""
    return history.summarize_status_transitions(
        history.build_status_history(_evaluate_requests(spark, data_dir))
    )


STATUS_TRANSITIONS_SQL = f"""
SELECT status AS from_status, to_status, count(*) AS moves, count(DISTINCT id) AS order_count,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) / 1e6) AS avg_seconds
FROM (SELECT *, lead(status) OVER (PARTITION BY id ORDER BY version) AS to_status FROM ({STATUS_HISTORY_SQL}))
WHERE to_status IS NOT NULL GROUP BY ALL
"""


def serial_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's outcome under serial execution, where a released order number is immediately reusable."""
    orders = read_table(spark, data_dir, "order_book")
    requests = read_table(spark, data_dir, "order_requests")
    return serial.compute_serial_outcomes(orders, requests)


def _replay_deliveries(
    spark: SparkSession, data_dir: str, with_statistics: bool
) -> str:
    snapshot_path = table_path(data_dir, "order_book")
    output_path = new_scratch_path(spark, "stream")
    batches = feeds.split_by_range(
        read_table(spark, data_dir, "order_requests"), "batch_no"
    )
    feed_dir = temporary_folder(spark).path
    feeds.replay(
        batches,
        feed_dir,
        lambda stream: streams.process_request_stream(
            stream, snapshot_path, output_path, with_statistics
        ),
    )
    return output_path


def changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the orders table from a stream of daily batches across a restart, and return the final table."""
    output_path = _replay_deliveries(spark, data_dir, with_statistics=False)
    return with_items_as_text(
        streams.read_current_book(
            spark, table_path(data_dir, "order_book"), output_path
        ).orders
    )


def dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and items sold per status, as recorded after each batch in the stream."""
    return streams.read_statistics_history(
        spark, _replay_deliveries(spark, data_dir, with_statistics=True)
    )
