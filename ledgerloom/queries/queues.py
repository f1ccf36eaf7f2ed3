"""Routing, consumer and metrics queries over the ``queue_messages`` published to ``declared_queues``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import queues as reports
from ledgerloom.plans.scratch import new_scratch_path, temporary_folder
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.streaming import feeds, queues


def _read_message_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return feeds.split_by_range(read_table(spark, data_dir, "queue_messages"), "seq")


def route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the message stream into durable queues and return the stored messages."""
    registry_path = table_path(data_dir, "declared_queues")
    store_path = new_scratch_path(spark, "queues")
    feed_dir = temporary_folder(spark).path
    feeds.replay(
        _read_message_batches(spark, data_dir),
        feed_dir,
        lambda messages: queues.route(messages, registry_path, store_path),
    )
    return queues.read_stored_messages(spark, store_path)


ROUTED_MESSAGES_SQL = """
SELECT queue_name, seq, published_at, payload FROM queue_messages JOIN declared_queues ON queue_name = routing_key
"""


def declare_while_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the first batch to the durable queues, declare all queues while the stream runs, then route the second."""
    declared_queues, (first_batch, second_batch) = read_table(
        spark, data_dir, "declared_queues"
    ), _read_message_batches(spark, data_dir)
    feed_dir = temporary_folder(spark).path
    store_path = new_scratch_path(spark, "queues")
    query = queues.route(
        feeds.read_feed(spark, feed_dir, first_batch.schema),
        f"{store_path}/registry",
        store_path,
    ).start()
    try:
        for queues_df, messages in (
            (declared_queues.where("durable"), first_batch),
            (declared_queues, second_batch),
        ):
            queues.declare_queues(queues_df, f"{store_path}/registry")
            messages.write.parquet(feed_dir, mode="append")
            feeds.wait_for_available_files(query)
    finally:
        query.stop()
    return queues.read_stored_messages(spark, store_path)


ROUTED_ONCE_DECLARED_SQL = f"""
{ROUTED_MESSAGES_SQL} WHERE durable OR 2 * seq::HUGEINT > (SELECT min(seq)::HUGEINT + max(seq) FROM queue_messages)
"""


def consume_once(
    spark: SparkSession, data_dir: str, queue: str = "order-events"
) -> DataFrame:
    """Consume a queue after each batch and once more with no backlog, then return all delivered messages."""
    registry_path = table_path(data_dir, "declared_queues")
    store_path = new_scratch_path(spark, "queues")
    feed_dir = temporary_folder(spark).path
    output_path = new_scratch_path(spark, "consumer")
    for batch in _read_message_batches(spark, data_dir):
        feeds.replay(
            [batch],
            feed_dir,
            lambda messages: queues.route(messages, registry_path, store_path),
        )
        feeds.run_available_now(queues.consume(spark, store_path, queue, output_path))
    feeds.run_available_now(queues.consume(spark, store_path, queue, output_path))
    return queues.read_delivered_messages(spark, output_path)


DELIVERED_MESSAGES_SQL = f"""
SELECT DISTINCT seq, published_at, payload FROM ({ROUTED_MESSAGES_SQL}) WHERE queue_name = 'order-events'
"""


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per queue and hour from a stream containing duplicate and late messages."""
    declared_queues = read_table(spark, data_dir, "declared_queues")
    output_path = new_scratch_path(spark, "stream")
    feed_dir = temporary_folder(spark).path
    feeds.replay(
        _read_message_batches(spark, data_dir),
        feed_dir,
        lambda messages: queues.count_traffic(messages, declared_queues, output_path),
    )
    return queues.hourly_traffic_table(spark, output_path).read()


HOURLY_TRAFFIC_SQL = f"""
SELECT queue_name, date_trunc('hour', published_at) AS hour_start, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM ({ROUTED_MESSAGES_SQL})) GROUP BY ALL
"""


def routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published messages with declared queues to report dropped messages, duplicates and idle queues."""
    messages = read_table(spark, data_dir, "queue_messages")
    declared_queues = read_table(spark, data_dir, "declared_queues")
    return reports.build_routing_report(messages, declared_queues)


ROUTING_REPORT_SQL = """
SELECT coalesce(routing_key, queue_name) AS routing_key,
       CASE WHEN queue_name IS NULL THEN 'dropped' WHEN seq IS NULL THEN 'idle' ELSE 'routed' END AS outcome, durable,
       coalesce(sum(copies), 0)::BIGINT AS published, count(seq) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT seq, routing_key, payload, count(*) AS copies FROM queue_messages GROUP BY ALL)
FULL JOIN declared_queues ON queue_name = routing_key GROUP BY 1, 2, 3
"""


def lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-time lateness per routing key to help choose watermarks."""
    return reports.build_lateness_report(read_table(spark, data_dir, "queue_messages"))


LATENESS_SQL = """
SELECT routing_key, count(*) AS messages, count(delay) AS late_messages,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT routing_key, nullif(max(micros) OVER (PARTITION BY routing_key ORDER BY seq) - micros, 0) / 1e6 AS delay
      FROM (SELECT DISTINCT routing_key, seq, epoch_us(published_at) AS micros FROM queue_messages)
      WHERE micros IS NOT NULL)
GROUP BY routing_key
"""
