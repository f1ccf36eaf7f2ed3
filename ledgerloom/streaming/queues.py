"""Durable queues backed by Parquet: message routing, exactly-once consumption, and traffic metrics."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, sha2
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import filesystem
from ledgerloom.functions.times import hour_start
from ledgerloom.operators.queues import payload_bytes, traffic_aggregates
from ledgerloom.plans.joins import fits_broadcast_threshold
from ledgerloom.plans.scratch import stage
from ledgerloom.schemas import QUEUE
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.tables import empty_table, read_parquet
from ledgerloom.streaming.feeds import file_reader
from ledgerloom.streaming.sinks import (
    KeyedTable,
    append_each_batch,
    foreach_batch_writer,
)

_DELIVERED_SCHEMA = "seq bigint, published_at timestamp_ntz, payload string"
_STORED_SCHEMA = f"queue_name string, {_DELIVERED_SCHEMA}, queue_key string"
_TRAFFIC_SCHEMA = (
    "queue_name string, hour_start timestamp_ntz, messages bigint, payload_bytes bigint"
)


def _match_declared_queues(messages: DataFrame, queues: DataFrame) -> DataFrame:
    """Return messages whose routing key exactly matches a declared queue, with the key renamed to ``queue_name``."""
    keyed_messages_df = messages.withColumnRenamed("routing_key", "queue_name")
    queue_names = stage(queues.select("queue_name"))
    if fits_broadcast_threshold(queue_names):
        return keyed_messages_df.join(
            broadcast(queue_names.frame), "queue_name", "left_semi"
        )
    # A stream cannot be scanned for hot keys beforehand, so every queue is salted.
    num_salts = get_shuffle_partitions(queues.sparkSession)
    salted_queues_df = queue_names.frame.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted_messages_df = keyed_messages_df.withColumn(
        "salt", pmod(F.hash("seq"), lit(num_salts))
    )
    return salted_messages_df.join(
        salted_queues_df, ["queue_name", "salt"], "left_semi"
    ).drop("salt")


def read_declared_queues(spark: SparkSession, registry: str) -> DataFrame:
    """Read the Parquet registry of ``queue_name`` and ``durable``, or return an empty DataFrame if it is missing."""
    return (
        read_parquet(spark, registry, QUEUE)
        if filesystem.exists(spark, registry)
        else empty_table(spark, QUEUE)
    )


def declare_queues(queues: DataFrame, registry: str) -> None:
    """Add new queues to the registry. Existing queues are unchanged, even if a different durability is requested."""
    new_queues_df = queues.join(
        read_declared_queues(queues.sparkSession, registry), "queue_name", "left_anti"
    )
    new_queues_df.groupBy("queue_name").agg(
        F.max("durable").alias("durable")
    ).write.parquet(registry, mode="append")


def route(messages: DataFrame, registry: str, store: str) -> DataStreamWriter:
    """Append each message to the declared queue matching its routing key. Unmatched messages are permanently dropped.

    The registry is reloaded for every micro-batch, so a queue receives messages as soon as it is declared. Messages are
    partitioned by a hash of the queue name, because names may differ only in case or be unsafe in a path.
    """

    def route_batch(batch_df: DataFrame) -> DataFrame:
        return _match_declared_queues(
            batch_df, read_declared_queues(batch_df.sparkSession, registry)
        ).withColumn("queue_key", sha2("queue_name", 256))

    return append_each_batch(messages, store, "messages", "queue_key", route_batch)


def read_stored_messages(spark: SparkSession, store: str) -> DataFrame:
    """Read the messages written by ``route`` across all queues."""
    return (
        spark.read.schema(_STORED_SCHEMA).parquet(f"{store}/messages").drop("queue_key")
    )


def consume(
    spark: SparkSession, store: str, queue: str, target: str
) -> DataStreamWriter:
    """Deliver a queue's pending messages to ``target``, deduplicating republished messages by ``seq``.

    The checkpoint acts as the acknowledgement. Consumers never modify the queue, so each tracks its own offset.
    """
    stored_df = file_reader(spark).schema(_STORED_SCHEMA).parquet(f"{store}/messages")
    pending_df = stored_df.where(
        col("queue_key") == hashlib.sha256(queue.encode()).hexdigest()
    )
    writer = (
        pending_df.drop("queue_name", "queue_key")
        .dropDuplicates(["seq"])
        .writeStream.format("parquet")
    )
    return writer.options(
        path=f"{target}/messages", checkpointLocation=f"{target}/checkpoint"
    )


def read_delivered_messages(spark: SparkSession, target: str) -> DataFrame:
    """Read all messages delivered by ``consume``."""
    return spark.read.schema(_DELIVERED_SCHEMA).parquet(f"{target}/messages")


def hourly_traffic_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``count_traffic``."""
    return KeyedTable(
        spark, f"{target}/traffic", _TRAFFIC_SCHEMA, ["queue_name", "hour_start"]
    )


def count_traffic(
    messages: DataFrame, queues: DataFrame, target: str
) -> DataStreamWriter:
    """Maintain message and byte counts per queue and hour. Duplicates are dropped no matter how late they arrive."""
    hour = hour_start(col("published_at")).alias("hour_start")
    deduplicated_df = _match_declared_queues(
        messages.select("seq", "routing_key", hour, payload_bytes()), queues
    ).dropDuplicates(["seq"])
    traffic_df = deduplicated_df.groupBy("queue_name", "hour_start").agg(
        *traffic_aggregates()
    )
    return foreach_batch_writer(
        traffic_df,
        target,
        hourly_traffic_table(messages.sparkSession, target).upsert,
        "update",
    )
