"""Reports on published messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, octet_length, when, zeroifnull

from ledgerloom.functions.times import seconds_between
from ledgerloom.plans.ordered import running_max, with_running_aggregates


def payload_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or 0 for a null payload."""
    return zeroifnull(octet_length("payload")).alias("payload_bytes")


def traffic_aggregates() -> list[Column]:
    """Return the ``messages`` and ``payload_bytes`` aggregates. The input must already be deduplicated."""
    return [count("*").alias("messages"), F.sum("payload_bytes").alias("payload_bytes")]


def build_routing_report(messages: DataFrame, queues: DataFrame) -> DataFrame:
    """Report the outcome (``routed``, ``dropped`` or ``idle``) and traffic per routing key or declared queue.

    ``published`` counts every delivery; ``messages`` and ``payload_bytes`` are computed after deduplication.
    """
    deduped = messages.groupBy("routing_key", "seq", payload_bytes()).count()
    traffic = deduped.groupBy("routing_key").agg(
        F.sum("count").alias("published"), *traffic_aggregates()
    )
    count_cols = ["published", "messages", "payload_bytes"]
    outcome = (
        when(col("durable").isNull(), "dropped")
        .when(col("published").isNull(), "idle")
        .otherwise("routed")
    )
    return (
        traffic.join(
            queues.withColumnRenamed("queue_name", "routing_key"), "routing_key", "full"
        )
        .select("routing_key", outcome.alias("outcome"), "durable", *count_cols)
        .fillna(0, count_cols)
    )


def build_lateness_report(messages: DataFrame) -> DataFrame:
    """Report the count and delay of late messages (timestamped before one with a lower ``seq``) per routing key.

    This shows which watermark a consumer windowing by ``published_at`` needs to avoid dropping late data. Messages are
    deduplicated, and those with a null timestamp are excluded.
    """
    deduped = (
        messages.select("routing_key", "seq", "published_at")
        .dropna(subset="published_at")
        .distinct()
    )
    with_max_time = with_running_aggregates(
        deduped, ["routing_key"], ["seq"], {"newest": running_max("published_at")}
    )
    published_at = col("published_at")
    max_published_at = col("newest")
    delay = when(
        published_at < max_published_at, seconds_between(published_at, max_published_at)
    )
    return with_max_time.groupBy("routing_key").agg(
        count("*").alias("messages"),
        count(delay).alias("late_messages"),
        avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
