"""Streaming payment jobs. None uses a watermark, so a late payment always updates its hour, regardless of age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.payments import (
    flag_outcomes,
    is_transfer_or_cash_out,
    received_totals,
    volume_totals,
)
from ledgerloom.operators.payments import outliers, reports
from ledgerloom.plans.scratch import materialize
from ledgerloom.sources import landing, payment_tables, releases
from ledgerloom.sources.tables import empty_table
from ledgerloom.streaming.feeds import file_reader
from ledgerloom.streaming.sinks import (
    KeyedTable,
    append_each_batch,
    foreach_batch_writer,
)

_HOURLY_METRICS_SCHEMA = (
    "step int, cnt bigint, total_amount double, fraud_tx bigint,"
    " true_positives bigint, false_positives bigint, false_negatives bigint"
)
_RECIPIENT_SCHEMA = (
    "namedest string, total_received double, tx_count bigint, last_load_day int"
)
_ALERT_SCHEMA = "load_day int, step int, type string, amount double, nameorig string, namedest string, threshold double"


def ingest_files(
    spark: SparkSession, landing_folder: str, target: str
) -> DataStreamWriter:
    """Append each landing file exactly once to the hour-partitioned table ``target/payments``.

    The table has the same layout as a batch load, so its partitions can be reloaded and it can be registered for SQL.
    """

    def parse_batch(lines_df: DataFrame) -> DataFrame:
        return landing.parse_files(lines_df).payments.hint("rebalance", "step")

    return append_each_batch(
        landing.scan_files(file_reader(spark), landing_folder),
        target,
        "payments",
        "step",
        parse_batch,
    )


def read_ingested_payments(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by ``ingest_files``."""
    return payment_tables.read_payments(spark, f"{target}/payments", missing_ok=True)


def hourly_fraud_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``monitor_fraud``."""
    return KeyedTable(spark, f"{target}/hours", _HOURLY_METRICS_SCHEMA, ["step"])


def monitor_fraud(payments: DataFrame, target: str) -> DataStreamWriter:
    """Maintain hourly metrics for volume, fraud and the accuracy of the source system's fraud flag."""
    flag_counts = {
        name: count_if(condition).alias(name)
        for name, condition in flag_outcomes().items()
    }
    hourly_df = payments.groupBy("step").agg(*volume_totals(), *flag_counts.values())
    table = hourly_fraud_table(payments.sparkSession, target)
    return foreach_batch_writer(
        hourly_df.select("step", "cnt", "total_amount", "fraud_tx", *flag_counts),
        target,
        table.upsert,
        "update",
    )


def recipient_totals_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by ``watch_recipients``."""
    return KeyedTable(spark, f"{target}/recipients", _RECIPIENT_SCHEMA, ["namedest"])


def watch_list(spark: SparkSession, target: str) -> DataFrame:
    """Read the top ten recipients by total received, as last published by ``watch_recipients``."""
    release = releases.find(spark, f"{target}/watch_list")
    return reports.get_top_by_total_received(
        release.table("top") if release else empty_table(spark, _RECIPIENT_SCHEMA)
    )


def watch_recipients(payments: DataFrame, target: str) -> DataStreamWriter:
    """Maintain running totals per recipient of transfers and cash-outs, and publish the top ten after each batch."""
    last_load_day = F.max("load_day").alias("last_load_day")
    totals_df = (
        payments.where(is_transfer_or_cash_out())
        .groupBy("namedest")
        .agg(*received_totals(), last_load_day)
    )
    table = recipient_totals_table(payments.sparkSession, target)

    def process_micro_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch_id)
        top_df = reports.get_top_by_total_received(
            _select_watchlist_candidates(watch_list(table.spark, target), table)
        )
        releases.publish(f"{target}/watch_list", {"top": top_df})

    return foreach_batch_writer(totals_df, target, process_micro_batch, "update")


def _select_watchlist_candidates(
    watchlist_df: DataFrame, recipients: KeyedTable
) -> DataFrame:
    """Return candidates for the next watchlist. Unchanged recipients can only enter if a listed total has decreased."""
    updates_df = recipients.last_stored()
    previous_df = watchlist_df.select(
        col("namedest").alias("listed"), col("total_received").alias("listed_total")
    )
    has_decreased = col("namedest").eqNullSafe(col("listed")) & (
        col("total_received") < col("listed_total")
    )
    if not updates_df.join(
        broadcast(previous_df), has_decreased, "left_semi"
    ).isEmpty():
        return recipients.read()
    candidates_df = watchlist_df.unionByName(
        reports.get_top_by_total_received(updates_df)
    )
    return (
        candidates_df.groupBy("namedest")
        .agg(max_by(struct("*"), "tx_count").alias("newest"))
        .select("newest.*")
    )


def alert_on_outliers(payments: DataFrame, target: str) -> DataStreamWriter:
    """Alert on payments far above their type's baseline from all prior loads. Loads must arrive in order.

    The baselines are summary statistics per type and load. They are published together with each batch's alerts.
    """

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        path = releases.release_path(f"{target}/batches", batch_id)
        if releases.find(spark, path):
            return
        moments_df = outliers.compute_moments_per_load(batch_df)
        if previous_release := releases.get_latest(spark, f"{target}/batches"):
            moments_df = moments_df.unionByName(previous_release.table("baselines"))
        moments_df = materialize(moments_df)
        alerts_df = outliers.detect_outliers_against_prior_loads(batch_df, moments_df)
        releases.publish(path, {"baselines": moments_df, "alerts": alerts_df})

    return foreach_batch_writer(
        payments.select("load_day", "step", "type", "amount", "nameorig", "namedest"),
        target,
        process_micro_batch,
    )


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read all alerts raised by ``alert_on_outliers``."""
    return releases.read_across_releases_or_empty(
        spark,
        list(releases.iter_newest_first(spark, f"{target}/batches")),
        "alerts",
        _ALERT_SCHEMA,
    )
