"""Streaming payment queries that replay stored tables in batches, restarting from the checkpoint for each batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.payments import volume_totals
from ledgerloom.plans.scratch import new_scratch_path, temporary_folder
from ledgerloom.queries.payment_storage import LANDED_PAYMENTS_SQL
from ledgerloom.sources import landing
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import feeds, payments


def _replay_loads(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
    *columns: str,
) -> str:
    """Replay ``columns`` of the daily ``transactions`` loads through a streaming job and return its output path."""
    output_path = new_scratch_path(spark, "stream")
    batches = feeds.split_by_range(
        read_table(spark, data_dir, "transactions").select("load_day", *columns),
        "load_day",
    )
    feeds.replay(
        batches, temporary_folder(spark).path, lambda stream: job(stream, output_path)
    )
    return output_path


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving payment file into the hourly table exactly once, and return totals by hour and type."""
    landing_dir = temporary_folder(spark).path
    output_path = new_scratch_path(spark, "stream")
    for batch in feeds.split_by_range(
        read_table(spark, data_dir, "tx_landing"), "file_id"
    ):
        landing.write_files(batch, landing_dir)
        feeds.run_available_now(payments.ingest_files(spark, landing_dir, output_path))
    return (
        payments.read_ingested_payments(spark, output_path)
        .groupBy("step", "type")
        .agg(*volume_totals())
    )


INGESTED_TOTALS_SQL = f"""
SELECT step, type, count(*) AS cnt, count(*) FILTER (isfraud = 1) AS fraud_tx, sum(amount) AS total_amount
FROM ({LANDED_PAYMENTS_SQL}) GROUP BY ALL
"""


def fraud_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly volume, fraud and flag accuracy. Late payments update their original hour."""
    output_path = _replay_loads(
        spark,
        data_dir,
        payments.monitor_fraud,
        "step",
        "amount",
        "isfraud",
        "isflaggedfraud",
    )
    return payments.hourly_fraud_table(spark, output_path).read()


MONITORED_HOURS_SQL = """
SELECT step, count(*) AS cnt, sum(amount) AS total_amount, count(*) FILTER (isfraud = 1) AS fraud_tx,
       count(*) FILTER (isflaggedfraud = 1 AND isfraud = 1) AS true_positives,
       count(*) FILTER (isflaggedfraud = 1 AND isfraud = 0) AS false_positives,
       count(*) FILTER (isflaggedfraud = 0 AND isfraud = 1) AS false_negatives
FROM transactions GROUP BY step
"""


def outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming payment above its type's outlier threshold, computed from earlier loads."""
    columns = ["step", "type", "amount", "nameorig", "namedest"]
    return payments.read_alerts(
        spark, _replay_loads(spark, data_dir, payments.alert_on_outliers, *columns)
    )


OUTLIER_ALERTS_SQL = """
SELECT load_day, step, type, amount, nameorig, namedest, threshold
FROM transactions JOIN (
    SELECT loads.type, loads.load_day, avg(amount) + 3 * stddev_pop(amount) AS threshold
    FROM (SELECT DISTINCT type, load_day FROM transactions) loads
    JOIN transactions earlier ON earlier.type = loads.type AND earlier.load_day < loads.load_day
    GROUP BY ALL) USING (type, load_day)
WHERE amount > threshold
"""


def recipient_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals per recipient of transfers and cash-outs. The stream also publishes the top ten."""
    output_path = _replay_loads(
        spark, data_dir, payments.watch_recipients, "type", "amount", "namedest"
    )
    return payments.recipient_totals_table(spark, output_path).read()


WATCHED_RECIPIENTS_SQL = """
SELECT namedest, sum(amount) AS total_received, count(*) AS tx_count, max(load_day) AS last_load_day
FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT') GROUP BY namedest
"""
