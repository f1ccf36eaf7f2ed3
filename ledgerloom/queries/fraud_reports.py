"""Standard fraud reports and data quality checks over the ``transactions`` table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import payments as jobs
from ledgerloom.operators.payments import outliers, quality, reports
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.sources.tables import read_table


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total amount and mean amount per payment type, sorted by total descending."""
    return reports.type_summary(read_table(spark, data_dir, "transactions"))


TYPE_SUMMARY_SQL = """
SELECT type, count(*) AS cnt, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM transactions GROUP BY type ORDER BY total_amount DESC NULLS LAST
"""


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud percentage per payment type, highest first."""
    return reports.fraud_rate(read_table(spark, data_dir, "transactions"))


FRAUD_RATE_SQL = """
SELECT type, total_tx, fraud_tx, ((20000 * fraud_tx + total_tx) // (2 * total_tx))::DOUBLE / 100 AS fraud_percent
FROM (SELECT type, count(*) AS total_tx, sum(isfraud)::BIGINT AS fraud_tx FROM transactions GROUP BY type)
ORDER BY fraud_percent DESC NULLS LAST
"""


def drained_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that leave the sender with a zero balance, a possible sign of account takeover."""
    return reports.drained_accounts(read_table(spark, data_dir, "transactions"))


DRAINED_ACCOUNTS_SQL = """
SELECT step, type, amount, nameorig, oldbalanceorg, newbalanceorig, isfraud
FROM transactions WHERE newbalanceorig = 0 AND amount > 0
"""


def frauds_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent payments per hourly step."""
    return reports.frauds_per_step(read_table(spark, data_dir, "transactions"))


FRAUDS_PER_STEP_SQL = """
SELECT step, count(*) AS frauds_per_step FROM transactions WHERE isfraud = 1 GROUP BY step ORDER BY step NULLS FIRST
"""


def top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recipients by total transfer and cash-out amount, as potential mule accounts."""
    return reports.top_recipients(read_table(spark, data_dir, "transactions"))


TOP_RECIPIENTS_SQL = """
SELECT namedest, sum(amount) AS total_received, count(*) AS tx_count
FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT')
GROUP BY namedest ORDER BY total_received DESC NULLS LAST, namedest NULLS FIRST LIMIT 10
"""


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount's mean and population standard deviation per type, the baseline for the outlier rules."""
    return outliers.compute_amount_stats(read_table(spark, data_dir, "transactions"))


AMOUNT_STATS_SQL = "SELECT type, avg(amount) AS avg_amt, stddev_pop(amount) AS std_amt FROM transactions GROUP BY type"


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments more than three standard deviations above the mean amount for their type."""
    return outliers.amount_outliers(read_table(spark, data_dir, "transactions"))


AMOUNT_OUTLIERS_SQL = """
SELECT step, type, amount, isfraud FROM transactions WHERE type IS NOT NULL
WINDOW same_type AS (PARTITION BY type)
QUALIFY amount > avg(amount) OVER same_type + 3 * stddev_pop(amount) OVER same_type
"""


def flag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives for the source system's fraud flag."""
    return reports.flag_confusion(read_table(spark, data_dir, "transactions"))


FLAG_CONFUSION_SQL = """
SELECT sum((pair = '11')::INT)::BIGINT AS true_positives,
       sum((pair = '10')::INT)::BIGINT AS false_positives,
       sum((pair = '01')::INT)::BIGINT AS false_negatives
FROM (SELECT coalesce(isflaggedfraud::VARCHAR || isfraud::VARCHAR, '') AS pair FROM transactions)
"""


def export_step_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the total amount per hour as sorted CSV for a charting tool, and read the export back."""
    return jobs.export_step_totals(
        read_table(spark, data_dir, "transactions"), new_scratch_path(spark, "export")
    )


STEP_TOTALS_SQL = "SELECT step, sum(amount) AS daily_sum FROM transactions GROUP BY step ORDER BY step NULLS FIRST"


def day_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export volume and fraud losses by day and type, with all subtotals, as CSV for a dashboard."""
    return jobs.export_day_type_totals(
        read_table(spark, data_dir, "transactions"), new_scratch_path(spark, "export")
    )


DAY_TYPE_TOTALS_SQL = """
SELECT ['day_type', 'day', 'type', 'all'][grouping(day_no, type) + 1] AS grain, day_no, type,
       count(*) AS cnt,
       count(*) FILTER (isfraud = 1) AS fraud_tx,
       coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount) FILTER (isfraud = 1), 0) AS fraud_amount
FROM (SELECT *, ceil(step / 24)::INT AS day_no FROM transactions)
GROUP BY CUBE (day_no, type) HAVING count(*) > 0
"""


def load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten sample payments, each with the table's total row count."""
    return quality.load_check(read_table(spark, data_dir, "transactions"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows, duplicates and rows with a null ``step`` in each daily load."""
    return quality.audit_loads(read_table(spark, data_dir, "transactions"))


LOAD_AUDIT_SQL = """
SELECT load_day, count(*) AS cnt,
       count(*) FILTER (load_day > ceil(step / 24)) AS late_rows,
       count(*) FILTER (step IS NULL) AS no_step_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM (
    SELECT load_day, step, row_number() OVER (
        PARTITION BY step, type, amount, nameorig, oldbalanceorg, newbalanceorig,
                     namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud
        ORDER BY load_day) AS copy_no
    FROM transactions)
GROUP BY load_day
"""


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sender and recipient balance changes with the amount paid, and count fraud per outcome."""
    return quality.reconcile_balances(read_table(spark, data_dir, "transactions"))


BALANCE_CHECK_SQL = """
WITH sides AS (
    SELECT type, isfraud, 'sender' AS side, oldbalanceorg AS old, newbalanceorig AS new, -amount AS change
    FROM transactions
    UNION ALL
    SELECT type, isfraud, 'recipient', oldbalancedest, newbalancedest, amount FROM transactions)
SELECT type, side,
       CASE WHEN change IS NULL OR old IS NULL OR new IS NULL THEN 'unknown'
            WHEN old = 0 AND new = 0 THEN 'untracked'
            WHEN abs(new - (old + if(type = 'CASH_IN', -change, change))) <= 0.005 THEN 'ok'
            ELSE 'mismatch' END AS verdict,
       count(*) AS cnt, count(*) FILTER (isfraud = 1) AS fraud_tx
FROM sides GROUP BY ALL
"""
