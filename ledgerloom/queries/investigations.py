"""Fraud investigation queries: trends, rule evaluation and payment network analysis."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import payments as jobs
from ledgerloom.operators.payments import (
    accounts,
    anomalies,
    communities,
    estimates,
    network,
    outliers,
    rules,
    trends,
)
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.queries.fraud_reports import TOP_RECIPIENTS_SQL
from ledgerloom.sources.tables import read_table


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud counts per type and hour, with a rolling 24-hour fraud rate."""
    return trends.compute_hourly_trend(read_table(spark, data_dir, "transactions"))


HOURLY_TREND_SQL = """
WITH hours AS (
    SELECT type, step, count(*) AS cnt, count(*) FILTER (isfraud = 1) AS fraud_tx, sum(amount) AS total_amount
    FROM transactions WHERE step IS NOT NULL GROUP BY ALL)
SELECT *, (sum(cnt) OVER past_day)::BIGINT AS cnt_24h,
       sum(fraud_tx) OVER past_day / sum(cnt) OVER past_day AS fraud_share_24h,
       (sum(fraud_tx) OVER (PARTITION BY type ORDER BY step))::BIGINT AS fraud_to_date
FROM hours WINDOW past_day AS (PARTITION BY type ORDER BY step::BIGINT RANGE 23 PRECEDING)
"""


def recipient_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount received and distinct sender count per recipient over a rolling 24-hour window."""
    return trends.compute_recipient_velocity(
        read_table(spark, data_dir, "transactions")
    )


RECIPIENT_VELOCITY_SQL = """
WITH moved AS (SELECT * FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT'))
SELECT now.namedest, now.step, count(*) AS tx_24h, coalesce(sum(amount), 0) AS received_24h,
       count(DISTINCT nameorig) AS senders_24h
FROM (SELECT DISTINCT namedest, step FROM moved) now
JOIN moved ON moved.namedest = now.namedest AND now.step::BIGINT - moved.step BETWEEN 0 AND 23
GROUP BY ALL
"""


def mule_cashouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose recipient cashes out within 24 hours, an indicator of a mule account."""
    return trends.find_mule_cashouts(read_table(spark, data_dir, "transactions"))


MULE_CASHOUTS_SQL = """
WITH paid AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM transactions WHERE amount > 0)
SELECT * EXCLUDE (row_no) FROM (
    SELECT sent.row_no, sent.step, sent.nameorig, sent.namedest, sent.amount, sent.isfraud,
           count(*) AS cashouts, sum(cashed.amount) AS cashed_amount, min(cashed.step) AS first_cashout_step
    FROM paid sent JOIN paid cashed
      ON cashed.nameorig = sent.namedest AND cashed.step::BIGINT - sent.step BETWEEN 0 AND 24
    WHERE sent.type = 'TRANSFER' AND cashed.type = 'CASH_OUT' GROUP BY ALL)
"""


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall for the four heuristic fraud rules, individually and combined."""
    return rules.evaluate_rules(read_table(spark, data_dir, "transactions"))


RULE_SCORECARD_SQL = f"""
WITH signals AS (
    SELECT isfraud, [
        isflaggedfraud = 1,
        newbalanceorig = 0 AND amount > 0,
        type IS NOT NULL AND amount > avg(amount) OVER same_type + 3 * stddev_pop(amount) OVER same_type,
        type IN ('TRANSFER', 'CASH_OUT') AND namedest IN (SELECT namedest FROM ({TOP_RECIPIENTS_SQL}))] AS alarms
    FROM transactions WINDOW same_type AS (PARTITION BY type)),
verdicts AS (
    SELECT isfraud, unnest([1, 2, 3, 4, 5]) AS rule_no, unnest(alarms || [list_contains(alarms, true)]) IS TRUE AS fired
    FROM signals)
SELECT rule_name,
       count(*) FILTER (fired AND isfraud = 1) AS true_positives,
       count(*) FILTER (fired AND isfraud = 0) AS false_positives,
       count(*) FILTER (NOT fired AND isfraud = 1) AS false_negatives,
       count(*) FILTER (NOT fired AND isfraud = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (VALUES (1, 'flag'), (2, 'drained'), (3, 'outlier'), (4, 'top_recipient'), (5, 'any')) rules(rule_no, rule_name)
LEFT JOIN verdicts USING (rule_no) GROUP BY rule_name
"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts, true positives, precision and recall per type and candidate amount threshold."""
    return rules.compute_threshold_curve(read_table(spark, data_dir, "transactions"))


THRESHOLD_CURVE_SQL = """
SELECT DISTINCT type, amount AS threshold,
       count(*) OVER from_top AS alerts, (sum(isfraud) OVER from_top)::BIGINT AS caught,
       caught / alerts AS precision_rate, caught / sum(isfraud) OVER (PARTITION BY type) AS recall_rate
FROM transactions WHERE type IS NOT NULL AND amount IS NOT NULL AND isfraud IN (0, 1)
WINDOW from_top AS (PARTITION BY type ORDER BY amount DESC) QUALIFY isfraud = 1
"""


def outliers_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount statistics per type after iterative three-sigma clipping of high outliers."""
    return outliers.compute_sigma_clipped_stats(
        read_table(spark, data_dir, "transactions")
    )


CLIPPED_STATS_SQL = """
WITH RECURSIVE amounts AS (SELECT type, amount FROM transactions WHERE type IS NOT NULL AND amount IS NOT NULL),
passes AS (
    SELECT type, 0 AS rounds, count(*) AS kept, 0::BIGINT AS removed,
           avg(amount) AS avg_amt, stddev_pop(amount) AS std_amt, max(amount) AS max_kept
    FROM amounts GROUP BY type
    UNION ALL
    SELECT type, rounds + 1, count(*), kept + removed - count(*), avg(amount), stddev_pop(amount), max(amount)
    FROM passes JOIN amounts USING (type)
    WHERE rounds < 10 AND std_amt > 0 AND max_kept > avg_amt + 3 * std_amt AND amount <= avg_amt + 3 * std_amt
    GROUP BY type, rounds, kept, removed)
SELECT * FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY type)
"""


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity as sender and as recipient."""
    return accounts.build_account_profiles(read_table(spark, data_dir, "transactions"))


ACCOUNT_PROFILES_SQL = """
SELECT account,
       count(*) FILTER (sends) AS sent_count,
       count(*) FILTER (NOT sends) AS received_count,
       coalesce(sum(amount) FILTER (sends), 0) AS sent_amount,
       coalesce(sum(amount) FILTER (NOT sends), 0) AS received_amount,
       count(DISTINCT other) FILTER (other <> account) AS counterparties,
       count(*) FILTER (sends AND newbalanceorig = 0 AND amount > 0) AS drained_count,
       count(*) FILTER (isfraud = 1 AND (sends OR other IS DISTINCT FROM account)) AS fraud_tx,
       min(step) AS first_step, max(step) AS last_step
FROM (SELECT nameorig AS account, namedest AS other, true AS sends, * FROM transactions
      UNION ALL
      SELECT namedest, nameorig, false, * FROM transactions)
WHERE account IS NOT NULL GROUP BY account
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings: connected components of accounts linked by fraudulent payments."""
    return network.find_fraud_rings(read_table(spark, data_dir, "transactions"))


FRAUD_RINGS_SQL = """
WITH RECURSIVE links AS (
    SELECT nameorig, namedest, amount FROM transactions
    WHERE isfraud = 1 AND nameorig IS NOT NULL AND namedest IS NOT NULL),
neighbours AS (SELECT nameorig AS account, namedest AS other FROM links UNION SELECT namedest, nameorig FROM links),
reach AS (
    SELECT account, account AS lowest FROM neighbours GROUP BY account HAVING account <= min(other)
    UNION
    SELECT other, lowest FROM reach JOIN neighbours USING (account) WHERE lowest < other),
members AS (SELECT account, min(lowest) AS ring_id FROM reach GROUP BY account)
SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, ring_tx, ring_amount
FROM members JOIN (
    SELECT ring_id, count(*) AS ring_tx, coalesce(sum(amount), 0) AS ring_amount
    FROM links JOIN members ON account = nameorig GROUP BY ring_id) USING (ring_id)
"""


def money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all accounts that stolen funds could have reached through time-ordered transfers."""
    return network.trace_stolen_funds(read_table(spark, data_dir, "transactions"))


MONEY_TRACE_SQL = """
WITH RECURSIVE transfers AS (
    SELECT * FROM transactions
    WHERE type = 'TRANSFER' AND amount > 0 AND step IS NOT NULL AND nameorig IS NOT NULL AND namedest IS NOT NULL),
trails AS (
    SELECT namedest AS account, step AS arrival, true AS direct FROM transfers WHERE isfraud = 1
    UNION
    SELECT namedest, step, false FROM trails JOIN transfers ON nameorig = account AND step >= arrival)
SELECT account, min(arrival) AS first_step, bool_or(direct) AS direct FROM trails GROUP BY account
"""


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with PageRank over money flows to find indirect recipients that simple totals miss."""
    return network.compute_account_pagerank(read_table(spark, data_dir, "transactions"))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other, which may be unlabeled mule networks."""
    return communities.detect_account_communities(
        read_table(spark, data_dir, "transactions")
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount's median and upper quantiles per type, as alert thresholds for long-tailed data."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "transactions")
    )


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of senders and recipients."""
    return estimates.estimate_distinct_accounts(
        read_table(spark, data_dir, "transactions")
    )


def heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: recipients of at least 0.1% of all payments."""
    return estimates.find_heavy_hitter_recipients(
        read_table(spark, data_dir, "transactions")
    )


HEAVY_RECIPIENTS_SQL = """
SELECT namedest, count(*) AS tx_estimate, (sum(count(*)) OVER ())::BIGINT AS total_tx
FROM transactions WHERE namedest IS NOT NULL GROUP BY namedest QUALIFY 1000 * tx_estimate >= total_tx
"""


def fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on the first ten days, save it, and score all later payments."""
    scores = jobs.fraud_model(
        read_table(spark, data_dir, "transactions"),
        new_scratch_path(spark, "fraud_model"),
    )
    return scores.select(
        "step", "type", "amount", "nameorig", "namedest", "isfraud", "score"
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment from its amount, balances and account behavior."""
    return anomalies.score_anomalies(read_table(spark, data_dir, "transactions"))
