"""Risk reports and models over the ``credit_clients`` table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import credit as jobs
from ledgerloom.operators.credit import portfolio
from ledgerloom.plans.scratch import new_scratch_path
from ledgerloom.sources.tables import read_table


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's exact median score, overdue flag mode and size, and write them as JSON."""
    return jobs.write_report(
        read_table(spark, data_dir, "credit_clients"),
        new_scratch_path(spark, "credit_report"),
    )


REPORT_SQL = """
SELECT 'success' AS status, median(credit_score)::DOUBLE AS median_credit_score,
       (SELECT overdue FROM credit_clients WHERE overdue IS NOT NULL
        GROUP BY overdue ORDER BY count(*) DESC, overdue LIMIT 1) AS mode_overdue,
       count(*) AS sample_size
FROM credit_clients
"""


def generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible synthetic portfolio the same size as the real one and write its report as JSON."""
    num_clients = read_table(spark, data_dir, "credit_clients").count()
    return jobs.generate_and_report(
        spark, new_scratch_path(spark, "credit_report"), num_clients
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the portfolio by 50-point score band, including the overdue rate and exact medians."""
    return portfolio.score_bands(read_table(spark, data_dir, "credit_clients"))


SCORE_BANDS_SQL = """
SELECT band, count(*) AS sample_size,
       count(*) FILTER (overdue = 'yes') / nullif(count(*) FILTER (overdue IN ('yes', 'no')), 0) AS overdue_share,
       median(income)::DOUBLE AS median_income, median(debt)::DOUBLE AS median_debt,
       first(overdue ORDER BY alike DESC, overdue) AS mode_overdue
FROM (SELECT *, (floor(credit_score / 50) * 50)::INT AS band, count(overdue) OVER (PARTITION BY band, overdue) AS alike
      FROM credit_clients)
GROUP BY band
"""


def debt_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the portfolio by exact debt-to-income decile, including the overdue debt in each."""
    return portfolio.debt_deciles(read_table(spark, data_dir, "credit_clients"))


DEBT_DECILES_SQL = """
SELECT (1 + 10 * place // size)::INT AS decile, count(*) AS sample_size,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio,
       sum(debt)::BIGINT AS total_debt, count(*) FILTER (overdue = 'yes') AS overdue_clients,
       coalesce(sum(debt) FILTER (overdue = 'yes'), 0)::BIGINT AS overdue_debt
FROM (SELECT *, debt / income AS ratio, row_number() OVER (ORDER BY ratio, client_id) - 1 AS place,
             count(*) OVER () AS size
      FROM credit_clients WHERE debt IS NOT NULL AND income > 0)
GROUP BY 1
"""


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of score, income and debt for overdue clients and for all others."""
    return portfolio.quartiles(read_table(spark, data_dir, "credit_clients"))


def overdue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an overdue probability model, then score every client."""
    scores = jobs.overdue_model(
        read_table(spark, data_dir, "credit_clients"),
        new_scratch_path(spark, "overdue_model"),
    )
    return scores.select("client_id", "held_out", "probability")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four segments by score, income and debt, and write the segment profiles."""
    segmented = jobs.segment_portfolio(
        read_table(spark, data_dir, "credit_clients"),
        new_scratch_path(spark, "segments"),
    )
    return segmented.select("client_id", "segment")
