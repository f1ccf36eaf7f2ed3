"""Detect payments with unusually high amounts for their type.

A single type can hold a third of all payments, so partitioning payments by type would cause skew. Instead, the
statistics are aggregated first and then joined back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import StagedFrame, stage

DEFAULT_NUM_STDDEVS = 3.0
# An amount exactly at its threshold must not be flagged because of floating-point summation order.
# The tolerance is a few units in the last place (ULPs).
_ROUNDING_TOLERANCE = 2.0**-50


def _amount_moments() -> list[Column]:
    """Return mean and population stddev aggregates. Constant amounts are special-cased to avoid rounding error."""
    is_constant = F.min("amount") == F.max("amount")
    return [
        when(is_constant, F.max("amount")).otherwise(avg("amount")).alias("avg_amt"),
        when(is_constant, 0.0).otherwise(stddev_pop("amount")).alias("std_amt"),
    ]


def _threshold(deviations: float) -> Column:
    return (col("avg_amt") + deviations * col("std_amt")).alias("threshold")


def is_above_threshold(amount_col: str = "amount") -> Column:
    """Return whether the amount is strictly above the ``threshold`` column, allowing for rounding error."""
    return col(amount_col) > col("threshold") + F.abs("threshold") * _ROUNDING_TOLERANCE


def compute_amount_stats(payments: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of the amount per type."""
    return payments.groupBy("type").agg(*_amount_moments())


def compute_type_thresholds(
    payments: DataFrame, deviations: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Compute the per-type ``threshold`` above which an amount is an outlier."""
    return compute_amount_stats(payments).select("type", _threshold(deviations))


def amount_outliers(
    payments: DataFrame, deviations: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Return all payments above their type's threshold. Low amounts and payments without a type are never outliers."""
    columns = ["step", "type", "amount", "isfraud"]
    with_threshold = lookup(
        payments.select(columns),
        compute_type_thresholds(payments, deviations),
        ["type"],
        "inner",
    )
    return with_threshold.where(is_above_threshold()).select(columns)


def amount_outliers_preview(payments: DataFrame, rows: int = 50) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of ``amount_outliers``."""
    return amount_outliers(payments).limit(rows)


def compute_sigma_clipped_stats(
    payments: DataFrame,
    deviations: float = DEFAULT_NUM_STDDEVS,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute per-type statistics with iterative sigma clipping, so that extreme outliers do not mask smaller ones.

    The retained amounts of a type are defined by one upper threshold, so each iteration scans two columns and never
    rewrites the amounts. A type converges once its largest retained amount is within its threshold.
    """
    amounts = payments.select("type", "amount").dropna()
    has_outliers = is_above_threshold("max_kept")

    def stage_summary(rows: DataFrame, iteration: int) -> StagedFrame:
        stats = rows.groupBy("type").agg(
            lit(iteration).alias("rounds"),
            count("amount").alias("kept"),
            count_if(col("amount").isNull()).alias("removed"),
            *_amount_moments(),
            F.max("amount").alias("max_kept"),
        )
        return stage(
            stats.select("*", _threshold(deviations)), unsettled=count_if(has_outliers)
        )

    summaries = [stage_summary(amounts, 0)]
    while len(summaries) <= max_iterations and summaries[-1].metrics["unsettled"]:
        unconverged = lookup(amounts, summaries[-1], ["type"], "inner").where(
            has_outliers
        )
        clipped = unconverged.select(
            "type", when(~is_above_threshold(), col("amount")).alias("amount")
        )
        summaries.append(stage_summary(clipped, len(summaries)))

    result = summaries.pop().frame
    for summary in summaries:
        result = result.unionByName(summary.frame.where(~has_outliers))
    return result.drop("threshold")


def compute_moments_per_load(payments: DataFrame) -> DataFrame:
    """Compute the count, mean and stddev of amounts per type and load, as sufficient statistics for later loads."""
    return (
        payments.dropna(subset=["type", "amount"])
        .groupBy("type", "load_day")
        .agg(count("*").alias("cnt"), *_amount_moments())
    )


def detect_outliers_against_prior_loads(
    payments: DataFrame, moments: DataFrame, deviations: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Return payments above their type's threshold from prior loads. ``moments`` must also cover their own loads."""
    load_window = Window.partitionBy("type").orderBy(col("load_day").cast("bigint"))
    prior_loads = load_window.rangeBetween(Window.unboundedPreceding, -1)

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("cnt") * value).over(prior_loads) / F.sum("cnt").over(
            prior_loads
        )

    # Shift the means by the first load's mean to avoid catastrophic cancellation in the variance.
    shifted_mean = col("avg_amt") - col("origin")
    variance = (
        weighted_mean(col("std_amt") ** 2 + shifted_mean**2)
        - weighted_mean(shifted_mean) ** 2
    )
    threshold = (
        col("origin")
        + weighted_mean(shifted_mean)
        + deviations * sqrt(greatest(variance, lit(0.0)))
    )
    thresholds = (
        moments.withColumn("origin", first("avg_amt").over(load_window))
        .select("type", "load_day", threshold.alias("threshold"))
        .dropDuplicates(["type", "load_day"])
    )
    columns = ["load_day", "step", "type", "amount", "nameorig", "namedest"]
    with_threshold = lookup(
        payments.select(columns), thresholds, ["type", "load_day"], "inner"
    )
    return with_threshold.where(is_above_threshold()).select(*columns, "threshold")
