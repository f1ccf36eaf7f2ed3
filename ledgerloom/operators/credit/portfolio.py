"""Synthetic portfolio generation and portfolio reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    percentile,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.plans.distributions import compute_exact_medians
from ledgerloom.plans.ordered import with_rank
from ledgerloom.plans.sketches import approximate_quantiles

# Inclusive (min, max) range of generated values for each client measure.
MEASURE_RANGES = {
    "credit_score": (300, 850),
    "income": (20_000, 200_000),
    "debt": (0, 100_000),
}
MEASURES = tuple(MEASURE_RANGES)
OVERDUE_PERCENT = 30


def is_overdue() -> Column:
    """Return whether the client has overdue payments."""
    return col("overdue") == "yes"


def has_label() -> Column:
    """Return whether the client's overdue status is known."""
    return col("overdue").isin("yes", "no")


def generate(
    spark: SparkSession, num_clients: int = 100_000, seed: int = 42
) -> DataFrame:
    """Generate clients 1 to ``num_clients`` with independent, uniformly distributed measures.

    Each value is a hash of the seed, column name and client ID, so it does not depend on partitioning.
    """

    def sample_uniform(column: str, low: int, high: int) -> Column:
        return (
            low + pmod(xxhash64(lit(f"{seed}:{column}"), "id"), lit(high - low + 1))
        ).cast("int")

    return spark.range(1, num_clients + 1).select(
        col("id").alias("client_id"),
        *(
            sample_uniform(name, low, high).alias(name)
            for name, (low, high) in MEASURE_RANGES.items()
        ),
        when(sample_uniform("overdue", 1, 100) <= OVERDUE_PERCENT, "yes")
        .otherwise("no")
        .alias("overdue"),
    )


def _most_common_flag() -> Column:
    """Return the non-null mode of ``overdue``, weighted by ``count``. Ties resolve to the lowest value."""
    sort_key = when(col("overdue").isNotNull(), struct(-col("count"), "overdue"))
    return min_by("overdue", sort_key).alias("mode_overdue")


def report(clients: DataFrame) -> DataFrame:
    """Return one row with the exact median score, the most common overdue flag and the client count.

    All three metrics are derived from per-score and per-flag counts computed in a single scan.
    """
    score = col("credit_score")
    flag = col("overdue")
    counts = clients.groupingSets([[score], [flag]], score, flag).agg(
        count("*").alias("count"), (grouping(flag) == 0).alias("is_by_flag")
    )
    return counts.agg(
        lit("success").alias("status"),
        percentile(score, 0.5, col("count")).alias("median_credit_score"),
        _most_common_flag(),
        zeroifnull(F.sum(when(col("is_by_flag"), col("count")))).alias("sample_size"),
    )


def to_nested_report(flat_report: DataFrame) -> DataFrame:
    """Convert a ``report`` to its published schema, nesting the median and mode under ``metrics``."""
    return flat_report.select(
        "status",
        struct("median_credit_score", "mode_overdue").alias("metrics"),
        "sample_size",
    )


def score_bands(clients: DataFrame, width: int = 50) -> DataFrame:
    """Compute the client count, overdue rate, exact median income and debt, and most common flag per score band."""
    banded = clients.withColumn(
        "band", col("credit_score") - pmod("credit_score", lit(width))
    )
    flag_counts = banded.groupBy("band", "overdue").count()
    measures = ["income", "debt"]

    def count_clients(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        flag_counts.unionByName(
            compute_exact_medians(banded, ["band"], measures), allowMissingColumns=True
        )
        .groupBy("band")
        .agg(
            F.sum("count").alias("sample_size"),
            try_divide(count_clients(is_overdue()), count_clients(has_label())).alias(
                "overdue_share"
            ),
            *(
                F.max(when(col("measure") == name, col("median"))).alias(
                    f"median_{name}"
                )
                for name in measures
            ),
            _most_common_flag(),
        )
    )


def debt_deciles(clients: DataFrame) -> DataFrame:
    """Summarize total and overdue debt by exact debt-to-income decile, breaking ties by client ID."""
    ratios = clients.where(col("debt").isNotNull() & (col("income") > 0)).select(
        (col("debt") / col("income")).alias("ratio"),
        "client_id",
        "debt",
        is_overdue().alias("is_overdue"),
    )
    ranked = with_rank(ratios, ["ratio", "client_id"])
    decile = 1 + call_function("div", 10 * col("rank"), lit(ranked.rows))
    return ranked.frame.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("sample_size"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
        F.sum("debt").alias("total_debt"),
        count_if("is_overdue").alias("overdue_clients"),
        F.sum(when(col("is_overdue"), col("debt")).otherwise(0)).alias("overdue_debt"),
    )


def quartiles(
    clients: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute approximate quartiles of score, income and debt for each overdue flag."""
    unpivoted = clients.unpivot("overdue", list(MEASURES), "measure", "value")
    estimates = approximate_quantiles(
        unpivoted, ["overdue", "measure"], "value", percentiles, out_of=100
    )
    return estimates.withColumnRenamed("level", "percent")
