"""Sketch-based estimates of statistics that would require a full shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    when,
    xxhash64,
)

from ledgerloom.functions.payments import day_no
from ledgerloom.plans.scratch import materialize
from ledgerloom.plans.sketches import approximate_quantiles, shard

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# With this many hash buckets per possible heavy hitter, infrequent recipients rarely add up to a heavy bucket.
_BUCKETS_PER_HEAVY_HITTER = 32


def estimate_amount_quantiles(
    payments: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate amount quantiles per type. For long tails, they make better alert thresholds than standard deviations."""
    quantiles = approximate_quantiles(
        payments, ["type"], "amount", permilles, out_of=1000
    )
    return quantiles.withColumnsRenamed({"level": "permille", "estimate": "amount"})


def estimate_distinct_accounts(payments: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct senders and recipients in a single scan."""

    def build_sketch(col_name: str) -> Column:
        # The sketch ignores empty strings, so hash the values to count an empty name like any other.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _DISTINCT_SKETCH_BITS
        )

    roles = {"senders": "nameorig", "recipients": "namedest"}
    shard_sketches = (
        payments.where(col("step").isNotNull())
        .select(day_no().alias("day_no"), shard(), *roles.values())
        .groupBy("day_no", "shard")
        .agg(
            count("*").alias("cnt"),
            *(build_sketch(col_name).alias(role) for role, col_name in roles.items()),
        )
    )
    # Each window partition has one fixed-size row per calendar day, regardless of payment volume.
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("role").orderBy("day_no")
    )
    estimates = (
        shard_sketches.unpivot(["day_no", "cnt"], list(roles), "role", "sketch")
        .groupBy("day_no", "role")
        .agg(F.sum("cnt").alias("cnt"), hll_union_agg("sketch").alias("sketch"))
        .withColumns(
            {
                "on_day": hll_sketch_estimate("sketch"),
                "to_date": hll_sketch_estimate(cumulative_sketch),
            }
        )
    )

    def pivot_estimate(role: str, estimate_col: str) -> Column:
        return F.max(when(col("role") == role, col(estimate_col)))

    return estimates.groupBy("day_no", "cnt").agg(
        *(pivot_estimate(role, "on_day").alias(role) for role in roles),
        *(pivot_estimate(role, "to_date").alias(f"{role}_to_date") for role in roles),
    )


def find_heavy_hitter_recipients(
    payments: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the accounts that receive at least ``min_share`` of the payments with a non-null recipient.

    The first scan counts payments per hash bucket. A bucket's count bounds that of each recipient in it, so the second
    scan counts only recipients in heavy buckets. This shuffles very little data, and the resulting counts are exact.
    """
    bucket = pmod(
        xxhash64("namedest"), lit(round(_BUCKETS_PER_HEAVY_HITTER / min_share))
    )
    recipients = payments.where(col("namedest").isNotNull()).select(
        "namedest", bucket.alias("cell")
    )
    bucket_counts = materialize(recipients.groupBy("cell").count())
    total = bucket_counts.agg(F.sum("count")).first()[0] or 0
    # At most 1 / min_share buckets can reach the threshold.
    heavy_buckets = bucket_counts.where(col("count") >= min_share * total)
    return (
        recipients.join(broadcast(heavy_buckets), "cell", "left_semi")
        .groupBy("namedest")
        .agg(
            count("*").alias("tx_estimate"), lit(total).cast("bigint").alias("total_tx")
        )
        .where(col("tx_estimate") >= min_share * total)
    )
