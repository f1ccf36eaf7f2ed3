"""Exact cumulative counts and medians of numeric columns, without sorting a whole group in one task.

Values are binned into narrow log-scale buckets, whose number is bounded regardless of the data. Counts are aggregated
per distinct value, sorted within each bucket, and offset by the totals of the lower buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    first,
    floor,
    log2,
    signum,
    struct,
    zeroifnull,
)

from ledgerloom.plans.joins import lookup

# Each bucket's width is about 0.1% of its values' magnitude.
_BANDS_PER_DOUBLING = 512
# Every positive double is greater than 2 ** -_LOWEST_EXPONENT.
_LOWEST_EXPONENT = 1075


def _band(value_col: str) -> Column:
    """Return a log-scale bucket ID that is monotonically non-decreasing in the value."""
    magnitude = (
        log2(F.abs(col(value_col).cast("double"))) + _LOWEST_EXPONENT
    ) * _BANDS_PER_DOUBLING
    return zeroifnull(floor(signum(value_col) * magnitude))


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add per-group ``<count>_below`` and ``<count>_total`` columns. Expects one row per group and non-null value."""
    bucketed = histogram.withColumn("_band", _band(value_col))
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    lower_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Avoid a join by unioning in each bucket's offset as an extra row with a null value, which sorts first.
    bucket_offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {f"{name}_total": F.sum(name).over(all_buckets) for name in count_cols}
        )
        .withColumns(
            {name: zeroifnull(F.sum(name).over(lower_buckets)) for name in count_cols}
        )
    )
    preceding_rows = (
        Window.partitionBy("_band", *keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .select(
            *histogram.columns,
            *(
                F.sum(name).over(preceding_rows).alias(f"{name}_below")
                for name in count_cols
            ),
            *(
                first(f"{name}_total").over(preceding_rows).alias(f"{name}_total")
                for name in count_cols
            ),
        )
        .where(col(value_col).isNotNull())
    )


def compute_exact_medians(
    frame: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` per group and ``measure``, averaging the two middle values for an even count.

    The first scan finds the buckets that contain the median, and the second counts values in those buckets only, which
    keeps the shuffle small. Groups with no non-null values are omitted.
    """
    group_cols = [*keys, "measure"]
    values = frame.unpivot(list(keys), list(measures), "measure", "value").where(
        col("value").isNotNull()
    )
    bucketed = values.withColumn("_band", _band("value"))
    group_window = Window.partitionBy(group_cols)
    contains_median = col("middle").between(col("below"), col("below") + col("count"))
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct(*group_cols, "_band").alias("_cell")

    def count_below(order_col: str) -> Column:
        return F.sum("count").over(group_window.orderBy(order_col)) - col("count")

    median_buckets = (
        bucketed.groupBy(*group_cols, "_band")
        .count()
        .withColumns(
            {
                "below": count_below("_band"),
                "middle": F.sum("count").over(group_window) / 2,
            }
        )
        .where(contains_median)
        .select(join_key, "middle", F.min("below").over(group_window).alias("skipped"))
    )
    return (
        lookup(bucketed.select("*", join_key), median_buckets, ["_cell"], "inner")
        .groupBy(*group_cols, "middle", "skipped", "value")
        .count()
        .withColumn("below", col("skipped") + count_below("value"))
        .where(contains_median)
        .groupBy(group_cols)
        .agg(avg("value").alias("median"))
    )
