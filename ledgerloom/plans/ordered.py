"""Ranks and running aggregates that avoid shuffling a whole group into one task.

Rows are range-partitioned into balanced, ordered slices. Each slice is processed independently and then adjusted
using the aggregates of the preceding slices. The slices are materialized because Spark resamples range boundaries
every time a plan is evaluated.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.plans.scratch import StagedFrame, materialize, stage
from ledgerloom.session import get_shuffle_partitions


def with_rank(frame: DataFrame, order: Sequence[str | Column]) -> StagedFrame:
    """Add ``rank``, a consecutive, zero-based global row number in the given order."""
    sliced = stage(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # This collects only one row per shuffle partition.
    slice_stats = sorted(
        sliced.frame.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = np.zeros(slice_stats[-1][0] + 1 if slice_stats else 1, dtype=np.int64)
    cumulative_rows = 0
    for slice_id, first_row_id, num_rows in slice_stats:
        offsets[slice_id] = cumulative_rows - first_row_id
        cumulative_rows += num_rows
    return sliced.select(
        *frame.columns, (col("_place") + get(lit(offsets), "_slice")).alias("rank")
    )


class RunningAggregate(NamedTuple):
    """An aggregate that can be reapplied to its own partial results, with a function to merge two of them."""

    value: str | Column
    aggregate: Callable[[str | Column], Column]
    merge: Callable[[Column, Column], Column]


def running_count() -> RunningAggregate:
    """Return a running row count."""
    return RunningAggregate(
        lit(1), F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: str | Column) -> RunningAggregate:
    """Return a running maximum. Over a struct that starts with the sort key, it yields the latest non-null value."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: str | Column) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add window aggregates over the strictly preceding rows of each group, splitting large groups across tasks."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)

    def aggregate_to(end: int) -> list[Column]:
        window = slice_window.rowsBetween(Window.unboundedPreceding, end)
        return [
            agg.aggregate(agg.value).over(window).alias(name)
            for name, agg in aggregates.items()
        ]

    is_last = lead("_slice").over(slice_window).isNull()
    sliced = materialize(
        frame.repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(get_shuffle_partitions(frame.sparkSession), "_slice")
        .select(
            "*",
            *aggregate_to(-1),
            when(is_last, struct(*aggregate_to(Window.currentRow))).alias("_totals"),
        )
    ).withColumn("_group", struct(*keys))

    merged_cols = [
        agg.merge(col(name), col("_carried")[name]).alias(name)
        for name, agg in aggregates.items()
    ]
    carryover = broadcast(_compute_slice_carryover(sliced, aggregates))
    return sliced.join(carryover, ["_slice", "_group"], "left").select(
        *frame.columns, *merged_cols
    )


def _compute_slice_carryover(
    sliced: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over preceding slices for each slice's first and last group, the only two that can span slices."""
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carryover = [
        agg.aggregate(f"_totals.{name}").over(preceding_slices).alias(name)
        for name, agg in aggregates.items()
    ]
    group_totals = struct("_group", "_totals")
    return (
        sliced.where(col("_totals").isNotNull())
        .groupBy("_slice")
        .agg(
            array_distinct(array(F.min(group_totals), F.max(group_totals))).alias(
                "ends"
            )
        )
        .select("_slice", inline("ends"))
        .select("_slice", "_group", struct(*carryover).alias("_carried"))
    )
