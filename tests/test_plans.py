"""Tests that the shared plan helpers match their native Spark equivalents while spreading hot keys across tasks."""

import os
import threading
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    desc,
    lit,
    median,
    repeat,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.plans import components, distributions, joins, ordered, scratch
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    check_concurrently,
)
from tests.support.tables import settings

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a tenth have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 97)
    value = when(col("id") % 11 != 0, F.hash("id") % 500)
    return spark.range(NUM_ROWS, numPartitions=16).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_rows(df):
    return max(
        row["count"]
        for row in df.select(spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    )


def test_salted_lookup_matches_native_join(spark, skewed, as_if_large):
    lookup_df = spark.range(60).select(
        (col("id") % 50).cast("int").alias("key"), col("id").alias("found")
    )

    def check(how):
        assert_same_rows(
            joins.lookup(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )

    check_concurrently(check, ["inner", "left", "left_semi", "left_anti"])


def test_lookup_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, skewed, as_if_large
):
    lookup_table = scratch.stage(spark.range(97).toDF("key"))
    assert max_partition_rows(skewed.join(lookup_table.frame, "key")) >= NUM_ROWS / 2
    assert (
        max_partition_rows(joins.lookup(skewed, lookup_table, ["key"], "inner"))
        < NUM_ROWS / 4
    )
    with joins.RepeatedLookup(skewed, ["key"]) as repeated_lookup:
        assert (
            max_partition_rows(repeated_lookup.join(lookup_table, "inner"))
            < NUM_ROWS / 4
        )
        assert_same_rows(
            repeated_lookup.join(lookup_table),
            skewed.join(lookup_table.frame, "key", "left"),
        )


@pytest.mark.parametrize(
    ("limit", "join"),
    [("10m", None), ("8k", "ShuffledHashJoin"), ("1k", "SortMergeJoin")],
)
def test_lookup_selects_join_strategy_by_measured_size(spark, skewed, limit, join):
    lookup_df = spark.range(3000, numPartitions=1).select(
        col("id").alias("key"), xxhash64("id").alias("noise")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan = get_physical_plan(joins.lookup(skewed, lookup_df, ["key"]))
    assert [name for name in ("ShuffledHashJoin", "SortMergeJoin") if name in plan] == (
        [join] if join else []
    )


def test_large_highly_compressible_table_is_not_broadcast(spark):
    large_df = spark.range(1000).select(
        "id", array(struct(repeat(lit("x"), 50_000).alias("name"))).alias("items")
    )
    assert not joins.fits_broadcast_threshold(scratch.stage(large_df))
    assert joins.fits_broadcast_threshold(scratch.stage(large_df.limit(10)))


def test_rank_matches_global_row_number(skewed, as_if_large):
    ranked = ordered.with_rank(skewed, ["key", desc("id")])
    assert ranked.rows == NUM_ROWS
    assert_same_rows(
        ranked.frame,
        skewed.select("*", row_number().over(Window.orderBy("key", desc("id"))) - 1),
    )


def test_running_aggregates_match_window_functions(skewed, as_if_large):
    sparse_col = when(col("id") % 2500 == 0, struct("id", "value"))
    aggregates = {
        "n": ordered.running_count(),
        "low": ordered.running_min("value"),
        "last": ordered.running_max(sparse_col),
    }

    def check(sort_order):
        window = (
            Window.partitionBy("key")
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        expected = skewed.select(
            "*",
            *(
                agg.over(window)
                for agg in (count("*"), F.min("value"), F.max(sparse_col))
            ),
        )
        assert_same_rows(
            ordered.with_running_aggregates(skewed, ["key"], [sort_order], aggregates),
            expected,
        )

    check_concurrently(check, [asc("id"), desc("id")])


def test_cumulative_counts_match_window_functions_across_full_double_range(
    spark, as_if_large
):
    rng = Random(3)
    values = {
        0.0,
        5e-324,
        -5e-324,
        1.0,
        -1.0,
        1 - 2**-53,
        1.7e308,
        -1.7e308,
        float("inf"),
    }
    values |= {rng.choice([1, -1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)}
    values |= {1000 + rng.random() for _ in range(300)}
    rows = [(rng.choice(["a", None]), value, rng.randint(1, 5)) for value in values]
    histogram = spark.createDataFrame(rows, "key string, value double, n bigint")
    window = Window.partitionBy("key")
    expected = histogram.select(
        "*",
        F.sum("n").over(window.orderBy("value")) - col("n"),
        F.sum("n").over(window),
    )
    assert set(
        distributions.with_cumulative_counts(
            histogram, ["key"], "value", ["n"]
        ).collect()
    ) == set(expected.collect())


def test_exact_medians_match_native_median(skewed):
    expected = skewed.groupBy("key").agg(lit("value"), median("value"))
    assert_same_rows(
        distributions.compute_exact_medians(skewed, ["key"], ["value"]), expected
    )


@pytest.mark.parametrize("edges_per_task", [300, 250_000])
def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, as_if_large, edges_per_task
):
    groups = [range(2000), range(5000, 6000), [9000]]
    edges = (
        [(node, node + 1) for node in range(1999)]
        + [(node, 5000) for node in groups[1]]
        + [(9000, 9000)] * 2
    )
    Random(5).shuffle(edges)
    staged = scratch.stage(spark.createDataFrame(edges, "a bigint, b bigint"))
    labels = components.connected_components(staged, edges_per_task)
    component_rows = (
        labels.frame.groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in component_rows) == [
        list(group) for group in groups
    ]
    assert all(row.component in row.nodes for row in component_rows)


def test_task_retry_does_not_affect_staged_rows_or_metrics(skewed):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 5 == 0
        ):
            raise OSError("made-up loss of an executor")

    staged = scratch.stage(
        skewed.mapInArrow(fail_once, skewed.schema), total=F.sum("id")
    )
    assert (staged.rows, staged.metrics["total"]) == (NUM_ROWS, sum(range(NUM_ROWS)))
    assert_same_rows(staged.frame, skewed)


def test_salted_join_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, skewed, as_if_large
):
    joined_df = joins.lookup(skewed, spark.range(97).toDF("key"), ["key"]).select(
        "id", spark_partition_id()
    )
    first_run_rows = joined_df.collect()
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert_same_rows(joined_df, first_run_rows)


def test_metrics_are_recomputed_when_observation_times_out(skewed, monkeypatch):
    monkeypatch.setattr(
        Observation, "get", property(lambda _: threading.Event().wait())
    )
    staged = scratch.stage(skewed, highest=F.max("id"))
    assert (staged.rows, staged.metrics) == (NUM_ROWS, {"highest": NUM_ROWS - 1})


def test_scratch_scope_uses_configured_directory_and_deletes_only_its_own_files(spark):
    outer = scratch.stage(spark.range(3))
    with scratch.scratch_scope():
        inner = scratch.stage(spark.range(3))
    assert os.path.dirname(inner.folder.path) == scratch.shared_folder(spark)
    assert not os.path.exists(inner.folder.path.removeprefix("file:"))
    assert outer.frame.count() == 3
