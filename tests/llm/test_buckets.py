"""Test clustering of one oversized bucket against a brute-force comparison of all its pairs."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit

from ledgerloom.llm import buckets
from ledgerloom.plans.scratch import stage
from tests.llm.corpus import brute_force_components


def are_linked(a, b):
    """Link about 1 in 47 pairs below 1480, plus a few isolated pairs that only an exhaustive search is sure to find."""
    return ((a < 1480) & (b < 1480) & ((a * b + a + b) % 1499 % 47 == 0)) | (
        (a >= 1480) & (a - a % 2 == b - b % 2)
    )


def test_clusters_large_sparse_bucket_exactly_while_skipping_most_pairs(spark):
    def find_edges(tiles):
        staged = stage(tiles, places=F.sum(F.size("nodes")))
        node_counts.append(staged.metrics["places"] or 0)
        pairs = staged.frame.select(
            explode("nodes").alias("a"), explode("nodes").alias("b")
        )
        return pairs.where(are_linked(col("a"), col("b")))

    size, tile_size, node_counts = 1500, 4, []
    members = buckets.drop_singleton_buckets(
        spark.range(size).select(lit(0).alias("bucket"), col("id").alias("node"))
    )
    clustered_df = buckets.with_component(
        members.frame, buckets.cluster(members, find_edges, tile_size)
    )
    groups = clustered_df.groupBy("component").agg(collect_list("node")).collect()
    assert {
        node: min(nodes) for _, nodes in groups for node in nodes
    } == brute_force_components(range(size), are_linked)
    assert sum(node_counts) < 0.4 * size * size / tile_size
