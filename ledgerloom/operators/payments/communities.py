"""Detect communities of accounts that move most of their money among themselves, without using fraud labels.

Two accounts are close if the amount between them is a large share of the turnover of both. Hubs therefore have low
closeness and cannot link unrelated communities. Each account is first linked to its nearest neighbor, which captures
chains of any length, as in Bateni et al., "Affinity clustering" (NeurIPS 2017). The resulting clusters are then merged
where they pay each other repeatedly, which completes the denser communities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.payments import is_fraud
from ledgerloom.operators.payments.network import filter_money_flows
from ledgerloom.plans.components import connected_components, with_endpoint_attribute
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import StagedFrame, materialize, stage

_MIN_CLOSENESS = 0.02
_MIN_PAYMENTS_BETWEEN_FRAGMENTS = 3
_EDGE_METRICS = ("amount", "cnt", "fraud_tx")


def detect_account_communities(
    payments: DataFrame, min_size: int = 3, min_internal_share: float = 0.5
) -> DataFrame:
    """Return one row per account in a dense community, with community stats. The community ID is its lowest account.

    ``internal_share`` is the fraction of member turnover that stays in the community. ``internal_tx`` counts internal
    payments, ``internal_amount`` sums them and ``fraud_tx`` counts those labelled as fraud, so 0 marks a new lead. A
    community needs more payments than a spanning tree of its members, since any sparse graph contains many trees.
    """
    flows = filter_money_flows(payments).where(col("nameorig") != col("namedest"))
    # Use hashed account names as node IDs because they are cheaper to shuffle and compare.
    accounts = stage(
        flows.select(explode(array("nameorig", "namedest")).alias("account"), "amount")
        .groupBy("account")
        .agg(xxhash64("account").alias("node"), F.sum("amount").alias("turnover"))
    )
    endpoints = {"a": xxhash64("nameorig"), "b": xxhash64("namedest")}
    edges = _aggregate_undirected_edges(
        flows.withColumns(
            endpoints | {"cnt": lit(1), "fraud_tx": when(is_fraud(), 1).otherwise(0)}
        ),
        *endpoints
    )

    cluster_labels = connected_components(
        stage(_find_nearest_neighbors(_filter_by_closeness(edges, accounts)))
    )
    members = materialize(
        accounts.frame.join(cluster_labels.frame, "node").select(
            "account", "turnover", "component"
        )
    )
    clusters = stage(
        members.groupBy(col("component").alias("node")).agg(
            F.min("account").alias("lowest"),
            count("*").alias("size"),
            F.sum("turnover").alias("turnover"),
        )
    )
    cluster_edges = _aggregate_undirected_edges(
        with_endpoint_attribute(edges, cluster_labels, "component"),
        "component_a",
        "component_b",
    )
    community_labels = connected_components(
        stage(_find_merge_pairs(cluster_edges, clusters))
    )

    size = col("community_size")
    is_dense = (
        (size >= min_size)
        & (col("internal_tx") >= size)
        & (col("internal_share") > min_internal_share)
    )
    dense_communities = _compute_community_stats(
        clusters.frame, cluster_edges, community_labels
    ).where(is_dense)
    community_by_cluster = lookup(
        community_labels.frame, dense_communities, ["component"], "inner"
    ).drop("component")
    account_clusters = members.select("account", col("component").alias("node"))
    return lookup(account_clusters, community_by_cluster, ["node"], "inner").drop(
        "node"
    )


def _aggregate_undirected_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Sum the edge metrics into one row per unordered node pair ``(a, b)``."""
    pairs = edges.groupBy(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return materialize(pairs.agg(*(F.sum(name).alias(name) for name in _EDGE_METRICS)))


def _filter_by_closeness(edges: DataFrame, nodes: StagedFrame) -> DataFrame:
    closeness = (col("amount") / greatest("turnover_a", "turnover_b")).alias(
        "closeness"
    )
    weighted_edges = with_endpoint_attribute(
        edges.select("a", "b", "amount"), nodes, "turnover"
    ).select("a", "b", closeness)
    return weighted_edges.where(col("closeness") >= _MIN_CLOSENESS)


def _find_nearest_neighbors(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    symmetric_edges = edges.select(
        inline(array(struct("a", "b"), reversed_edge)), "closeness"
    )
    # Pack closeness and a tie-breaker into one integer so that the result does not depend on row order.
    rank_key = shiftleft(
        F.round(col("closeness") * 1e9).cast("bigint"), 32
    ) + shiftrightunsigned("b", 32)
    return symmetric_edges.groupBy("a").agg(max_by("b", rank_key).alias("b"))


def _find_merge_pairs(cluster_edges: DataFrame, clusters: StagedFrame) -> DataFrame:
    """Return the pairs of clusters to merge, including a self-loop for each cluster."""
    is_self_loop = col("a") == col("b")
    frequent_edges = cluster_edges.where(
        ~is_self_loop & (col("cnt") >= _MIN_PAYMENTS_BETWEEN_FRAGMENTS)
    )
    return (
        _filter_by_closeness(frequent_edges, clusters)
        .select("a", "b")
        .union(cluster_edges.where(is_self_loop).select("a", "b"))
    )


def _compute_community_stats(
    clusters: DataFrame, cluster_edges: DataFrame, community_labels: StagedFrame
) -> DataFrame:
    internal_edges = with_endpoint_attribute(
        cluster_edges, community_labels, "component"
    ).where("component_a = component_b")
    return (
        clusters.join(community_labels.frame, "node")
        .unionByName(
            internal_edges.select(
                col("component_a").alias("component"), *_EDGE_METRICS
            ),
            allowMissingColumns=True,
        )
        .groupBy("component")
        .agg(
            F.min("lowest").alias("community_id"),
            F.sum("size").alias("community_size"),
            least(2 * F.sum("amount") / F.sum("turnover"), lit(1.0)).alias(
                "internal_share"
            ),
            F.sum("cnt").alias("internal_tx"),
            F.sum("amount").alias("internal_amount"),
            F.sum("fraud_tx").alias("fraud_tx"),
        )
    )
