"""Cluster matching nodes that share a bucket, without materialising all candidate pairs.

Nodes are compared in *tiles*: node lists of bounded length. A small bucket is a single tile. A larger bucket is first
randomly partitioned into tiles twice, which takes linear work and already connects large groups of near-duplicates.
The caller may then prune members that cannot gain another edge. Of the rest, only those outside the bucket's largest
component are compared with all others, tile by tile. Every pair in a bucket is therefore compared, already connected
or known not to match, so the components are the same as those of an all-pairs comparison.

In a very large bucket, each pass compares the nodes outside the largest component with a growing fraction of the
others. Most match early, so few remain for the final, exhaustive pass.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.plans.components import connected_components
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import StagedFrame, stage

# Unresolved nodes in the largest bucket start in about this many tiles. The count grows by this factor on each pass.
_STRIDE_FACTOR = 32


def drop_singleton_buckets(members: DataFrame) -> StagedFrame:
    """Drop single-node buckets and add each bucket's ``size``. Expects distinct ``(bucket, node)`` rows."""
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    return stage(
        lookup(members, bucket_sizes, ["bucket"], "inner"), largest=F.max("size")
    )


def cluster(
    members: StagedFrame,
    link: Callable[[DataFrame], DataFrame],
    tile_size: int,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> StagedFrame:
    """Label each ``node`` from ``drop_singleton_buckets`` that has an edge with its connected ``component``.

    ``link`` maps tiles (``nodes`` arrays of up to about twice ``tile_size``) to edges ``(a, b)`` that connect the
    matching nodes in each tile. ``narrow`` receives the distinct ``(node, component)`` rows of oversized buckets, and
    must return at least every ``node`` that matches a node of a different component in those rows.
    """
    is_large = col("size") > tile_size
    replicated_df = members.frame.withColumn(
        "deal", explode(sequence(lit(0), is_large.cast("int")))
    )
    tile_key = struct("deal", _assign_chunk(ceil(col("size") / tile_size), col("deal")))
    components = connected_components(
        stage(link(_build_distinct_tiles(replicated_df, tile_key)))
    )

    large_buckets = members.where(is_large)
    for stride in _strides(-(-(members.metrics["largest"] or 0) // tile_size)):
        large_buckets = stage(
            with_component(large_buckets.frame.select("bucket", "node"), components)
        )
        if narrow:
            candidate_nodes = narrow(
                large_buckets.frame.select("node", "component").distinct()
            )
            large_buckets = stage(
                lookup(large_buckets.frame, candidate_nodes, ["node"], "left_semi")
            )
        if not large_buckets.rows:
            break
        known_edges = components.frame.select(
            col("node").alias("a"), col("component").alias("b")
        )
        new_edges = link(
            _build_unresolved_tiles(large_buckets.frame, tile_size, stride)
        )
        components = connected_components(stage(known_edges.unionByName(new_edges)))
    return components


def with_component(rows: DataFrame, components: StagedFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return lookup(rows, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _strides(num_chunks: int) -> Iterator[int]:
    """Yield decreasing strides down to 1, or nothing for a single chunk, which has already been fully compared."""
    while num_chunks > 1:
        yield (num_chunks := -(-num_chunks // _STRIDE_FACTOR))


def _build_unresolved_tiles(
    labelled: DataFrame, tile_size: int, stride: int
) -> DataFrame:
    """Build tiles pairing each chunk of nodes outside a bucket's largest component with every ``stride``-th chunk."""
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
        )
    )
    # Chunks are numbered from 0 within each bucket, starting with those outside the largest component.
    outer_chunks = ceil((col("size") - col("largest.count")) / tile_size)
    inner_chunks = ceil(col("largest.count") / tile_size)
    in_largest = col("component") == col("largest.component")
    first_partner = col("chunk") % stride
    last_partner = outer_chunks + when(in_largest, 0).otherwise(inner_chunks) - 1
    paired_df = (
        lookup(labelled, bucket_stats, ["bucket"], "inner")
        .where(outer_chunks > 0)
        .withColumn(
            "chunk",
            when(in_largest, outer_chunks + _assign_chunk(inner_chunks)).otherwise(
                _assign_chunk(outer_chunks)
            ),
        )
        .where(first_partner <= last_partner)
        .repartition("bucket", "chunk")
        .withColumn(
            "partner", explode(sequence(first_partner, last_partner, lit(stride)))
        )
    )
    return _build_distinct_tiles(
        paired_df, struct(least("chunk", "partner"), greatest("chunk", "partner"))
    )


def _assign_chunk(num_chunks: Column, *seed: Column) -> Column:
    return pmod(xxhash64("bucket", "node", *seed), nullifzero(num_chunks))


def _build_distinct_tiles(members: DataFrame, tile_key: Column) -> DataFrame:
    """Group nodes into tiles and deduplicate the tiles, since near-duplicates share many buckets."""
    tiles = members.groupBy("bucket", tile_key).agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    return tiles.select("nodes").where(size("nodes") > 1).distinct()
