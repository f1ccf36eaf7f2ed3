"""Mergeable sketches, aggregated in two stages so that no task has to merge one from every input partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
)

_SHARDS = 512
# A KLL sketch of this size has a normalised rank error below 0.0001 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1 << 15


def shard() -> Column:
    """Return the extra grouping key for the first aggregation stage."""
    return (spark_partition_id() % _SHARDS).alias("shard")


def approximate_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[int],
    out_of: int,
) -> DataFrame:
    """Return an ``estimate`` of the ``level / out_of`` quantile and the exact count ``cnt`` per group and ``level``."""
    sketches = (
        frame.where(col(value_col).isNotNull())
        .select(*keys, shard(), col(value_col).cast("double").alias("value"))
        .groupBy(*keys, "shard")
        .agg(
            count("*").alias("cnt"),
            kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("cnt").alias("cnt"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([level / out_of for level in levels])
    )
    estimates_by_level = explode(map_from_arrays(lit(list(levels)), estimates)).alias(
        "level", "estimate"
    )
    return sketches.select(*keys, "cnt", estimates_by_level).select(
        *keys, "level", "cnt", "estimate"
    )
