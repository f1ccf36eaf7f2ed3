"""Market basket analysis: products that are frequently ordered together."""

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    col,
    explode,
    flatten,
    product,
    size,
)

from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import stage

_UNBOUNDED_LENGTH = 2**31 - 1
# An itemset's projected database is mined in a single task only once it has fewer items than this.
_MAX_ITEMS_PER_TASK = 2_000_000


def find_frequent_itemsets(
    orders: DataFrame, min_orders: int = 5, one_in: int = 500
) -> DataFrame:
    """Find itemsets of two or more products with at least ``min_orders`` orders and ``1 / one_in`` support.

    ``lift`` is the ratio of an itemset's observed support to its expected support under independence.

    PrefixSpan mines each basket as a one-element sequence. FP-growth would find the same itemsets, but it sends all
    baskets of a popular product to one task, and its trees overflow the stack on orders with hundreds of products.
    """
    order_count = max(orders.count(), 1)
    min_count = max(min_orders, math.ceil(order_count / one_in))
    prefix_span = PrefixSpan(
        # PrefixSpan rounds support * count up; subtract 0.5 so floating-point error cannot raise the threshold by one.
        minSupport=min((min_count - 0.5) / order_count, 1.0),
        maxPatternLength=_UNBOUNDED_LENGTH,
        maxLocalProjDBSize=_MAX_ITEMS_PER_TASK,
    )
    baskets = orders.select(
        array(array_distinct(array_compact("items.name"))).alias("sequence")
    )
    patterns = prefix_span.findFrequentSequentialPatterns(baskets).where(
        col("freq") >= min_count
    )
    itemsets = stage(
        patterns.select(array_sort(flatten("sequence")).alias("names"), "freq")
    )

    support = col("freq") / order_count
    singletons = itemsets.where(size("names") == 1).select(
        col("names")[0].alias("name"), support.alias("own_share")
    )
    itemset_members = itemsets.frame.where(size("names") > 1).withColumn(
        "name", explode("names")
    )
    return (
        lookup(itemset_members, singletons, ["name"], "inner")
        .groupBy("names", "freq")
        .agg(product("own_share").alias("by_chance"))
        .select(
            array_join("names", " | ").alias("item_names"),
            size("names").alias("set_size"),
            col("freq").alias("order_count"),
            (support / col("by_chance")).alias("lift"),
        )
    )
