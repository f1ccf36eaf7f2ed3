"""The orders table together with its id counter."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.plans.ordered import with_rank
from ledgerloom.plans.scratch import StagedFrame

# Sentinel ``seq`` values for events that precede every request and for events that have not happened.
MIN_SEQ = -(2**63)
MAX_SEQ = 2**63 - 1


class OrderBook(NamedTuple):
    """Orders and the last allocated id. Ids are never reused, even after an order is deleted."""

    orders: DataFrame
    last_id: int

    @classmethod
    def of(cls, orders: DataFrame) -> Self:
        """Create an order book whose counter starts at the highest id, or at 0 if there are no orders."""
        return cls(orders, orders.agg(F.max("id")).first()[0] or 0)


def allocate_order_ids(
    book: OrderBook, candidates: DataFrame, sequence_col: str
) -> StagedFrame:
    """Assign a new ``id`` to the first candidate for each unused ``order_number``, consecutively in arrival order.

    ``sequence_col`` must be unique in ``candidates``. Map-side aggregation handles heavily skewed order numbers.
    """
    earliest = candidates.groupBy("order_number").agg(
        F.min(sequence_col).alias(sequence_col)
    )
    ranked = with_rank(
        earliest.join(book.orders, "order_number", "left_anti"), [sequence_col]
    )
    return ranked.select(
        sequence_col, "order_number", (col("rank") + (book.last_id + 1)).alias("id")
    )
