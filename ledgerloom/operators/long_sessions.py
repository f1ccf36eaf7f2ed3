"""Parallel replay of cart sessions that are too long for a single task.

Cart events (moves) are ranked, and a cart is stored as the run-length encoded ranks of its additions, so consecutive
additions take one row and the replay needs no item data. Events are split into chunks (the ``piece`` column) that are
replayed in parallel, each seeded with the final cart state of the previous chunk.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import materialize, stage
from ledgerloom.plans.workers import map_batches
from ledgerloom.session import get_shuffle_partitions

# Event codes. A non-negative code removes the item at that index. An invalid item or form blocks the order.
ADD = -1
ADD_FAULTY = -2
SUBMIT = -3
SUBMIT_FAULTY = -4

_CHUNK_KEYS = ["session_id", "piece"]
_RUNS_ARROW_TYPE = pa.list_(
    pa.struct({"rank": pa.int64(), "count": pa.int64(), "move": pa.int32()})
)
_CART_SCHEMA = "session_id bigint, piece bigint, rank bigint, cart array<struct<rank: bigint, count: bigint, move: int>>"
# Buffered cart snapshots are flushed to Spark once they exceed this many runs in total.
_RUNS_PER_BATCH = 100_000
# Chunk size multiplier for sessions whose chunks are too short to be replayed independently.
_CHUNK_GROWTH_FACTOR = 64


class _Cart:
    """Cart state, stored as ordered ``(first rank, count, move)`` runs of additions."""

    def __init__(self) -> None:
        self.runs: list[tuple[int, int, int]] = []
        self._items = {ADD: 0, ADD_FAULTY: 0}

    def play(self, rank: int, count: int, move: int) -> None:
        """Apply a run of additions, a removal or a submit."""
        if move in self._items:
            self.runs.append((rank, count, move))
            self._items[move] += count
        elif 0 <= move < sum(self._items.values()):
            run_index, offset = self._find(move)
            first_rank, count, add_type = self.runs[run_index]
            split_runs = (first_rank, offset, add_type), (
                first_rank + offset + 1,
                count - offset - 1,
                add_type,
            )
            self.runs[run_index : run_index + 1] = [run for run in split_runs if run[1]]
            self._items[add_type] -= 1
        elif move == SUBMIT and not self._items[ADD_FAULTY]:
            self.runs, self._items[ADD] = [], 0

    def _find(self, index: int) -> tuple[int, int]:
        """Return an item's run index and its offset within that run, scanning from the nearer end."""
        run_index = 0
        item_count = sum(self._items.values())
        if 2 * index > item_count:
            run_index = len(self.runs)
            index = index - item_count
        while index < 0:
            run_index -= 1
            index += self.runs[run_index][1]
        while index >= self.runs[run_index][1]:
            index -= self.runs[run_index][1]
            run_index += 1
        return run_index, index


def compute_cart_contents(
    events: DataFrame, piece_size: int, at_submits: bool
) -> DataFrame:
    """Return each cart item's ``item_rank`` before the submit at ``rank`` if ``at_submits``, else at session end.

    ``events`` must have ``session_id``, ``move`` and a ``rank`` that is consecutive within each session.
    """
    chunk_id = floor(col("rank") / piece_size)
    is_addition = col("move").isin(ADD, ADD_FAULTY)
    rank_within_type = row_number().over(
        Window.partitionBy("session_id", "piece", "move").orderBy("rank")
    )
    runs = materialize(
        events.withColumn("piece", chunk_id)
        .withColumn(
            "run", col("rank") - when(is_addition, rank_within_type).otherwise(0)
        )
        .groupBy("session_id", "piece", "move", "run")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("count"))
        .drop("piece", "run")
    )
    chunks = _split_into_chunks(runs, piece_size)
    num_partitions = get_shuffle_partitions(events.sparkSession)
    carts = _replay(chunks if at_submits else chunks.where("is_last"), at_submits)
    cart_runs = carts.select("rank", explode("cart").alias("run")).repartition(
        num_partitions, "rank", "run"
    )
    return cart_runs.select(
        "rank",
        explode(sequence("run.rank", expr("run.rank + run.count - 1"))).alias(
            "item_rank"
        ),
    )


def _split_into_chunks(moves: DataFrame, piece_size: int) -> DataFrame:
    """Split ranked events into chunks, seeding each with the previous chunk's final cart state.

    Placing an order empties the cart, so a chunk's final state is usually independent of its initial state. All chunks
    are therefore replayed speculatively in parallel from an empty cart, then again to verify the results. Verification
    fails only if no order is placed for an entire chunk, in which case the session is split again into larger chunks.
    """
    chunked_events = moves.withColumn("piece", floor(col("rank") / piece_size))
    last_chunks = chunked_events.groupBy("session_id").agg(
        F.max("piece").alias("piece"), lit(True).alias("is_last")
    )
    chunks = lookup(chunked_events, last_chunks, _CHUNK_KEYS).fillna({"is_last": False})

    def propagate_carts(input_chunks: DataFrame) -> DataFrame:
        final_carts = _replay(input_chunks.where(~col("is_last")), at_submits=False)
        return final_carts.select(
            "session_id", (col("piece") + 1).alias("piece"), "cart"
        )

    seed_carts = materialize(
        propagate_carts(chunks)
        .join(last_chunks, _CHUNK_KEYS, "left")
        .fillna({"is_last": False})
    )
    # Seed runs sort before the chunk's own events because they have lower ranks.
    seeded_chunks = chunks.unionByName(
        seed_carts.select(*_CHUNK_KEYS, "is_last", inline("cart"))
    )
    comparison = propagate_carts(seeded_chunks).join(
        seed_carts.withColumnRenamed("cart", "guess"), _CHUNK_KEYS
    )
    mismatched = stage(
        comparison.where(col("cart") != col("guess")).select("session_id").distinct()
    )
    if not mismatched.rows:
        return seeded_chunks
    rechunked = _split_into_chunks(
        lookup(moves, mismatched, ["session_id"], "left_semi"),
        piece_size * _CHUNK_GROWTH_FACTOR,
    )
    return lookup(seeded_chunks, mismatched, ["session_id"], "left_anti").unionByName(
        rechunked
    )


def _replay(moves: DataFrame, at_submits: bool) -> DataFrame:
    """Snapshot the ``cart`` just before each submit if ``at_submits``, else after each chunk's last event."""
    is_chunk_end = (
        lead("rank")
        .over(Window.partitionBy(_CHUNK_KEYS).orderBy("rank"))
        .isNull()
        .alias("closes")
    )
    ordered = moves.select(
        *_CHUNK_KEYS, "rank", "count", "move", is_chunk_end
    ).sortWithinPartitions(*_CHUNK_KEYS, "rank")
    return map_batches(ordered, partial(_replay_cart_events, at_submits), _CART_SCHEMA)


def _replay_cart_events(
    at_submits: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(
        batch: pa.RecordBatch, snapshots: dict[int, list]
    ) -> pa.RecordBatch:
        events = batch.select([*_CHUNK_KEYS, "rank"]).take(
            pa.array(snapshots.keys(), pa.int32())
        )
        return events.append_column(
            "cart", pa.array(snapshots.values(), _RUNS_ARROW_TYPE)
        )

    cart = _Cart()
    for batch in batches:
        snapshots, buffered_runs = {}, 0
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("rank", "count", "move", "closes")
        )
        for row_index, (rank, count, move, is_chunk_end) in enumerate(zip(*columns)):
            if at_submits and move in (SUBMIT, SUBMIT_FAULTY):
                snapshots[row_index], buffered_runs = (
                    cart.runs.copy(),
                    buffered_runs + len(cart.runs),
                )
            cart.play(rank, count, move)
            if is_chunk_end and not at_submits:
                snapshots[row_index] = cart.runs
            if is_chunk_end:
                cart = _Cart()
            if buffered_runs > _RUNS_PER_BATCH:
                yield build_output_batch(batch, snapshots)
                snapshots, buffered_runs = {}, 0
        yield build_output_batch(batch, snapshots)
