"""Joins between a large DataFrame with skewed keys and a lookup table with few rows per key.

Throughout this module, ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ledgerloom.plans.scratch import StagedFrame, stage
from ledgerloom.session import broadcast_limit, get_shuffle_partitions

# Spark compares its broadcast threshold to compressed file sizes. Uncompressed rows may be larger by this factor.
_TYPICAL_COMPRESSION_RATIO = 2
# Keys are counted in hash buckets. With this many, only a small fraction of cold keys collide with a hot key.
_BUCKETS_PER_PARTITION = 64
# A hash bucket is split until each salt bucket holds at most this fraction of an average partition.
_SALT_BUCKET_FRACTION = 0.25


def fits_broadcast_threshold(table: StagedFrame, num_partitions: int = 1) -> bool:
    """Return whether the table's measured size, divided by ``num_partitions``, is within the broadcast threshold."""
    return (
        table.size_bytes
        <= num_partitions
        * _TYPICAL_COMPRESSION_RATIO
        * broadcast_limit(table.frame.sparkSession)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame | StagedFrame,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, using a broadcast join if its measured size allows and a salted join otherwise.

    Detecting hot keys requires a scan of ``rows``. If that is expensive to compute, pass a cheaper DataFrame with the
    same key distribution as ``keys``.
    """
    staged = table if isinstance(table, StagedFrame) else stage(table)
    if fits_broadcast_threshold(staged):
        return rows.join(broadcast(staged.frame), list(on), how)
    return salted_join(rows, staged, on, how, keys)


def salted_join(
    rows: DataFrame,
    table: DataFrame | StagedFrame,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join. Use instead of ``lookup`` for a table too large to be worth staging and measuring."""
    salting = _SaltingPlan(rows if keys is None else keys, on)
    return salting.join(salting.spread(rows), table, how)


class RepeatedLookup:
    """A ``lookup`` for loops that reuse the same ``rows``, which are salted, shuffled and cached at most once."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._rows = rows
        self._on = list(on)
        self._salting: _SaltingPlan | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, table: StagedFrame, how: str = "left") -> DataFrame:
        """Join the rows to this iteration's table."""
        if fits_broadcast_threshold(table):
            return self._rows.join(broadcast(table.frame), self._on, how)
        if self._placed is None:
            self._salting = _SaltingPlan(self._rows, self._on)
            join_keys = self._salting.keys
            num_partitions = get_shuffle_partitions(self._rows.sparkSession)
            salted = self._salting.spread(self._rows).repartition(
                num_partitions, *join_keys
            )
            self._placed = salted.sortWithinPartitions(*join_keys).persist()
        return self._salting.join(self._placed, table, how)


class _SaltingPlan:
    """The hot keys of a DataFrame, including null, and the number of salt buckets for each."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.keys = [*on, "_salt"]
        self._partitions = get_shuffle_partitions(rows.sparkSession)
        # Cast the join keys so that both sides hash the same data type.
        typed_keys = [
            col(name).cast(rows.schema.toNullable()[name].dataType) for name in on
        ]
        self._cell = pmod(
            xxhash64(*typed_keys), lit(self._partitions * _BUCKETS_PER_PARTITION)
        )
        bucket_counts = stage(
            rows.groupBy(self._cell.alias("_cell")).count(), total=F.sum("count")
        )
        rows_per_salt = max(
            (bucket_counts.metrics["total"] or 0)
            * _SALT_BUCKET_FRACTION
            / self._partitions,
            1,
        )
        # Each hot bucket exceeds a fixed share of the rows, so there are at most partitions / _SALT_BUCKET_FRACTION.
        hot_buckets = bucket_counts.frame.where(col("count") > rows_per_salt)
        self._hot = broadcast(
            hot_buckets.select(
                "_cell", ceil(col("count") / rows_per_salt).alias("_pieces")
            )
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt rows by input partition ID, which distributes even identical rows and is stable across task retries."""
        return (
            self._with_pieces(rows)
            .withColumn("_salt", spark_partition_id() % col("_pieces"))
            .drop("_pieces")
        )

    def join(
        self, salted: DataFrame, table: DataFrame | StagedFrame, how: str
    ) -> DataFrame:
        """Join salted rows to ``table``, replicating only its hot keys, once per salt value."""
        salts = sequence(lit(0), col("_pieces") - 1)
        is_staged = isinstance(table, StagedFrame)
        with_salt_counts = self._with_pieces(table.frame if is_staged else table)
        replicated = with_salt_counts.withColumn("_salt", explode(salts)).drop(
            "_pieces"
        )
        strategy = (
            "shuffle_hash"
            if is_staged and fits_broadcast_threshold(table, self._partitions)
            else "merge"
        )
        return salted.join(replicated.hint(strategy), self.keys, how).drop("_salt")

    def _with_pieces(self, frame: DataFrame) -> DataFrame:
        with_salt_counts = frame.withColumn("_cell", self._cell).join(
            self._hot, "_cell", "left"
        )
        return with_salt_counts.drop("_cell").fillna({"_pieces": 1})
