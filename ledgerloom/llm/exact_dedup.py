"""Exact deduplication with an extendible hash index on shared storage, using only built-in SQL functions.

Based on Fagin, Nievergelt, Pippenger and Strong (TODS 1979). Each text is keyed by a 64-bit hash. A *directory* maps a
key's leading bits to a bucket. A bucket splits when it has too many keys, and the directory doubles if that bucket is
already at the global depth. Each *owner* task is assigned a range of buckets of roughly equal total size. It compares
texts with the same key byte for byte and writes one entry per distinct text, so hash collisions form a chain.

Splitting cannot separate duplicates of one text. A bucket skewed by duplicates is instead salted across several
owners. Each stores its distinct texts in the ``witness`` column, and only those are compared again across owners.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    from_json,
    get,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    translate,
    when,
    xxhash64,
)

from ledgerloom import filesystem
from ledgerloom.llm.documents import (
    filter_by_ids,
    select_id_and_text,
    identity,
    filter_kept_documents,
)
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import temporary_folder
from ledgerloom.session import get_shuffle_partitions

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKETS_PER_PARTITION = 4
# Maximum directory doublings beyond one slot per owner, so its size is bounded by the cluster rather than the data.
_EXTRA_DEPTH = 4
# Per-row shuffle overhead in bytes, excluding the text.
_ROW_BYTES = 64


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent to ``translate`` but much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )


@dataclass(frozen=True)
class KeyStrategy:
    """Defines how text is normalised for comparison and hashed to a key. A weak hash only lengthens the chains."""

    normalise: Callable[[Column], Column] = fold_ascii_case
    key_of: Callable[[Column], Column] = xxhash64

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the ``identity``, normalised ``bytes`` and hash ``key`` of every row."""
        normalised_bytes = self.normalise(col("text")).cast("binary").alias("bytes")
        normalised_df = select_id_and_text(docs).select(
            identity().alias("identity"), normalised_bytes
        )
        return normalised_df.withColumn("key", self.key_of(col("bytes")).cast("long"))


@dataclass(frozen=True)
class HashDirectory:
    """Maps each ``depth``-bit key prefix to its bucket's local depth and range of owners."""

    depth: int
    local_depths: list[int]
    first_owners: list[int]
    owner_counts: list[int]

    @classmethod
    def grow(
        cls, key_counts: list[int], weights: list[int], capacity: int, owners: int
    ) -> Self:
        """Build a directory by splitting buckets until each has at most ``capacity`` keys or is at the maximum depth.

        ``key_counts`` and ``weights`` give each slot's distinct key count and size in bytes at the maximum depth.
        """
        cumulative_keys = [0, *accumulate(key_counts)]
        cumulative_bytes = [0, *accumulate(weights)]
        depth, local_depths, slot = 1, [1, 1], 0

        def get_bucket_range(first_slot: int) -> tuple[int, int]:
            start = first_slot * len(key_counts) >> depth
            return start, start + (len(key_counts) >> local_depths[first_slot])

        while slot < len(local_depths):
            start, end = get_bucket_range(slot)
            width = 1 << depth - local_depths[slot]
            if (
                cumulative_keys[end] - cumulative_keys[start] <= capacity
                or end - start == 1
            ):
                slot += width
            elif width == 1:
                depth, slot = depth + 1, 2 * slot
                local_depths = [
                    local_depth for local_depth in local_depths for _ in range(2)
                ]
            else:
                local_depths[slot : slot + width] = [local_depths[slot] + 1] * width

        first_owners = []
        owner_counts = []
        total_bytes = cumulative_bytes[-1] + 1
        while (slot := len(first_owners)) < len(local_depths):
            start, end = get_bucket_range(slot)
            width = 1 << depth - local_depths[slot]
            first_owners += [cumulative_bytes[start] * owners // total_bytes] * width
            owner_counts += [
                max(
                    (cumulative_bytes[end] - cumulative_bytes[start])
                    * owners
                    // total_bytes,
                    1,
                )
            ] * width
        return cls(depth, local_depths, first_owners, owner_counts)

    def first_owner(self, key: Column) -> Column:
        """Return the first owner of the key's bucket."""
        return self._at(self.first_owners, key)

    def owner_count(self, key: Column) -> Column:
        """Return the number of owners that the key's bucket is distributed across."""
        return self._at(self.owner_counts, key)

    def _at(self, values: list[int], key: Column) -> Column:
        return get(
            from_json(lit(json.dumps(values)), "array<int>"),
            _directory_slot(key, self.depth),
        )


@dataclass(frozen=True)
class HashIndex:
    """A persisted index: its hash directory and one file of entries per owner, sorted by key and chain position."""

    directory: HashDirectory
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load a complete index written by ``build_index``."""
        directory = HashDirectory(
            **json.loads(filesystem.read_text(spark, f"{folder}/directory.json"))
        )
        return cls(directory, spark.read.parquet(f"{folder}/entries"))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity`` per indexed row.

        Each duplicate group keeps exactly one row, the one with the largest id. Null ids sort lowest. Identical rows
        all count towards the group size, but at most one of them is kept.
        """
        entry_key = ["owner", "key", "link"]
        canonical = col("members")[0]
        size = F.size("members").cast("long")
        text_window = Window.partitionBy("key", "witness")
        cross_owner_groups = self.entries.where(col("witness").isNotNull()).select(
            *entry_key,
            F.max(canonical).over(text_window).alias("best"),
            F.sum(size).over(text_window).alias("group_size"),
        )
        return (
            self.entries.join(cross_owner_groups, entry_key, "left")
            .withColumns(
                {
                    "best": coalesce("best", canonical),
                    "group_size": coalesce("group_size", size),
                }
            )
            .select(
                "best",
                "group_size",
                "text_sha256",
                posexplode("members").alias("place", "identity"),
            )
            .select(
                "identity.doc_id",
                col("best.doc_id").alias("keep_id"),
                "group_size",
                ((col("place") == 0) & (col("identity") == col("best"))).alias("kept"),
                "text_sha256",
                "identity",
            )
        )

    def probe(
        self, docs: DataFrame, indexed: DataFrame, strategy: KeyStrategy = KeyStrategy()
    ) -> DataFrame:
        """Look up each row of a new batch in the ``indexed`` documents, and return ``found`` and ``keep_id`` for it.

        Only the canonical texts of chains that match the batch's keys are shuffled for byte comparison.
        """
        batch = strategy.apply(docs)
        chains = self.entries.join(batch.select("key").distinct(), "key")
        candidates = strategy.apply(
            filter_by_ids(
                indexed, chains.select(col("members")[0]["doc_id"].alias("doc_id"))
            )
        )
        keep_ids = candidates.groupBy("key", "bytes").agg(
            F.max("identity.doc_id").alias("keep_id")
        )
        results = lookup(
            batch, keep_ids.withColumn("found", lit(True)), ["key", "bytes"]
        ).fillna({"found": False})
        return results.select("identity.doc_id", "found", "keep_id")


def build_index(
    docs: DataFrame, folder: str | None = None, strategy: KeyStrategy = KeyStrategy()
) -> HashIndex:
    """Build an index of all rows in a new ``folder`` (temporary by default). Texts are scanned twice and shuffled once.

    Null text is treated as empty, long texts are compared in full, other columns are ignored, and empty input produces
    an empty index.
    """
    spark = docs.sparkSession
    keyed_df = strategy.apply(docs)
    key = col("key")
    folder = folder or temporary_folder(spark).path
    owners = get_shuffle_partitions(spark)
    directory = _plan_directory(keyed_df, owners)
    owner = directory.first_owner(key) + pmod(
        F.hash("identity"), directory.owner_count(key)
    )
    chain_window = Window.partitionBy("owner", "key").orderBy("text_sha256")
    entries = (
        keyed_df.withColumn("owner", owner)
        .repartitionById(owners, "owner")
        .groupBy("owner", "key", "bytes")
        .agg(sort_array(collect_list("identity"), asc=False).alias("members"))
        .withColumn("text_sha256", sha2("bytes", 256))
        .withColumn("witness", when(directory.owner_count(key) > 1, col("bytes")))
        .drop("bytes")
        .withColumn("link", row_number().over(chain_window) - 1)
    )
    entries.write.parquet(f"{folder}/entries")
    filesystem.write_text(
        spark, f"{folder}/directory.json", json.dumps(asdict(directory))
    )
    return HashIndex.open(spark, folder)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case. Keeps the row with the largest id, with all its columns."""
    return filter_kept_documents(docs, build_index(docs).groups())


def _plan_directory(keyed_df: DataFrame, owners: int) -> HashDirectory:
    max_depth = owners.bit_length() + _EXTRA_DEPTH
    key_counts = [0] * (1 << max_depth)
    weights = [0] * (1 << max_depth)
    slot_stats = keyed_df.groupBy(_directory_slot(col("key"), max_depth)).agg(
        count_distinct("key"), F.sum(octet_length("bytes") + _ROW_BYTES)
    )
    for slot, distinct_keys, weight in slot_stats.collect():
        key_counts[slot], weights[slot] = distinct_keys, weight
    return HashDirectory.grow(
        key_counts,
        weights,
        sum(key_counts) // (owners * _BUCKETS_PER_PARTITION) + 1,
        owners,
    )


def _directory_slot(key: Column, depth: int) -> Column:
    return shiftrightunsigned(key, 64 - depth).cast("int")
