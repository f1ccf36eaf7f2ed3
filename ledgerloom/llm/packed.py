"""Integer columns packed into compressed blocks, to avoid shuffling one Spark row per word."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerloom.llm.words import GOLDEN_RATIO
from ledgerloom.plans.workers import map_batches

BLOCK_SCHEMA = "shard bigint, kind int, columns array<binary>"
FAN_OUT = 256

_ARROW_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.int32(), "columns": pa.list_(pa.binary())}
)
_ROWS_PER_BATCH = 1 << 18


class ShardBlock(NamedTuple):
    """An unpacked block of rows of one ``kind`` for one ``shard``."""

    shard: int
    kind: int
    columns: list[np.ndarray]


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to any number of ``shards``, splitting each batch into at most ``fan_out`` blocks.

    Blocks would shrink to single rows if a task wrote to a million shards at once. With more shards than the fan-out,
    rows therefore go through a multi-stage butterfly shuffle, where each stage narrows the range of shards.
    """

    shards: int
    fan_out: int = FAN_OUT

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Map 64-bit keys to shards using Fibonacci hashing."""
        return (keys.view(np.uint64) * np.uint64(GOLDEN_RATIO) >> np.uint64(32)).view(
            np.int64
        ) * self.shards >> 32

    def address(
        self, shards: np.ndarray, columns: Sequence[np.ndarray], kind: int = 0
    ) -> pa.RecordBatch:
        """Pack rows into blocks for the first shuffle stage. Rows with a negative shard id are dropped."""
        return _pack_blocks(
            shards,
            columns,
            kind,
            self._run_lengths()[0],
            TaskContext.get().partitionId(),
        )

    def relay(self, blocks: DataFrame) -> DataFrame:
        """Route blocks through all shuffle stages but the last, leaving each keyed by its final shard."""
        for reached, run_length in pairwise(self._run_lengths()):
            blocks = map_batches(
                shuffle_by_shard(blocks),
                partial(_forward, reached, run_length),
                BLOCK_SCHEMA,
            )
        return blocks

    def _run_lengths(self) -> list[int]:
        lengths = [1]
        while lengths[0] * self.fan_out < self.shards:
            lengths.insert(0, lengths[0] * self.fan_out)
        return lengths


def shuffle_by_shard(blocks: DataFrame) -> DataFrame:
    """Repartition blocks by ``shard`` and sort each shard's blocks by ``kind``."""
    return blocks.repartition("shard").sortWithinPartitions("shard", "kind")


def received(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[ShardBlock]]:
    """Group shuffled blocks by shard, lazily unpacking and coalescing them into blocks of bounded size."""
    return map(itemgetter(1), groupby(_unpack_blocks(batches), attrgetter("shard")))


def sum_by_key(
    parts: Iterable[Sequence[np.ndarray]], labels: int = 0
) -> list[np.ndarray]:
    """Sum one or more parts by key, each a key column followed by value columns. The output is sorted by key.

    The first ``labels`` value columns must be constant per key, and are passed through instead of summed.
    """

    def merge_buffer() -> list[np.ndarray]:
        keys, *values = concat_parts(buffer)
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        group_columns = [
            column[order[group_starts]] for column in (keys, *values[:labels])
        ]
        return [
            *group_columns,
            *(
                np.add.reduceat(column[order], group_starts)
                for column in values[labels:]
            ),
        ]

    buffer: list[Sequence[np.ndarray]] = []
    unmerged_rows = 0
    for part in parts:
        buffer.append(part)
        unmerged_rows += len(part[0])
        if unmerged_rows > _ROWS_PER_BATCH + len(buffer[0][0]):
            buffer, unmerged_rows = [merge_buffer()], 0
    return merge_buffer()


def concat_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate parts that have the same columns."""
    return list(map(np.concatenate, zip(*parts)))


def pack(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, delta-encoding them if sorted. All-zero high-order planes are omitted."""
    values = np.ascontiguousarray(values, dtype="<i8")
    if is_sorted := bool((values[:-1] <= values[1:]).all()):
        values = np.concatenate([values[:1], values[1:] - values[:-1]])
    width = max((int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8, 1)
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=width * len(values))
    # Flush a zstd block after each plane, so that each gets its own entropy coding table.
    planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    chunks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width, is_sorted]), *chunks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress an integer column written by ``pack``."""
    width, is_sorted = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        width, -1
    )
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    values = values.view("<i8").ravel()
    return values.cumsum() if is_sorted else values


def _pack_blocks(
    shards: np.ndarray,
    columns: Sequence[np.ndarray],
    kind: int,
    run_length: int,
    lane: int,
) -> pa.RecordBatch:
    """Pack one block per range of ``run_length`` shards. ``lane`` picks the target in each range to balance load."""
    order = np.flatnonzero(shards >= 0)
    range_ids = shards[order] // run_length
    range_order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    order, range_ids = order[range_order], range_ids[range_order]
    columns = [column[order] for column in columns] + (
        [shards[order] % run_length] if run_length > 1 else []
    )
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    payloads = [
        [pack(column[start:end]) for column in columns]
        for start, end in pairwise([*starts, len(range_ids)])
    ]
    target_shards = range_ids[starts] * run_length + lane % run_length
    return pa.record_batch(
        [target_shards, [kind] * len(starts), payloads], _ARROW_BLOCK_SCHEMA
    )


def _forward(
    reached: int, run_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, kind, (*columns, shard_offsets) in _unpack_blocks(batches):
        yield _pack_blocks(
            shard - shard % reached + shard_offsets,
            columns,
            kind,
            run_length,
            lane=shard,
        )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ShardBlock]:
    for key, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("shard", "kind"),
    ):
        buffer, buffered_rows = [], 0
        for row in rows:
            if buffered_rows >= _ROWS_PER_BATCH:
                yield ShardBlock(*key, concat_parts(buffer))
                buffer, buffered_rows = [], 0
            buffer.append(list(map(unpack, row["columns"])))
            buffered_rows += len(buffer[-1][0])
        yield ShardBlock(*key, concat_parts(buffer))
