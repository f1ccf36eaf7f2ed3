"""Word lookup structures that are built once and reused across batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import bit_or

from ledgerloom.llm.words import GOLDEN_RATIO, RaggedArray
from ledgerloom.plans.scratch import StagedFrame
from ledgerloom.plans.workers import map_batches

_SLOTS_PER_WORD = 8
# This many words per 64-bit cell keeps the Bloom filter's false positive rate below 1%.
_WORDS_PER_CELL = 4
_MAX_CELLS = 1 << 21
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class WordIndex:
    """A reusable hash index over distinct ``words``. Arrow's ``index_in`` would rehash them all for every batch."""

    words: pa.Array

    def find(self, queries: pa.Array) -> np.ndarray:
        """Return the index of each query word, or -1 if absent. Matches are verified by full string comparison."""
        hash_table, overflow = self._slots
        indices = hash_table[_cell_indices(_hash_words(queries), len(hash_table))]
        is_mismatch = pc.not_equal(
            self.words.take(pa.array(indices, mask=indices < 0)), queries
        )
        collisions = np.flatnonzero(is_mismatch.fill_null(False).to_numpy(False))
        overflow_matches = (
            pc.index_in(queries.take(collisions), self.words.take(overflow))
            .fill_null(-1)
            .to_numpy()
        )
        indices[collisions] = np.append(overflow, -1)[overflow_matches]
        return indices

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of the first word in each slot, and the indices of words that overflowed due to collisions."""
        hash_table = np.full(len(self.words) * _SLOTS_PER_WORD + 1, -1, dtype=np.int32)
        slots = _cell_indices(_hash_words(self.words), len(hash_table))
        occupied_slots, first_indices = np.unique(slots, return_index=True)
        hash_table[occupied_slots] = first_indices
        return hash_table, np.flatnonzero(hash_table[slots] != np.arange(len(slots)))


@dataclass(frozen=True)
class WordBloomFilter:
    """A size-capped Bloom filter with no false negatives, and few false positives unless the word table is huge."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: StagedFrame) -> Self:
        """Build a filter from the table's ``word`` column."""
        num_cells = min(table.rows // _WORDS_PER_CELL + 1, _MAX_CELLS)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(
                    _bloom_cells_and_masks(batch["word"], num_cells), ["cell", "bits"]
                )
                for batch in batches
            )

        masks = map_batches(
            table.frame.select("word"), compute_masks, "cell bigint, bits bigint"
        )
        merged_masks = masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        cells = np.zeros(num_cells, dtype=np.int64)
        cells[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(cells)

    def passes(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that may be in the table."""
        cell_indices, masks = _bloom_cells_and_masks(words, len(self.cells))
        return self.cells[cell_indices] & masks == masks


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a fast hash of each word from its length and its first and last eight bytes."""
    data, offsets = RaggedArray.of_bytes(words)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = lengths.view(np.uint64)
    byte_masks = _LOW_BYTE_MASKS.take(lengths, mode="clip")
    for window_starts in (starts, np.maximum(starts, offsets[1:] - 8)):
        hashes = (hashes + (windows[window_starts] & byte_masks)) * np.uint64(
            GOLDEN_RATIO
        )
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _cell_indices(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) * num_cells >> 32


def _bloom_cells_and_masks(words: pa.Array, num_cells: int) -> list[np.ndarray]:
    """Return each word's Bloom filter cell index and the mask of its three bits in that cell."""
    hashes = _hash_words(words)
    first_bit, second_bit, third_bit = (
        1 << (hashes.view(np.int64) >> shift & 63) for shift in (0, 6, 12)
    )
    return [_cell_indices(hashes, num_cells), first_bit | second_bit | third_bit]
