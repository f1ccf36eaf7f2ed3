"""Fixed-memory caching of expensive per-word computations."""

from collections.abc import Callable, Iterable
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import RaggedArray, strings_from_offsets

_BYTES_PER_SLOT = 16


class WordCache:
    """A direct-mapped cache from words to bytes that is cleared when its buffer of size ``megabytes`` fills up.

    Words and results share one flat buffer, which fits several times more entries than Python objects would. The index
    tables use the same amount of memory again. ``compute`` is called with the deduplicated cache misses.
    Workers are reused across operators, so only the most recently used cache stays allocated.
    """

    _last_used: ClassVar[Self | None] = None

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], megabytes: float = 56
    ):
        self._compute = compute
        self._size = int(megabytes * 2**20)

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct words, and each input word's index into those results."""
        if WordCache._last_used is not self:
            WordCache.release()
            self._allocate(self._size)
            WordCache._last_used = self
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary())
        keys = encoded.dictionary.to_numpy(False)
        slots = np.fromiter(map(hash, keys), np.int64, len(keys)) % len(self._slots)
        cached = strings_from_offsets(
            self._content, self._offsets[: self._entries + 1]
        ).view(pa.large_binary())
        word_entries, result_entries = self._slots[slots].T
        is_miss = (word_entries == 0) | pc.not_equal(
            cached.take(word_entries), distinct_words
        ).to_numpy(False)
        results = cached.take(result_entries)
        if is_miss.any():
            computed = pa.array(
                self._compute(keys[is_miss].tolist()), pa.large_binary()
            )
            results = pc.replace_with_mask(results, pa.array(is_miss), computed)
            self._remember(slots[is_miss], distinct_words.filter(is_miss), computed)
        return results, encoded.indices.to_numpy()

    def expand(self, words: pa.Array) -> RaggedArray:
        """Return the results viewed as 32-bit integers, with one row per input word."""
        results, indices = self.lookup(words)
        data, offsets = RaggedArray.of_bytes(results.take(indices))
        return RaggedArray(data.view(np.int32), offsets // 4)

    @staticmethod
    def release() -> None:
        """Free this process's most recently used cache to make room for work that needs no cache."""
        if WordCache._last_used:
            WordCache._last_used._allocate(0)
        WordCache._last_used = None

    def _allocate(self, size: int) -> None:
        self._content = np.empty(size, dtype=np.uint8)
        # Each slot stores the entry indices of its word and its result. Entry 0 is empty and marks a free slot.
        self._slots = np.zeros((size // _BYTES_PER_SLOT, 2), dtype=np.int32)
        self._offsets = np.zeros(len(self._slots), dtype=np.int64)
        self._entries = 1

    def _remember(self, slots: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        data, offsets = RaggedArray.of_bytes(pa.concat_arrays([words, results]))

        def fits_after(num_entries: int) -> bool:
            used_bytes = self._offsets[num_entries]
            return used_bytes + len(data) <= len(self._content) and num_entries + len(
                offsets
            ) <= len(self._offsets)

        if not fits_after(1):
            return
        if not fits_after(self._entries):
            self._slots[:], self._entries = 0, 1
        first_entry = self._entries
        start = self._offsets[self._entries]
        self._content[start : start + len(data)] = data
        self._offsets[first_entry : first_entry + len(offsets)] = start + offsets
        self._slots[slots] = first_entry + np.arange(2 * len(words)).reshape(2, -1).T
        self._entries += 2 * len(words)
