"""Vectorized word tokenization of text batches into flat arrays. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, regexp_extract_all

from ledgerloom.llm.documents import map_texts

# The standard odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Return a zero-copy byte view of a string or binary array. Nulls become empty rows."""
        if texts.null_count or texts.type != pa.large_binary():
            texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Convert from a numeric Arrow list array. Nulls become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given consecutive run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Text ``i`` has words ``values[offsets[i]:offsets[i + 1]]``; ``starts`` and ``ends`` are byte offsets into it."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words. A null text has no words."""
        data, text_offsets = RaggedArray.of_bytes(texts)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            strings_from_offsets(data[in_word], lengths_to_offsets(ends - starts)),
            offsets,
            starts - text_starts,
            ends - text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words per text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class Shingles:
    """64-bit rolling hashes of word shingles of any length, from a single prefix-sum table. Ignores ASCII case."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(pc.ascii_lower(texts))
        encoded = self.words.values.view(pa.large_binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(False)
        indices = encoded.indices.to_numpy()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        self.word_hashes = hashes[indices]
        self._powers = np.cumprod(np.full(len(indices), GOLDEN_RATIO, dtype=np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(indices), pow(GOLDEN_RATIO, -1, 1 << 64), dtype=np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.word_hashes * inverse_powers)]
        )
        self._words_left = np.repeat(
            self.words.offsets[1:], self.words.counts
        ) - np.arange(len(indices))

    def fit(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a shingle of ``length`` words fits within its text."""
        return self._words_left >= length

    def hashes(self, length: int) -> np.ndarray:
        """Hash the shingle of ``length`` words starting at each word. Results are only valid where ``fit`` is true."""
        hashes = np.zeros(len(self._powers), dtype=np.uint64)
        num_shingles = max(len(hashes) - length + 1, 0)
        hashes[:num_shingles] = (
            self._sums[length:] - self._sums[:num_shingles]
        ) * self._powers[:num_shingles]
        return hashes

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the word spans from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return (self._sums[ends] - self._sums[starts]) * self._powers[starts]


def count_words(docs: DataFrame, *keys: str, pattern: str | None = None) -> DataFrame:
    """Return the ``count`` of each lowercased ``word``, grouped by ``keys`` and pre-aggregated before the shuffle.

    If a regex ``pattern`` is given, count its matches within each word instead of the word itself.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(pc.utf8_lower(batch["text"]))
        occurrences = pa.table(
            {key: batch[key].take(words.rows) for key in keys}
            | {"word": words.values.cast(pa.string())}
        )
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        columns = [
            counts[name].combine_chunks() for name in (*keys, "word", "count_all")
        ]
        return pa.record_batch(columns, [*keys, "word", "count"])

    fields = [f"{key} {docs.schema[key].dataType.simpleString()}" for key in keys]
    partial_counts = map_texts(
        docs.select(*keys, "text"),
        count_batch,
        ", ".join([*fields, "word string", "count bigint"]),
    )
    if pattern is not None:
        partial_counts = partial_counts.withColumn(
            "word", explode(regexp_extract_all("word", lit(pattern), 0))
        )
    return partial_counts.groupBy(*keys, "word").agg(F.sum("count").alias("count"))
