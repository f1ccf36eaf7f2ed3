"""MinHash sketches of paragraphs and passages, and exact verification of candidate matches.

Positions are UTF-8 byte offsets into the text. Word comparison ignores ASCII case and whitespace, and word n-grams are
compared by their 64-bit hashes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.words import (
    RaggedArray,
    Shingles,
    enumerate_runs,
    lengths_to_offsets,
)

_SHINGLES_PER_BLOCK = 4096


@dataclass(frozen=True)
class PassageDedupConfig:
    """Match thresholds and target recall for passage deduplication.

    Paragraphs of at least ``min_words`` words are duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``similarity``. Using at most ``max_hashes`` hash functions, a pair exactly at the
    threshold collides with probability at least ``recall``; more similar pairs are more likely to collide.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")

    def banding(self) -> tuple[int, int]:
        """Return LSH (bands, rows per band), using the longest bands that meet recall to minimize false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.similarity**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def sketch_paragraphs(
    texts: pa.Array, shingles: Shingles, config: PassageDedupConfig
) -> pa.ListArray:
    """Return each text's paragraph sketches: ``start``, ``end``, a 128-bit ``digest``, ``bands`` and ``is_line``.

    A paragraph is a line of at least ``min_words`` words, or adjacent shorter lines that together reach that length.
    """
    words, (data, text_offsets) = shingles.words, RaggedArray.of_bytes(texts)
    after_newlines = np.searchsorted(
        words.starts + text_offsets[words.rows], np.flatnonzero(data == ord("\n"))
    )
    line_offsets = np.union1d(words.offsets, after_newlines)
    is_long = np.diff(line_offsets) >= config.min_words
    long_lines = np.column_stack(
        [line_offsets[:-1][is_long], line_offsets[1:][is_long]]
    )
    spans = np.concatenate(
        [
            long_lines,
            _group_lines(
                line_offsets, np.union1d(words.offsets, long_lines), config.min_words
            ),
        ]
    )
    # _group_lines also returns each long line as a whole segment. Deduplicate so that it counts only as a line.
    spans, source_idx = np.unique(spans, axis=0, return_index=True)
    (start, end), is_line = spans.T, source_idx < len(long_lines)

    seeded_spans = zip(spans.tolist(), is_line.tolist())
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(shingles.word_hashes[a:b], seed)
            for (a, b), seed in seeded_spans
        ],
        pa.binary(),
    )
    bands = _band_keys(
        shingles.hashes(config.shingle_words),
        spans - [0, config.shingle_words - 1],
        config,
    )
    columns = [words.starts[start], words.ends[end - 1], digests, bands, is_line]
    entries = pa.StructArray.from_arrays(
        columns, ["start", "end", "digest", "bands", "is_line"]
    )
    return _group_by_text(entries, start, shingles)


def sketch_passages(shingles: Shingles, config: PassageDedupConfig) -> pa.ListArray:
    """Compute the MinHash ``key`` of every ``min_words``-word window in each text, ignoring line breaks.

    Uses winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), so identical windows are guaranteed to share a key.
    Consecutive windows with the same key merge into one passage with ``start``, ``end`` and a content hash ``wording``.
    """
    words = shingles.words
    lookahead = (config.min_words - 1) // 2
    hashes = shingles.hashes(config.min_words - lookahead) | np.uint64(1)
    keys = _sliding_minimum(hashes, lookahead + 1) * shingles.fit(config.min_words)
    boundaries = np.union1d(np.flatnonzero(keys[1:] != keys[:-1]) + 1, words.offsets)
    is_valid = keys[boundaries[:-1]] != 0
    start = boundaries[:-1][is_valid]
    end = boundaries[1:][is_valid] + config.min_words - 1
    content_hashes = shingles.between(start, end)
    columns = [
        keys[start].view(np.int64),
        content_hashes.view(np.int64),
        words.starts[start],
        words.ends[end - 1],
    ]
    return _group_by_text(
        pa.StructArray.from_arrays(columns, ["key", "wording", "start", "end"]),
        start,
        shingles,
    )


def extract_ngrams_in_spans(
    texts: pa.Array, text_spans: pa.ListArray, ngram_size: int
) -> pa.ListArray:
    """Return the hash (``wording``), ``start`` and ``end`` of every word n-gram within each text's spans."""
    shingles = Shingles(texts)
    text_offsets = RaggedArray.of_bytes(texts).offsets
    words = shingles.words
    spans = text_spans.flatten()
    word_starts = words.starts + text_offsets[words.rows]
    base_offsets = np.repeat(text_offsets[:-1], text_spans.value_lengths().to_numpy())
    span_starts, span_ends = (
        np.searchsorted(word_starts, base_offsets + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    span_idx, ngram_idx = enumerate_runs(span_ends - span_starts - ngram_size + 1)
    start = span_starts[span_idx] + ngram_idx
    end = start + ngram_size
    columns = [
        shingles.between(start, end).view(np.int64),
        words.starts[start],
        words.ends[end - 1],
    ]
    return _group_by_text(
        pa.StructArray.from_arrays(columns, ["wording", "start", "end"]),
        start,
        shingles,
    )


def find_similar_pairs(
    shingle_sets: RaggedArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with exact Jaccard similarity of at least ``threshold``, for a small number of sets."""
    sizes = np.diff(shingle_sets.offsets)
    order = np.argsort(shingle_sets.values)
    sorted_hashes = shingle_sets.values[order]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.concatenate(
        [[False], sorted_hashes[1:] == sorted_hashes[:-1], [False]]
    )
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_idx = set_idx[is_shared]
    shingle_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    block_starts = np.flatnonzero(
        np.diff(shingle_idx // _SHINGLES_PER_BLOCK, prepend=-1)
    )
    for start, end in pairwise([*block_starts, len(shingle_idx)]):
        membership = np.zeros(
            (len(sizes), shingle_idx[end - 1] - shingle_idx[start] + 1),
            dtype=np.float32,
        )
        membership[set_idx[start:end], shingle_idx[start:end] - shingle_idx[start]] = 1
        intersections += membership @ membership.T
    left, right = np.nonzero(
        intersections / (sizes[:, None] + sizes - intersections) >= threshold
    )
    return left[left < right], right[left < right]


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text."""
    shingles = Shingles(texts)
    is_valid = shingles.fit(shingle_words)
    row_hashes = pa.table(
        {
            "row": shingles.words.rows[is_valid],
            "hash": shingles.hashes(shingle_words)[is_valid],
        }
    )
    distinct = (
        row_hashes.group_by(["row", "hash"], use_threads=False)
        .aggregate([])
        .sort_by("row")
    )
    return RaggedArray(
        distinct["hash"].to_numpy(),
        np.searchsorted(distinct["row"].to_numpy(), np.arange(len(texts) + 1)),
    )


def _group_lines(
    lines: np.ndarray, boundaries: np.ndarray, min_words: int
) -> np.ndarray:
    """Return (start, end) word offsets of line groups that have at least ``min_words`` words and cross no boundary.

    Includes each whole segment between two boundaries, plus the shortest group that starts or ends with each line.
    """
    starts = lines[:-1][
        boundaries[np.searchsorted(boundaries, lines[:-1], "right")] - lines[:-1]
        >= min_words
    ]
    ends = lines[1:][
        lines[1:] - boundaries[np.searchsorted(boundaries, lines[1:]) - 1] >= min_words
    ]
    forward = np.column_stack(
        [starts, lines[np.searchsorted(lines, starts + min_words)]]
    )
    backward = np.column_stack(
        [lines[np.searchsorted(lines, ends - min_words, "right") - 1], ends]
    )
    segments = np.column_stack([boundaries[:-1], boundaries[1:]])[
        np.diff(boundaries) >= min_words
    ]
    return np.concatenate([forward, backward, segments])


def _band_keys(
    hashes: np.ndarray, spans: np.ndarray, config: PassageDedupConfig
) -> pa.ListArray:
    """Compute the MinHash LSH band keys for each span.

    Multiplying by an odd number permutes 32-bit values, which is sufficient because the inputs are already hashes.
    """
    num_bands, rows_per_band = config.banding()
    values = np.append((hashes >> np.uint64(32)).astype(np.uint32), np.uint32(0))
    keys = np.zeros((len(spans), num_bands), dtype=np.uint64)
    for hash_idx in range(num_bands * rows_per_band):
        multiplier = xxhash.xxh3_64_intdigest(str(hash_idx)) | 1
        min_hashes = np.minimum.reduceat(
            values * np.uint32(multiplier & 0xFFFFFFFF), spans.ravel()
        )[::2]
        keys[:, hash_idx // rows_per_band] += min_hashes.astype(np.uint64) * np.uint64(
            multiplier
        )
    return RaggedArray(
        keys.view(np.int64).ravel(), np.arange(len(keys) + 1) * num_bands
    ).to_lists()


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each value and the next ``window_size - 1`` values by repeatedly doubling the window."""
    result = values.copy()
    for power in range(math.ceil(math.log2(window_size))):
        shift = min(1 << power, window_size - (1 << power))
        result[:-shift] = np.minimum(result[:-shift], result[shift:])
    return result


def _group_by_text(
    entries: pa.Array, first_word_idx: np.ndarray, shingles: Shingles
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(first_word_idx, shingles.words.offsets).astype(np.int32),
        entries,
    )
