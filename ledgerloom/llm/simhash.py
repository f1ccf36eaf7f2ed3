"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Based on Charikar (STOC 2002) and Manku, Jain and Das Sarma (WWW 2007). When split into ``b`` blocks, two fingerprints
within Hamming distance ``k`` match on at least ``b - k`` blocks. Using every combination of that many blocks as a join
key therefore finds all such pairs. Fingerprints are deduplicated before the join, however many documents share them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, struct, xxhash64

from ledgerloom.llm import buckets
from ledgerloom.llm.documents import (
    select_id_and_text,
    identity,
    filter_kept_documents,
    map_texts,
    slice_batch,
)
from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import RaggedArray, Words, enumerate_runs, lengths_to_offsets
from ledgerloom.plans.components import merge_roots
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import materialize, stage
from ledgerloom.plans.workers import map_batches

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
# Extra key bits beyond those needed to index all fingerprints, to keep chance collisions rare.
_SPARE_KEY_BITS = 2
_MAX_MATCHING_BLOCKS = 6
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``identity`` and 64-bit SimHash ``fingerprint`` of each row.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; every occurrence counts.
    A shorter text forms a single shingle. A bit is set if it is set in the XXH64 hash of more than half the shingles,
    so ties resolve to 0 and text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        WordCache.release()
        hashes = _shingle_hashes(Words.of(pc.ascii_lower(batch["text"])), shingle_words)
        return pa.record_batch(
            {"identity": batch["identity"], "fingerprint": _majority_vote(hashes)}
        )

    schema = "identity struct<doc_id: bigint, version: bigint>, fingerprint bigint"
    return map_texts(
        select_id_and_text(docs, identity().alias("identity")),
        fingerprint_batch,
        schema,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``identity``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``, including rows with no words.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. The
    document with that id is kept, including any duplicate rows; if different texts share the id, the one with the
    lowest hash is kept. Null text is treated as empty, long texts are not truncated, other columns are ignored, and
    empty input yields empty output.
    """
    staged = stage(
        compute_fingerprints(docs, shingle_words).withColumnRenamed(
            "fingerprint", "node"
        )
    )
    masks = lit(
        np.array(block_masks(staged.rows, max_distance), dtype=np.uint64).view(np.int64)
    )
    exploded = (
        staged.frame.select("node")
        .distinct()
        .select("node", explode(masks).alias("mask"))
    )
    members = exploded.select(
        xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket"), "node"
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return map_batches(
            tiles, partial(_find_hamming_edges, max_distance), "a bigint, b bigint"
        )

    components = buckets.cluster(
        buckets.drop_singleton_buckets(members), find_edges, tile_size
    )
    labelled = materialize(buckets.with_component(staged.frame, components))
    nulls_last = struct(isnull("identity.doc_id"), "identity")
    groups = labelled.groupBy("component").agg(
        F.min(nulls_last)["identity"].alias("first"), F.count("*").alias("size")
    )
    canonical = coalesce("first", "identity")
    return lookup(
        labelled, groups.where(col("size") > 1).drop("size"), ["component"]
    ).select(
        "identity.doc_id",
        "identity",
        col("node").alias("fingerprint"),
        canonical["doc_id"].alias("component_id"),
        (canonical == col("identity")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def block_masks(num_docs: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    Larger corpora get more and longer keys. This affects performance but not which pairs are found.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    for num_matching in count(1):
        num_blocks = max_distance + num_matching
        if (
            _BITS * num_matching // num_blocks
            >= num_docs.bit_length() + _SPARE_KEY_BITS
            or num_matching == _MAX_MATCHING_BLOCKS
        ):
            masks = [
                sum(1 << bit for bit in range(first_bit, _BITS, num_blocks))
                for first_bit in range(num_blocks)
            ]
            return [sum(subset) for subset in combinations(masks, num_matching)]


def _shingle_hashes(words: Words, shingle_words: int) -> RaggedArray:
    word_bytes, offsets = RaggedArray.of_bytes(words.values)
    joined_bytes = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_idx, shingle_idx = enumerate_runs(shingle_counts)
    first_word = words.offsets[row_idx] + shingle_idx
    starts = offsets[first_word]
    ends = (
        offsets[np.minimum(first_word + shingle_words, words.offsets[row_idx + 1])] - 1
    )
    shingles = map(
        joined_bytes.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word)
    )
    return RaggedArray(hashes, lengths_to_offsets(shingle_counts))


def _majority_vote(hashes: RaggedArray) -> np.ndarray:
    """Compute the bitwise majority of each row's hashes. Counting byte values first takes 8 passes instead of 64."""
    hash_counts = np.diff(hashes.offsets)
    bin_offsets = np.repeat(np.arange(len(hash_counts)) * 256, hash_counts)
    bit_counts = [
        np.bincount(
            bin_offsets + byte_values, minlength=len(hash_counts) * 256
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > hash_counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _find_hamming_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check pairwise Hamming distances within each tile and emit at most one edge per fingerprint."""
    for batch in batches:
        for chunk in slice_batch(batch, 8 * batch["nodes"].value_lengths().to_numpy()):
            nodes, offsets = RaggedArray.of_lists(chunk["nodes"])
            fingerprints = nodes.view(np.uint64)
            tile_end = np.repeat(offsets[1:], np.diff(offsets))
            roots = np.arange(len(nodes))
            left = np.arange(len(nodes))
            for shift in range(1, np.diff(offsets).max()):
                left = left[left + shift < tile_end[left]]
                matches = left[
                    np.bitwise_count(fingerprints[left] ^ fingerprints[left + shift])
                    <= max_distance
                ]
                roots = merge_roots(roots, matches, matches + shift)
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
            )
