"""Byte-level BPE encoding and decoding of documents. Token ids match tiktoken's for the same ranks file.

Special tokens are not supported and are encoded as ordinary text. No operation requires a shuffle.
"""

import base64
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from ledgerloom.llm.bpe_transducer import BpeTransducer
from ledgerloom.llm.documents import select_id_and_text, map_texts, slice_batch
from ledgerloom.llm.utf8_stream import Utf8Stream
from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import RaggedArray, is_space, strings_from_offsets
from ledgerloom.plans.workers import map_batches

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_MAX_WHITESPACE_CODE_POINT = 0x3000
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in regex.findall(
        r"\s", "".join(map(chr, range(0x80, _MAX_WHITESPACE_CODE_POINT + 1)))
    )
]
_IDS_PER_FEED = 4096
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Codec:
    """BPE encoder and decoder for one vocabulary. Use ``load_codec`` so that workers reuse its caches across tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = BpeTransducer(ranks)
        self._segments = WordCache(lambda segments: map(self._encode_segment, segments))
        by_id = dict(zip(ranks.values(), ranks))
        # Reserve one extra slot at the end for unknown ids.
        self._tokens = pa.array(
            [by_id.get(rank, _REPLACEMENT_BYTES) for rank in range(max(by_id) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        segments, first_segment = split_segments(texts)
        ids, offsets = self.encode_segments(segments)
        return RaggedArray(ids, offsets[first_segment])

    def encode_segments(self, segments: pa.Array) -> RaggedArray:
        """Return the token ids of each segment produced by ``split_segments``."""
        return self._segments.expand(segments)

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token ids into text. Unknown ids and invalid UTF-8 become U+FFFD."""
        stream = Utf8Stream()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            ids = np.asarray(chunk, dtype=np.int64)
            tokens = self._tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            yield stream.feed(RaggedArray.of_bytes(tokens).values.tobytes())
        yield stream.finish()

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids into text."""
        rows = map(ids.row, range(len(ids.offsets) - 1))
        chunked = (
            (
                row[start : start + _IDS_PER_FEED]
                for start in range(0, len(row), _IDS_PER_FEED)
            )
            for row in rows
        )
        return pa.array(
            ["".join(self.decode_stream(row)) for row in chunked], pa.string()
        )

    def _encode_segment(self, segment: str) -> bytes:
        ids = array("i")
        for pre_token in _PRE_TOKEN.findall(segment):
            ids.fromlist(self._transducer.encode(pre_token.encode()))
        return ids.tobytes()


@lru_cache(maxsize=1)
def load_codec(ranks_file: str) -> Codec:
    """Load and cache a codec from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines()))
    return Codec({base64.b64decode(token): int(rank) for token, rank in lines})


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable segments, and return them with the index of each text's first segment.

    Splits occur where ASCII whitespace follows non-whitespace, or an ASCII non-letter follows an ASCII letter. Such a
    pair is a pre-token boundary regardless of context. Most segments are a space plus a word, and repeat often.
    """
    data, text_offsets = RaggedArray.of_bytes(texts)
    space_mask = is_space(data)
    letter_mask = (data | 0x20) - ord("a") < 26
    space_starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    preceding_bytes = (
        data[np.maximum(space_starts - 2, 0)].astype(np.int32) << 8
        | data[space_starts - 1]
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 0x80)
    is_boundary[
        space_starts[~np.isin(preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES, kind="table")]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_offsets(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenise each row and return its ``doc_id`` and token ``ids``. Null or empty text produces an empty array.

    Long texts are not truncated, rows with null or duplicate ids are processed normally, other columns are ignored,
    and empty input produces empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["doc_id"]).append_column(
            "ids", load_codec(ranks_file).encode(batch["text"]).to_lists()
        )

    return map_texts(
        select_id_and_text(docs), encode_batch, "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null ``ids`` count as empty, and null elements as unknown."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(
                batch, 4 * batch["ids"].value_lengths().fill_null(0).to_numpy()
            ):
                texts = load_codec(ranks_file).decode(
                    RaggedArray.of_lists(batch_slice["ids"])
                )
                yield batch_slice.select(["doc_id"]).append_column("text", texts)

    ids = transform("ids", lambda token_id: coalesce(token_id, lit(-1))).alias("ids")
    return map_batches(
        encoded.select(col("doc_id").cast("long"), ids),
        decode_batches,
        "doc_id bigint, text string",
    )


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return the output of ``encode`` plus the ``decoded`` text in one pass, to verify that encoding is lossless."""

    def round_trip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = load_codec(ranks_file)
        ids = codec.encode(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids.to_lists(),
                "decoded": codec.decode(ids),
            }
        )

    return map_texts(
        select_id_and_text(docs),
        round_trip_batch,
        "doc_id bigint, ids array<int>, decoded string",
    )
