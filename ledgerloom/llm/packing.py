"""Pack tokenized documents into training sequences with low padding and no unnecessary splits.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve language modeling",
2024). Pieces are hash-partitioned into shards of bounded size. Each shard follows the corpus's length distribution and
is packed independently, costing about one partly filled sequence per shard. Only lengths are shuffled, not tokens.
"""

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.llm.bin_packing import pack_lengths
from ledgerloom.llm.documents import select_id_and_text, map_texts
from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import RaggedArray, Words, enumerate_runs, lengths_to_offsets
from ledgerloom.plans.joins import salted_join
from ledgerloom.plans.scratch import stage
from ledgerloom.plans.workers import ship_package

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_WORDS_PER_CALL = 2000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, the ``piece`` index, ``start`` and ``length`` in tokens, ``ids_crc32``
    (a checksum of the little-endian token ids) and, if ``with_ids`` is set, ``ids``. Null or empty text yields a single
    piece containing only ``eos_id``. The tokenizer must drop whitespace so that words can be encoded independently.
    Null and duplicate ids get no special handling, other columns are ignored, and empty input yields empty output.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        ids, offsets = _load_word_encoder(tokenizer_file).expand(words.values)
        token_counts = np.diff(offsets[words.offsets]) + 1
        row_idx, piece_idx = enumerate_runs(-(-token_counts // capacity))
        lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
        pieces = RaggedArray(
            np.insert(ids, offsets[words.offsets[1:]], eos_id).astype("<i4"),
            lengths_to_offsets(lengths),
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids_crc32": [zlib.crc32(pieces.row(i)) for i in range(len(row_idx))],
        }
        return pa.record_batch(
            columns | ({"ids": pieces.to_lists()} if with_ids else {})
        )

    return map_texts(
        select_id_and_text(docs),
        tokenize_batch,
        _PIECE_SCHEMA + (", ids array<int>" if with_ids else ""),
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 40_000,
    large_share: float = 1 / 3,
    num_groups: int = 256,
) -> DataFrame:
    """Assign each piece, including duplicates, a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences hold at most ``capacity`` tokens and are filled contiguously from offset 0. Sequence ids are not
    consecutive. Ties on length are broken by the other columns, so the layout is deterministic regardless of
    partitioning or task retries. ``large_share`` and ``num_groups`` are tuning parameters for ``bin_packing``.
    """
    piece_cols = StructType.fromDDL(_PIECE_SCHEMA).names
    staged = stage(pieces.select(*piece_cols), longest=F.max("length"))
    if (staged.metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"A piece has {staged.metrics['longest']} tokens, but sequences hold {capacity}"
        )
    num_shards = staged.rows // shard_pieces + 1

    def pack_shard(shard_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sorted_pieces = table.select(piece_cols).sort_by(
            [(name, "ascending") for name in piece_cols]
        )
        bins, offsets = pack_lengths(
            sorted_pieces["length"].to_numpy(), capacity, large_share, num_groups
        )
        sequence_ids = pa.array(bins * num_shards + shard_key[0].as_py())
        return sorted_pieces.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    ship_package(pieces.sparkSession)
    return (
        _number_duplicates(staged.frame)
        .withColumn(
            "shard", pmod(xxhash64(*piece_cols, "copy"), lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble(layout: DataFrame, pieces: DataFrame) -> DataFrame:
    """Build the token ``ids`` and piece ``offsets`` per ``sequence_id``. ``pieces`` must have an ``ids`` column."""
    join_keys = ["identity"]
    piece_key = struct(*StructType.fromDDL(_PIECE_SCHEMA).names).alias("identity")
    tokens = pieces.select(piece_key, "ids").dropDuplicates(join_keys)
    joined = salted_join(
        layout.select(piece_key, "sequence_id", "offset"), tokens, join_keys, "inner"
    )
    grouped = joined.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _number_duplicates(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Add a ``copy`` index so duplicate rows hash differently, without shuffling them all to one partition."""
    counts = df.groupBy(df.columns).count()
    chunks = counts.withColumn(
        "first", explode(sequence(lit(0), col("count") - 1, lit(chunk_size)))
    )
    return chunks.withColumn(
        "copy",
        explode(sequence("first", least(col("first") + chunk_size, "count") - 1)),
    )


@lru_cache(maxsize=1)
def _load_word_encoder(tokenizer_file: str) -> WordCache:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.encode(" \t\n", add_special_tokens=False).ids:
        raise ValueError(
            f"{tokenizer_file} encodes white space, so its texts cannot be encoded word by word"
        )

    def encode(words: list[str]) -> Iterator[bytes]:
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = array("i", encoding.ids).tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from map(
                id_bytes.__getitem__, map(slice, byte_offsets, byte_offsets[1:])
            )

    return WordCache(encode)
