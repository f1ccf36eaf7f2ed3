"""Test pieces against the tokenizer, and packed layouts against their invariants and the sequence count lower bound."""

import struct
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import bin_packing, packing, queries
from ledgerloom.llm.documents import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    make_edge_case_df,
    read_rows_by_doc_id,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def vocabulary():
    return resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE)


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def expected_pieces(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            yield doc_id, piece_index, start, len(ids[start : start + 4096]), checksum(
                ids[start : start + 4096]
            )


def check_contiguous_sequences(layout, capacity=4096):
    sorted_rows = sorted(layout, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        sequence_id: list(rows)
        for sequence_id, rows in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert offsets == [row.offset for row in rows] and total <= capacity
    return sequences


def test_query_packs_all_pieces_with_near_optimal_sequence_count(
    spark, medium_dir, vocabulary
):
    layout = queries.packed_sequences(spark, medium_dir).collect()
    texts = [
        (doc_id, row["text"]) for doc_id, row in read_rows_by_doc_id(medium_dir).items()
    ]
    assert_same_rows(
        [row[:5] for row in layout], list(expected_pieces(texts, vocabulary))
    )
    assert (
        len(check_contiguous_sequences(layout))
        <= sum(row.length for row in layout) / 4096 * 1.01 + 1
    )


def test_configuration_packing_beats_best_fit_on_worst_case_input():
    lengths = np.repeat([51, 27, 26, 23], [60, 60, 60, 120])
    best_fit_bins, _ = bin_packing.pack_lengths(lengths, 100, large_share=1, groups=1)
    grouping_bins, _ = bin_packing.pack_lengths(lengths, 100, large_share=0.2, groups=5)
    assert (len(set(best_fit_bins)), len(set(grouping_bins))) == (110, 90)


@pytest.mark.parametrize("seed", range(20))
def test_packs_random_lengths_without_gaps_or_overflow(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(rng.integers(1, 60), 101, rng.integers(1, 400))
    bins, offsets = bin_packing.pack_lengths(
        lengths, 100, rng.choice([0.1, 0.25, 0.5]), rng.integers(1, 40)
    )
    for bin_id in set(bins):
        bin_items = sorted(zip(offsets[bins == bin_id], lengths[bins == bin_id]))
        *starts, total = accumulate((length for _, length in bin_items), initial=0)
        assert starts == [offset for offset, _ in bin_items] and total <= 100


def test_sharding_spreads_duplicate_rows_and_is_independent_of_partitioning(
    spark, vocabulary
):
    rows = [(doc_id, "word " * (doc_id % 23)) for doc_id in range(200)] + [
        (None, "copy")
    ] * 200
    pieces = packing.tokenize_and_split(frame(spark, rows), vocabulary, capacity=16)
    layout = packing.pack(pieces, capacity=16, shard_pieces=100).collect()
    check_contiguous_sequences(layout, capacity=16)
    assert len({row.sequence_id % 5 for row in layout if row.doc_id is None}) == 5
    assert_same_rows(
        packing.pack(pieces.repartition(3), capacity=16, shard_pieces=100), layout
    )
    with pytest.raises(ValueError, match="sequences hold 8"):
        packing.pack(pieces, capacity=8)


def test_assembles_edge_case_rows_and_handles_empty_input(spark, vocabulary):
    pieces = packing.tokenize_and_split(
        make_edge_case_df(spark), vocabulary, with_ids=True
    )
    layout = packing.pack(pieces)
    rows = layout.collect()
    assert_same_rows(
        [row[:5] for row in rows], list(expected_pieces(EDGE_CASE_ROWS, vocabulary))
    )
    ids = dict(packing.assemble(layout, pieces).select("sequence_id", "ids").collect())
    assert ids.keys() == check_contiguous_sequences(rows).keys()
    assert all(
        checksum(ids[row.sequence_id][row.offset :][: row.length]) == row.ids_crc32
        for row in rows
    )
    assert (
        packing.pack(
            packing.tokenize_and_split(make_edge_case_df(spark, []), vocabulary)
        ).count()
        == 0
    )
