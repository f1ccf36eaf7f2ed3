"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import random

import pytest
import xxhash

from ledgerloom.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    frame,
    brute_force_components,
    make_edge_case_df,
    generate_text,
    read_rows_by_doc_id,
    words_of,
)
from tests.support.compare import assert_same_rows


def fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(fingerprints):
    return brute_force_components(
        list(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: fingerprint(row["text"])
        for doc_id, row in read_rows_by_doc_id(small_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, component_id == doc_id)
        for doc_id, component_id in expected_components(fingerprints).items()
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


def test_finds_all_near_duplicates_in_oversized_buckets(spark, as_if_large):
    rng, rows = random.Random(3), []
    for doc_id in range(300):
        words = generate_text(120, doc_id % 2).split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(120)] = generate_text(1, rng.random())
        rows.append((doc_id, " ".join(words)))
    expected = expected_components({doc_id: fingerprint(text) for doc_id, text in rows})
    assert 20 < len(set(expected.values())) < 250
    groups = simhash.find_near_duplicate_groups(frame(spark, rows), tile_size=3)
    assert dict(groups.select("doc_id", "component_id").collect()) == expected


@pytest.mark.parametrize("documents", [0, 10**5, 10**8, 10**11])
def test_similar_fingerprints_match_under_some_mask_at_any_corpus_size(documents):
    masks = simhash.block_masks(documents, 4)
    rng = random.Random(0)
    for _ in range(1000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    actual = [
        (row.identity.doc_id, row.fingerprint % 2**64)
        for row in simhash.compute_fingerprints(docs).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 4, None, 6, 7, 8, -(2**62))],
    )
    assert simhash.drop_near_duplicates(make_edge_case_df(spark, [])).count() == 0
