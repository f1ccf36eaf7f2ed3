"""Test the extendible hash index against SQL and dictionary-based reference implementations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, size, xxhash64

from ledgerloom.llm import exact_dedup, queries
from ledgerloom.llm.exact_dedup import HashDirectory, HashIndex, KeyStrategy
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    frame,
    make_edge_case_df,
    run_duckdb_query,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import settings


def test_groups_match_sql(spark, medium_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, medium_dir),
        run_duckdb_query(queries.EXACT_DUPLICATES_SQL, medium_dir),
    )


@pytest.mark.parametrize("key_of", [xxhash64, length], ids=["hash", "colliding"])
def test_index_splits_hot_keys_and_resolves_hash_collisions(spark, tmp_path, key_of):
    texts = (
        ["Hot", "hOT"] * 400
        + [f"t{i % 90:02}" for i in range(200)]
        + ["Éa", "éa", "éA"]
    )
    docs = frame(spark, list(enumerate(texts)))
    key_strategy = KeyStrategy(key_of=key_of)
    exact_dedup.build_index(docs, str(tmp_path), key_strategy)
    index = HashIndex.open(spark, str(tmp_path))
    normalized = list(map(ascii_lower, texts))
    keep_ids = {text: doc_id for doc_id, text in enumerate(normalized)}
    sizes = Counter(normalized)
    expected = [
        (doc_id, keep_ids[text], sizes[text], doc_id == keep_ids[text])
        for doc_id, text in enumerate(normalized)
    ]
    assert_same_rows(
        index.groups().select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    longest_entry, longest_chain = index.entries.agg(
        F.max(size("members")), F.max("link")
    ).first()
    assert longest_entry < 300
    assert (longest_chain > 0) == (key_of is length)
    probed_df = index.probe(
        frame(spark, [(-1, "HOT"), (-2, "new"), (None, "T07")]), docs, key_strategy
    )
    assert_same_rows(
        probed_df,
        [(-1, True, keep_ids["hot"]), (-2, False, None), (None, True, keep_ids["t07"])],
    )


def test_directory_doubles_to_split_only_overflowing_buckets():
    keys = [4, 4, 4, 4] + [1] * 4 + [0] * 8
    directory = HashDirectory.grow(keys, weights=keys, capacity=8, owners=2)
    assert (directory.depth, directory.local_depths) == (3, [3, 3, 2, 2, 1, 1, 1, 1])
    assert directory.first_owners == [0, 0, 1, 1, 1, 1, 1, 1]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_dedup_with_unique_ids_shuffles_only_if_bitmap_exceeds_broadcast_limit(
    spark, broadcast_limit
):
    rows = [
        (-(2**63), "a"),
        (-65, "b"),
        (-1, "B"),
        (0, None),
        (63, ""),
        (64, "c"),
        (2**63 - 1, "C"),
    ]
    docs = make_edge_case_df(spark, rows).withColumns(
        {"_word": lit(1), "_bits": lit(0)}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
        assert ("Exchange hashpartitioning" in get_physical_plan(deduplicated_df)) == (
            broadcast_limit == "-1"
        )
        assert_same_rows(deduplicated_df, docs.where("doc_id NOT IN (-65, 0, 64)"))


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    groups = (
        exact_dedup.build_index(docs)
        .groups()
        .select("doc_id", "keep_id", "group_size", "kept")
    )
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, None, 6, 7, 8, -(2**62))]
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    assert_same_rows(
        groups,
        [
            *unique_rows,
            *empty_text_rows,
            (4, 5, 3, False),
            (4, 5, 3, False),
            (5, 5, 3, True),
        ],
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        make_edge_case_df(spark, EDGE_CASE_ROWS * 2)
    )
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(2,), (5,), *(row[:1] for row in unique_rows)],
    )
    assert exact_dedup.drop_exact_duplicates(make_edge_case_df(spark, [])).count() == 0
