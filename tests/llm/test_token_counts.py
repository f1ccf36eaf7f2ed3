"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import pyarrow as pa
import pytest

from ledgerloom.llm import bpe, token_counts
from ledgerloom.llm.documents import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    make_edge_case_df,
    generate_text,
    tiktoken_encoding,
)
from tests.support.compare import assert_same_rows

EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "replacement": pa.string()})
)


@pytest.fixture
def ranks():
    return resolve_tokenizer_path(bpe.MULTILINGUAL_RANKS)


def count(text):
    return len(tiktoken_encoding().encode_ordinary(text or ""))


def collect_edit_results(spark, ranks, texts, edits):
    trees = token_counts.build_trees(frame(spark, list(enumerate(texts))), ranks)
    edits_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "edits": pa.array(edits, EDITS_TYPE)})
    )
    return sorted(
        token_counts.apply_edits(trees.join(edits_df, "doc_id"), ranks).collect()
    )


def test_random_edits_keep_token_counts_and_tree_sums_exact(spark, ranks):
    rng = random.Random(5)
    insertions = ["", " ", "\n\n", "'s", "x", " ", "😀.", " 7", generate_text(300, 0)]
    texts = [
        generate_text(rng.randrange(200), n).replace(
            "a ", rng.choice(["a  ", "a, ", "a'", "a\n "])
        )
        for n in range(150)
    ]
    edits, expected = [[] for _ in texts], list(texts)
    for doc_id, doc_edits in enumerate(edits):
        for _ in range(rng.randrange(40)):
            start = rng.randint(0, len(expected[doc_id]))
            length = rng.choice([0, 1, 1, 2, 5, 900])
            doc_edits.append((start, length, rng.choice(insertions)))
            expected[doc_id] = (
                expected[doc_id][:start]
                + doc_edits[-1][2]
                + expected[doc_id][start + length :]
            )
    rows = collect_edit_results(spark, ranks, texts, edits)
    assert [(row.text, row.n_tokens, row.char_sums[1]) for row in rows] == [
        (t, count(t), len(t)) for t in expected
    ]
    assert [row.n_tokens_before for row in rows] == list(map(count, texts))
    for sums in (sums for row in rows for sums in (row.char_sums, row.token_sums)):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_reencodes_locally_and_clamps_or_skips_invalid_edits(spark, ranks):
    invalid_edits = [
        None,
        (None, 3, "skipped"),
        (-5, -1, "<"),
        (99, None, ">"),
        (1, 1, None),
    ]
    texts = [generate_text(20_000, 1), "abc", "abc", None]
    long_doc, *other_docs = collect_edit_results(
        spark,
        ranks,
        texts,
        [[(50_000, 3, "new")], invalid_edits, None, [(0, 9, "filled")]],
    )
    assert long_doc.n_tokens == count(long_doc.text) and long_doc.n_chars_encoded < 1000
    assert [(row.text, row.n_tokens) for row in other_docs] == [
        (text, count(text)) for text in ("<bc>", "abc", "filled")
    ]


def test_applies_edit_log_in_order_across_passes(spark, ranks):
    trees = token_counts.build_trees(
        frame(spark, [(1, "end"), (2, "untouched")]), ranks
    )
    entries = [(1, seq, 0, 0, f"{seq} ") for seq in (3, 1, 2, 2, 4)] + [
        (9, 1, 0, 0, "x"),
        (None, 1, 0, 0, "x"),
    ]
    edit_log = spark.createDataFrame(
        entries, "doc_id bigint, seq int, start int, length int, replacement string"
    )
    result = token_counts.apply_edit_log(
        trees, edit_log, ranks, edits_per_pass=3
    ).select("text", "n_tokens")
    assert_same_rows(
        result, [(text, count(text)) for text in ("4 3 2 2 1 end", "untouched")]
    )


def test_handles_edge_cases_and_empty_input(spark, ranks):
    trees = token_counts.build_trees(make_edge_case_df(spark), ranks)
    assert_same_rows(
        trees.select("doc_id", "n_tokens"),
        [(doc_id, count(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert token_counts.build_trees(make_edge_case_df(spark, []), ranks).count() == 0
