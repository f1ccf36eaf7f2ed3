"""Test the lattice against brute-force segmentation, and language predictions against held-out labels."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from ledgerloom.llm import language_id, queries
from ledgerloom.llm.documents import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    make_edge_case_df,
    read_rows_by_doc_id,
)
from tests.support.compare import assert_same_rows, get_physical_plan


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = language_id.Vocabulary(
        [b" a", b"ab", b"ba", b"aba", b" ab", b"bb", "é".encode()]
    )
    weights = np.random.default_rng(0).uniform(0.01, 0.5, len(vocabulary.pieces))

    def list_segmentations(suffix):
        prefixes = [
            (piece_id, piece)
            for piece_id, piece in enumerate(vocabulary.pieces)
            if suffix.startswith(piece)
        ]
        return (
            [
                [n, *tail]
                for n, piece in prefixes
                for tail in list_segmentations(suffix[len(piece) :])
            ]
            if suffix
            else [[]]
        )

    words = ["ababba", "b", "éab", "aba"]
    likelihoods = []
    expected_counts = np.zeros(len(weights))
    for word in words:
        paths = list_segmentations(f" {word}".encode())
        likelihoods.append(sum(math.prod(weights[path]) for path in paths))
        for path in paths:
            np.add.at(expected_counts, path, math.prod(weights[path]) / likelihoods[-1])
    lattice = language_id.Lattice(words, vocabulary)
    edge_weights = np.log(weights)[lattice.pieces]
    assert np.exp(lattice.log_likelihoods(edge_weights)) == pytest.approx(likelihoods)
    assert np.bincount(
        lattice.pieces, lattice.posteriors(edge_weights), len(weights)
    ) == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    docs_by_id = read_rows_by_doc_id(medium_dir)
    rows = queries.predicted_languages(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(docs_by_id) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_non_latin_scripts_ties_and_texts_without_letters(spark):
    texts = ["привет мир", "ሰላም ዓለም", "same words", "same words", "ignored"]
    languages = ["ru", "am", "b", "a", None]
    models = language_id.train(
        frame(spark, list(enumerate(texts)), lang=languages),
        resolve_tokenizer_path(language_id.SENTENCEPIECE_MODEL_FILE),
    )
    rows = language_id.identify(
        frame(spark, list(enumerate(["МИР!", "ዓለም", "words", "12 + 3"]))), models
    ).collect()
    assert [row.lang_pred for row in rows] == ["ru", "am", "a", "und"]
    assert rows[2].score <= 0.5 and rows[3].score == 0


def test_training_counts_letter_sequences_in_one_shuffle(spark):
    duplicate_row = (1, "Tea, tea! (TEA) l'été")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, "tea4two 42"),
        (2, None),
        (3, ""),
        (4, "x" * 65),
        (5, "tea"),
        (6, "unlabelled"),
    ]
    docs = frame(spark, rows, lang=["a", "a", "a", "a", "a", "b", "b", None])
    with patch.object(language_id, "stage", wraps=language_id.stage) as stage_spy:
        language_id.train(
            docs,
            resolve_tokenizer_path(language_id.SENTENCEPIECE_MODEL_FILE),
            iterations=0,
        )
    (word_counts_df,) = stage_spy.call_args.args
    assert get_physical_plan(word_counts_df).count("Exchange") == 1
    counts = {
        "a": {"tea": 7, "l": 2, "été": 2, "two": 1},
        "b": {"x" * 64: 1, "x": 1, "tea": 1},
    }
    assert_same_rows(
        word_counts_df,
        [(lang, *item) for lang in counts for item in counts[lang].items()],
    )


def test_handles_edge_cases_and_empty_input(spark):
    tokenizer_path = resolve_tokenizer_path(language_id.SENTENCEPIECE_MODEL_FILE)
    docs = make_edge_case_df(spark)
    empty_df = make_edge_case_df(spark, [])
    models = language_id.train(docs, tokenizer_path, iterations=1)
    expected = [
        (doc_id, "xx", 1.0) if (text or "").strip() else (doc_id, "und", 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(language_id.identify(docs, models), expected)
    assert_same_rows(
        language_id.identify(make_edge_case_df(spark, EDGE_CASE_ROWS[:2]), models),
        expected[:2],
    )
    assert language_id.identify(empty_df, models).count() == 0
    untrained_models = language_id.train(empty_df, tokenizer_path, iterations=1)
    assert_same_rows(
        language_id.identify(docs, untrained_models),
        [(doc_id, "und", 0.0) for doc_id, _ in EDGE_CASE_ROWS],
    )
