"""Test the clause grammar and evaluate the toxicity model on held-out labels. The abusive sentences are synthetic."""

import pyarrow as pa
import pytest

from ledgerloom.llm import queries, toxicity
from ledgerloom.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    make_edge_case_df,
    generate_text,
    read_rows_by_doc_id,
)
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot.", 1),
        ("You are an idiot!", 2),
        ("You are a total idiot", 3),
        ("You. Idiot.", 1),
        ("you\nidiot", 1),
        ("You are not an idiot", 0.2),
        ("Not today, idiot", 1),
        ("Sam said you are an idiot", 0.4),
        ('The word "idiot" is rude', 0.2),
        ("I will kill you", 3),
        ("Kill yourself", 3),
        ("I will never hurt you", 0.3),
        ("I will kill the process", 0),
        ("Smoking can kill you", 0),
        ("Du bist ein Dummkopf. Tu es un crétin.", 4),
        ("Will you kill the process", 0),
        ("Ich werde dich töten", 3),
        ("Ich werde dich nicht töten", 0.3),
        ("Rauchen kann dich töten", 0),
        ("Je vais te tuer", 3),
        ("Vous êtes un crétin", 2),
        ("Te voy a matar", 3),
        ("No te voy a matar", 0.3),
        ("I’ll kill you", 3),
        ("You aren’t an idiot", 0.2),
        ("Espèce d'abruti", 1),
    ],
)
def test_clause_weight_depends_on_pattern(text, weight):
    assert ToxicityModel().match(pa.array(["you", text, "idiot"]))[
        "clause_weight"
    ] == pytest.approx([0, weight, 1])


def test_meets_precision_and_recall_targets_on_held_out_labels(spark, large_dir):
    labels = read_rows_by_doc_id(large_dir, "labels")
    rows = queries.toxicity_scores(spark, large_dir).collect()
    outcomes = [
        (labels[row.doc_id]["toxic"], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_learns_stem_from_noisy_labels_and_matches_unseen_forms(spark):
    rows = [
        (n, f"{generate_text(30, n)} {f'zorg{generate_text(1, -n)}. ' * 2 * (n < 20)}")
        for n in range(100)
    ]
    labels = [(n, int(n < 20)) for n in range(100)] + [
        (0, 0),
        (1, 1),
        (50, None),
        (None, 1),
        (999, 1),
        (51, 7),
    ]
    model = toxicity.train(
        frame(spark, rows), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert "zorg-" in model.lexicon and all(
        term.startswith("zorg") for term in model.lexicon
    )
    unseen_df = frame(
        spark,
        [
            (1, f"{generate_text(30, 'a')} Zorgish. Zorgful"),
            (2, generate_text(30, "b")),
        ],
    )
    assert_same_rows(toxicity.drop_toxic(unseen_df, model).select("doc_id"), [(2,)])


def test_lexicon_excludes_words_found_only_in_near_duplicates_of_one_toxic_text(spark):
    rows = [
        (n, f"{generate_text(20, n)} {'zorg ' * (n < 60)} {'bystander' * (n < 8)}")
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n < 60)) for n in range(400)], "doc_id bigint, toxic int"
    )
    assert toxicity.train(frame(spark, rows), labels).lexicon == {"zorg": 1.0}


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_df(
        spark, [*EDGE_CASE_ROWS, (9, "You idiot. I will kill you.")]
    )
    empty_df = make_edge_case_df(spark, [])
    labels = spark.createDataFrame(
        [(n, int(n == 9)) for n in range(10)], "doc_id bigint, toxic int"
    )
    model = toxicity.train(docs, labels)
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, make_edge_case_df(spark))
    assert_same_rows(
        toxicity.score(docs.limit(2), model), [(1, 0.0, 0, 0, 0.0), (2, 0.0, 0, 0, 0.0)]
    )
    assert toxicity.train(empty_df, labels) == ToxicityModel()
    assert toxicity.score(empty_df, model).count() == 0
