"""Test quality signals against SQL, and the ordering and short-circuiting of the rule cascade."""

import random

from pyspark.sql.functions import array, array_compact, raise_error, when

from ledgerloom.llm import quality_rules, queries
from ledgerloom.llm.quality_rules import RULES, Rule
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    frame,
    make_edge_case_df,
    generate_text,
    run_duckdb_query,
    read_rows_by_doc_id,
)
from tests.support.compare import assert_same_rows, get_physical_plan


def test_signals_match_sql_on_sample_and_edge_case_texts(spark, small_dir, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [
        "".join(rng.choices(["a", "é#", "\n", " ", "\r", "\x0b", " "], k=30))
        for _ in range(60)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        *(text for _, text in EDGE_CASE_ROWS if len(text or "") < 30_000),
    ]
    texts += [row["text"] for row in read_rows_by_doc_id(small_dir).values()]
    data_dir = write_data_dir(tmp_path, enumerate(texts))
    result = queries.rule_verdicts(spark, data_dir)
    rows = result.collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        run_duckdb_query(queries.QUALITY_SIGNALS_SQL, data_dir),
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_verdicts_match_quality_labels(spark, medium_dir):
    labels = read_rows_by_doc_id(medium_dir, "labels")
    rows = [
        row
        for row in queries.rule_verdicts(spark, medium_dir).collect()
        if row.doc_id in labels
    ]
    is_correct = [
        row.kept == labels[row.doc_id]["quality"] for row in rows if row.n_words >= 20
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_each_rule_rejects_only_its_violation_and_accepts_prose(spark):
    lines = [generate_text(6, seed) for seed in range(10)]
    invalid_texts = {
        "too_short": generate_text(19, 0),
        "repeated_phrases": f"{generate_text(20, 0)} {generate_text(20, 0)}",
        "odd_word_length": generate_text(40, 0).replace("a", "a" * 20),
        "symbols": generate_text(40, 0).replace(" ", "# "),
        "repeated_lines": "\nmenu\n".join(lines),
        "stuttering": " ".join(
            f"{word} {word} {word}" for word in generate_text(20, 0).split()
        ),
        "words_without_letters": " ".join(
            f"{word} {1000 + n}" for n, word in enumerate(generate_text(20, 0).split())
        ),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
        "capitals": generate_text(40, 0).upper(),
    }
    docs = frame(
        spark, list(enumerate([*invalid_texts.values(), generate_text(20, 0)]))
    )
    failed_rules = array_compact(
        array(*(when(rule.condition(), rule.name) for rule in RULES))
    )
    assert [names for (names,) in docs.select(failed_rules).collect()] == [
        *([name] for name in invalid_texts),
        [],
    ]


def test_rules_are_ordered_by_marginal_selectivity_per_cost():
    costly, cheap, redundant, rare = RULES[:4]
    outcomes = {(1, 0, 0, 0): 50, (0, 1, 1, 0): 20, (0, 0, 0, 1): 1, (0, 0, 0, 0): 29}
    steps = quality_rules.order_rules(
        [costly, cheap, redundant, rare], [10, 1, 2, 1], outcomes
    )
    assert [step.rule for step in steps] == [cheap, costly, rare, redundant]
    assert [step.selectivity for step in steps] == [20 / 100, 50 / 80, 1 / 30, 0]


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    raising_rule = Rule(
        "exploding",
        ("n_words",),
        lambda n_words: when(n_words < 20, raise_error("reached") == 1),
    )
    steps = [quality_rules.CascadeStep(rule, 1, 1) for rule in (RULES[0], raising_rule)]
    monkeypatch.setattr(quality_rules, "plan_cascade", lambda *_: steps)
    classified_df = quality_rules.apply_rules(
        frame(spark, [(1, "short"), (2, generate_text(30, 0))])
    )
    assert_same_rows(classified_df, [(1, False, "too_short"), (2, True, None)])


def test_handles_edge_cases_and_empty_input(spark):
    classified_df = quality_rules.apply_rules(
        make_edge_case_df(spark), report=["n_words"]
    ).drop("rejected_by")
    word_counts = [0, 0, 0, 70, 70, 70, 60, 0, 60_000, 1, 6, 1]
    assert_same_rows(
        classified_df,
        [
            (doc_id, n_words, n_words >= 20)
            for (doc_id, _), n_words in zip(EDGE_CASE_ROWS, word_counts)
        ],
    )
    assert (
        quality_rules.apply_rules(make_edge_case_df(spark, []), RULES[:1]).count() == 0
    )
