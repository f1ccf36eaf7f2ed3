"""Heuristic quality rules as a short-circuit cascade, in SQL functions alone.

A document is rejected by the first rule that it breaks, and later rules are not evaluated for it. The order therefore
decides the cost but not the verdict. It is chosen on a sample: each rule is timed there, and the next rule is always
the one that rejects the most of the remaining documents per second.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from ledgerloom.llm.documents import select_id_and_text
from ledgerloom.llm.text_signals import SIGNALS

# Timings cannot tell rules apart below this.
_MIN_SECONDS = 0.005


class Rule(NamedTuple):
    """A reason to reject a document: a test on the named ``text_signals``, which it takes in that order."""

    name: str
    signals: tuple[str, ...]
    rejects: Callable[..., Column]

    def condition(self, known: Sequence[str] = ()) -> Column:
        """Whether a row breaks the rule. ``known`` signals are columns already; others are computed from ``text``."""
        values = [
            col(name) if name in known else SIGNALS[name](col("text"))
            for name in self.signals
        ]
        return coalesce(self.rejects(*values), lit(False))


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its time on the sample and the share of the sample's remainder that it rejected."""

    rule: Rule
    seconds: float
    selectivity: float


def ratio_rule(
    name: str, part: str, whole: str, least: float = 0.0, most: float = float("inf")
) -> Rule:
    """Reject documents in which one signal over another is out of bounds. The rule passes if ``whole`` is zero."""
    return Rule(
        name,
        (part, whole),
        lambda count, total: ~try_divide(count, total).between(least, most),
    )


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 20),
    Rule(
        "repeated_phrases",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: 100 * repeated > 30 * words,
    ),
)
# Mostly the bounds of Rae et al., "Scaling language models" (2021), appendix A, without those that only suit English.
RULES = (
    *BASE_RULES,
    ratio_rule("odd_word_length", "word_chars", "n_words", least=3, most=12),
    ratio_rule("symbols", "n_symbols", "n_words", most=0.1),
    # A single line that comes twice, such as a header that is also the footer, is no fault even in a short text.
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda again, lines: again > greatest(0.3 * lines, lit(1)),
    ),
    ratio_rule("stuttering", "n_stutter_words", "n_words", most=0.5),
    ratio_rule("words_without_letters", "n_letterless_words", "n_words", most=0.2),
    ratio_rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    ratio_rule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3),
    ratio_rule("capitals", "n_capitals", "word_chars", most=0.5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """For every row its ``doc_id``, the signals named in ``report``, whether it is ``kept``, and ``rejected_by``.

    Reported signals are computed for all rows, and all others only where the cascade gets to a rule that needs them.
    ``rejected_by`` names the first rule broken, so among several it may differ from run to run; ``kept`` does not.
    A null or empty text has signals of zero, and the standard rules reject it as too short. Long texts are read whole,
    a ratio exactly at its bound passes, and a row with a null or repeated id is judged like any other. Other columns
    are ignored, and no rows give no rows.
    """
    measured = select_id_and_text(docs).withColumns(
        {name: SIGNALS[name](col("text")) for name in report}
    )
    steps = plan_cascade(docs, rules, report, sample_rows)
    verdicts = [when(step.rule.condition(report), step.rule.name) for step in steps]
    judged = measured.withColumn(
        "rejected_by", coalesce(*verdicts, lit(None).cast("string"))
    )
    return judged.select(
        "doc_id", *report, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    known: Sequence[str] = (),
    sample_rows: int = 1000,
) -> list[CascadeStep]:
    """Order the rules by what they reject and cost on about ``sample_rows`` random documents."""
    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample = select_id_and_text(docs).sample(fraction, seed=0)
    sample = sample.withColumns(
        {name: SIGNALS[name](col("text")) for name in known}
    ).persist()
    try:
        conditions = [rule.condition(known) for rule in rules]
        # One row per combination of broken rules. This also fills the cache and warms the code for the timings.
        outcomes = {
            tuple(broken): rows
            for broken, rows in sample.groupBy(array(*conditions)).count().collect()
        }
        overhead = min(_time_condition(sample, isnull("text")) for _ in range(2))
        costs = [
            max(_time_condition(sample, condition) - overhead, _MIN_SECONDS)
            for condition in conditions
        ]
    finally:
        sample.unpersist()
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order rules by rejections per cost, given how many documents break each combination of them."""
    steps, waiting = [], list(range(len(rules)))
    while waiting:
        rejected = {
            number: sum(rows for broken, rows in outcomes.items() if broken[number])
            for number in waiting
        }
        best = max(
            waiting,
            key=lambda number: (rejected[number] / costs[number], -costs[number]),
        )
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejected[best] / max(sum(outcomes.values()), 1),
            )
        )
        outcomes = {
            broken: rows for broken, rows in outcomes.items() if not broken[best]
        }
        waiting.remove(best)
    return steps


def _time_condition(sample: DataFrame, condition: Column) -> float:
    started = time.perf_counter()
    sample.select(condition).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - started
