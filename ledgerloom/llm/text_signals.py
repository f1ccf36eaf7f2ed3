"""Count-based signals for non-null text, built as SQL expressions that run in near-linear time in the text length.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and are counted only if they contain a word.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.documents import evaluate_once

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = rf"[^{_WHITESPACE_CHARS}]+"
# N-gram length. Must be a power of two because n-grams are built by repeated doubling.
_PHRASE_WORDS = 8


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern)).cast("long")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _make_line_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: size(
        F.filter(split(text, "\n"), lambda line: line.rlike(pattern))
    ).cast("long")


def word_chars(text: Column) -> Column:
    """Count the code points that are not ASCII whitespace."""
    return F.length(regexp_replace(text, f"[{_WHITESPACE_CHARS}]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Count the lines that duplicate an earlier line."""
    return evaluate_once(
        _lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def stutter_words(text: Column) -> Column:
    """Count the words that repeat the immediately preceding word."""
    consecutive_repeats = evaluate_once(
        _extract_words(text),
        lambda words: F.filter(
            words, lambda word, index: word == get(words, index - 1)
        ),
    )
    return size(consecutive_repeats).cast("long")


def repeated_words(text: Column) -> Column:
    """Count the words covered by 8-grams that occur more than once, including their first occurrences.

    Most texts short-circuit because all their n-gram hashes are distinct. For the rest, the n-gram strings are sorted
    and compared.
    """

    def count_repeated(words: Column) -> Column:
        all_distinct = (
            size(array_distinct(_build_ngrams(words, xxhash64)))
            == size(words) - _PHRASE_WORDS + 1
        )
        ngrams = _build_ngrams(words, lambda left, right: concat(left, lit(" "), right))
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("phrase"), start.alias("start")),
        )
        covered_count = evaluate_once(
            evaluate_once(sort_array(indexed_ngrams), _find_repeat_starts),
            _count_covered_words,
        )
        return when((size(words) <= _PHRASE_WORDS) | all_distinct, 0).otherwise(
            covered_count
        )

    return evaluate_once(_extract_words(text), count_repeated).cast("long")


def _build_ngrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Build n-grams by repeated doubling (2-grams, 4-grams and so on), dropping incomplete ones at the end."""

    def double_ngrams(current: Column, length: int) -> Column:
        return evaluate_once(
            current,
            lambda grams: zip_with(
                grams,
                F.slice(grams, length + 1, size(grams)),
                lambda a, b: combine(a, b),
            ),
        )

    ngrams = words
    for power in range(_PHRASE_WORDS.bit_length() - 1):
        ngrams = double_ngrams(ngrams, 1 << power)
    return F.slice(ngrams, 1, size(words) - _PHRASE_WORDS + 1)


def _find_repeat_starts(ordered: Column) -> Column:
    def has_equal_neighbour(entry: Column, index: Column) -> Column:
        before = get(ordered, index - 1)
        after = get(ordered, index + 1)
        return (entry["phrase"] == before["phrase"]) | (
            entry["phrase"] == after["phrase"]
        )

    return sort_array(F.filter(ordered, has_equal_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count each n-gram's words up to the start of the next. ``least`` ignores the null after the last start."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_PHRASE_WORDS)),
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)


SIGNALS: dict[str, Callable[[Column], Column]] = {
    "n_words": _make_match_counter(_WORD_PATTERN),
    "word_chars": word_chars,
    "n_symbols": _make_match_counter(r"[#*$%&|<>]"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    "n_letterless_words": _make_match_counter(
        rf"(?:^|[{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}\p{{L}}]++(?!\p{{L}})"
    ),
    "n_stutter_words": stutter_words,
    "n_repeat_words": repeated_words,
    "n_lines": _make_line_counter(_WORD_PATTERN),
    "n_dup_lines": duplicate_lines,
    "n_bullet_lines": _make_line_counter(r"^\s*[-*•‣◦]\s"),
    "n_ellipsis_lines": _make_match_counter(r"[.…](?<=\.\.\.|…)[ \t\r]*+(?:\n|\z)"),
}
