"""Score document toxicity from the clauses matched by ``toxicity_grammar``.

Training learns two things from labelled data: a lexicon of abusive words and stems that are significantly
overrepresented in toxic documents, and a logistic regression that maps a document's total matched clause weight and
length to a probability. Scoring requires no shuffle.
"""

import math
from array import array
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, xxhash64, zeroifnull

from ledgerloom.llm.documents import select_id_and_text, map_texts
from ledgerloom.llm.toxicity_grammar import WORD_CLASSES, Symbol, clause_grammar
from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import Words
from ledgerloom.plans.scratch import StagedFrame, stage

THRESHOLD = 0.7

# An English contraction is one word, whereas a French elision such as "d'" is a separate word.
_WORD_PATTERN = r"[\p{L}\p{M}]+(?:['’](?:t|re|ll)\b)?"
_WORDS = regex.compile(_WORD_PATTERN)
_TOKENS = regex.compile(_WORD_PATTERN + '|[.!?;"“”„«»]')
# Stems match words by prefix and are written with a trailing hyphen.
_STEM_LENGTHS = (7, 6, 5, 4)
_MIN_PRECISION = 0.6
# Minimum log-likelihood ratio against the null hypothesis that a term is independent of the label.
_MIN_EVIDENCE = 8.0
_MAX_TERMS = 100_000
# A document's top terms are those with at least this fraction of its highest log-likelihood ratio.
_TOP_TERM_FRACTION = 0.25
# A token code packs the symbol into the low byte and the weight, quantized to this unit, into the higher bits.
_WEIGHT_UNIT = 1e-4
# Coefficients of the untrained model: intercept, log clause weight and log length.
_PRIOR_COEFFICIENTS = (-2.0, 4.5, -0.25)
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of abusive words and stems, plus logistic regression coefficients. Untrained by default."""

    lexicon: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def match(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's ``score``, ``n_words``, number of ``matched_clauses`` and total ``clause_weight``."""
        words = Words.of(pc.replace_substring(pc.utf8_lower(texts), "\n", "; "))
        codes, offsets = self._codes.expand(words.values)
        symbols = codes & 0xFF
        text_offsets = offsets[words.offsets]
        clause_starts = np.sort(
            np.concatenate(
                [text_offsets, np.flatnonzero(symbols == Symbol.CLAUSE_END) + 1]
            )
        )
        # Only clauses with an ABUSE or HARM symbol can reach a grammar transition that emits an attack.
        triggers = np.flatnonzero((symbols == Symbol.ABUSE) | (symbols == Symbol.HARM))
        clauses = np.unique(np.searchsorted(clause_starts, triggers, "right") - 1)
        spans = map(slice, clause_starts[clauses], clause_starts[clauses + 1])
        grammar = clause_grammar()
        weights = np.array(
            [
                grammar.score(symbols[span].tolist(), (codes[span] >> 8).tolist())
                for span in spans
            ]
        )
        rows = np.searchsorted(text_offsets, clause_starts[clauses], "right") - 1
        clause_weight = np.bincount(rows, weights, len(texts)) * _WEIGHT_UNIT
        return {
            "score": _logistic(
                _build_features(clause_weight, words.counts) @ self.curve
            )
            * (words.counts > 0),
            "n_words": words.counts,
            "matched_clauses": np.bincount(rows[weights > 0], minlength=len(texts)),
            "clause_weight": clause_weight,
        }

    @cached_property
    def _codes(self) -> WordCache:
        return WordCache(
            lambda words: (
                array("i", map(self._code, _TOKENS.findall(w))).tobytes() for w in words
            )
        )

    def _code(self, token: str) -> int:
        if symbol := WORD_CLASSES.get(token.replace("’", "'")):
            return round(1 / _WEIGHT_UNIT) << 8 | symbol
        weight = next(filter(None, map(self.lexicon.get, _word_and_stems(token))), None)
        return (
            round(weight / _WEIGHT_UNIT) << 8 | Symbol.ABUSE if weight else Symbol.WORD
        )


def train(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = 30_000
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1. Conflicting labels resolve to 1.

    At most ``max_labelled_rows`` ids are sampled by hash, and identical texts are deduplicated. Returns the default
    model unless both classes are present.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled_rows)
    )
    labelled = (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = stage(labelled, toxic=F.sum("toxic"))
    model = ToxicityModel()
    if 0 < (examples.metrics["toxic"] or 0) < examples.rows:
        lexicon = _learn_lexicon(examples)
        matched = _match_lexicon(examples.frame, ToxicityModel(lexicon), "toxic int")
        example_counts = (
            matched.groupBy("toxic", "clause_weight", "n_words").count().toArrow()
        )
        model = ToxicityModel(
            lexicon,
            _fit_logistic_regression(
                example_counts.sort_by(
                    [(name, "ascending") for name in example_counts.column_names]
                )
            ),
        )
    examples.discard()
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` with the outputs of ``ToxicityModel.match``. Null or empty text scores 0.

    Long texts are not truncated, rows with null or duplicate ids are scored normally, other columns are ignored, and
    empty input produces empty output.
    """
    return _match_lexicon(select_id_and_text(docs), model, "doc_id bigint")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, preserving all columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(
            broadcast_model.value.match(batch["text"])["score"] < threshold
        )

    renamed_docs = docs.toDF(
        *(
            name if name == "text" else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    return map_texts(renamed_docs, filter_batch, renamed_docs.schema).toDF(
        *docs.columns
    )


def _match_lexicon(
    df: DataFrame, model: ToxicityModel, passthrough_ddl: str
) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(replace(model))
    column_name = passthrough_ddl.split()[0]

    def match_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {column_name: batch[column_name]}
            | broadcast_model.value.match(batch["text"])
        )

    schema = f"{passthrough_ddl}, score double, n_words bigint, matched_clauses bigint, clause_weight double"
    return map_texts(df, match_batch, schema)


def _word_and_stems(word: str) -> list[str]:
    """Return the word and its stems, most specific first."""
    return [
        word,
        *[f"{word[:length]}-" for length in _STEM_LENGTHS if length < len(word)],
    ]


def _extract_terms(text: str) -> set[str]:
    return {
        term for word in set(_WORDS.findall(text)) for term in _word_and_stems(word)
    }


def _learn_lexicon(examples: StagedFrame) -> dict[str, float]:
    """Select abusive terms and weight each by its precision: the fraction of documents containing it that are toxic."""

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, label in zip(
            pc.utf8_lower(batch["text"]).to_pylist(), batch["toxic"].to_pylist()
        ):
            doc_freq.update(terms := _extract_terms(text))
            toxic_doc_freq.update(terms if label else ())
        columns = [
            list(doc_freq),
            list(doc_freq.values()),
            [toxic_doc_freq.get(term, 0) for term in doc_freq],
        ]
        return pa.record_batch(
            columns,
            pa.schema({"term": pa.string(), "seen": pa.int64(), "toxic": pa.int64()}),
        )

    base_rate = examples.metrics["toxic"] / examples.rows
    n_docs, n_toxic = F.sum("seen"), F.sum("toxic")
    precision = n_toxic / n_docs
    log_likelihood_ratio = n_toxic * log(precision / base_rate) + zeroifnull(
        (n_docs - n_toxic) * log((1 - precision) / (1 - base_rate))
    )
    term_stats = (
        map_texts(examples.frame, count_terms, "term string, seen bigint, toxic bigint")
        .groupBy("term")
        .agg(precision.alias("precision"), log_likelihood_ratio.alias("evidence"))
        .where(
            (col("precision") > max(_MIN_PRECISION, math.sqrt(base_rate)))
            & (col("evidence") >= _MIN_EVIDENCE)
        )
    )
    candidates = term_stats.orderBy(desc("evidence"), "term").take(_MAX_TERMS)
    pruned_scores = _prune_redundant_stems(
        {row.term: row.evidence for row in candidates}
    )
    top_terms = _select_top_terms(examples.frame.where("toxic = 1"), pruned_scores)
    return {row.term: row.precision for row in candidates if row.term in top_terms}


def _prune_redundant_stems(term_scores: dict[str, float]) -> dict[str, float]:
    """Drop stems that score no higher than a longer term they match, so "pathetic" does not get "pathway" flagged."""
    stem_term_pairs = (
        (stem, term)
        for term in term_scores
        for stem in _word_and_stems(term.rstrip("-"))[1:]
    )
    redundant_stems = {
        stem
        for stem, term in stem_term_pairs
        if term_scores.get(stem, 0) <= term_scores[term]
    }
    return {
        term: term_score
        for term, term_score in term_scores.items()
        if term not in redundant_stems
    }


def _select_top_terms(toxic_docs: DataFrame, term_scores: dict[str, float]) -> set[str]:
    """Return the terms that are among the highest scoring in at least one toxic document.

    This filters out spurious correlations, such as the rare words of a toxic text with many near-duplicates.
    """

    def select_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        top_terms = set()
        for text in pc.utf8_lower(batch["text"]).to_pylist():
            doc_term_scores = {
                term: term_scores[term]
                for term in _extract_terms(text)
                if term in term_scores
            }
            cutoff = _TOP_TERM_FRACTION * max(doc_term_scores.values(), default=0)
            top_terms.update(
                term
                for term, term_score in doc_term_scores.items()
                if term_score >= cutoff
            )
        return pa.record_batch({"term": pa.array(top_terms, pa.string())})

    return {
        term
        for (term,) in map_texts(toxic_docs, select_from_batch, "term string")
        .distinct()
        .collect()
    }


def _build_features(clause_weight: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(clause_weight), np.log1p(word_counts)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(example_counts: pa.Table) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with weak L2 regularization towards the prior."""
    labels, clause_weight, word_counts, sample_weights = (
        column.to_numpy() for column in example_counts.columns
    )
    features = _build_features(clause_weight, word_counts)
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (
            sample_weights * (predicted - labels)
        ) + _PRIOR_STRENGTH * (coefficients - _PRIOR_COEFFICIENTS)
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(coefficients)), gradient
        )
        coefficients -= step / max(np.abs(features @ step).max() / 4, 1)
    return tuple(coefficients.tolist())
