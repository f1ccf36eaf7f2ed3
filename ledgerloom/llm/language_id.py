"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability for every piece (Kudo, "Subword regularization", 2018). The likelihood of a word
is the sum over all its segmentations, computed with the forward algorithm, and that of a text is the product over its
words. Training is expectation maximisation with forward-backward counts over the distinct words of each language.

Only lower-cased runs of letters are scored, since digits and punctuation say little about a language. Single bytes are
also pieces (byte fallback), so that any script can be segmented.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.llm.documents import select_id_and_text, map_texts
from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import RaggedArray, Words, count_words, enumerate_runs
from ledgerloom.plans.scratch import stage
from ledgerloom.plans.workers import map_batches

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"

# Longer runs of letters are split into several words to bound the lattice depth.
_LETTER_RUN_PATTERN = r"\p{L}[\p{L}\p{M}]{0,63}"
_LETTER_RUN_REGEX = regex.compile(_LETTER_RUN_PATTERN)
_WORDS_PER_LATTICE = 10_000
# Total smoothing pseudo-count added to each language, distributed by piece frequency across all languages.
_SHARED_PIECES = 1000


class Vocabulary:
    """A byte-level trie of subword pieces, in which a space marks the start of a word."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        arcs = sorted(
            (node_ids[prefix[:-1]] * 256 + prefix[-1], node_ids[prefix])
            for prefix in prefixes[1:]
        )
        self._arcs, self._targets = np.array(arcs).T.copy()
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def occurrences(self, words: RaggedArray) -> tuple[np.ndarray, ...]:
        """Return the first byte offset, last byte offset and piece id of every piece match within a word."""
        word_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
        first = last = np.arange(len(words.values))
        node, matches = np.zeros_like(first), []
        while len(first):
            arc_keys = node * 256 + words.values[last]
            arc = np.minimum(np.searchsorted(self._arcs, arc_keys), len(self._arcs) - 1)
            exists = self._arcs[arc] == arc_keys
            node = self._targets[arc]
            is_piece = exists & (self._piece_at[node] >= 0)
            matches.append(
                (first[is_piece], last[is_piece], self._piece_at[node[is_piece]])
            )
            can_extend = exists & (last + 1 < word_end[first])
            first = first[can_extend]
            last = last[can_extend] + 1
            node = node[can_extend]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice for one or more words, with a node per byte boundary and an edge per piece."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        word_bytes = RaggedArray.of_bytes(pa.array([f" {word}" for word in words]))
        word_indices, positions = enumerate_runs(np.diff(word_bytes.offsets))
        first, last, self.pieces = vocabulary.occurrences(word_bytes)
        self.words = word_indices[first]
        self._sources, self._targets = first + self.words, last + self.words + 1
        self._first_places = positions[first].astype(np.int16)
        self._last_places = positions[last].astype(np.int16)
        self._initial = word_bytes.offsets[:-1] + np.arange(len(words))
        self._final = word_bytes.offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, given a log weight (or a row of them) per edge."""
        return self._forward(weights)[self._final]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each edge with the forward-backward algorithm."""
        forward = self._forward(weights)
        backward = self._sweep(
            self._targets, self._sources, -self._first_places, self._final, weights
        )
        return np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._final][self.words]
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._sources, self._targets, self._last_places, self._initial, weights
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        turns: np.ndarray,
        start_nodes: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp all paths from ``start_nodes``. Each step, in ``turns`` order, finalises one node per word."""
        log_sums = np.full((self._final[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        order = np.lexsort((targets, turns))
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(turns[order])) + 1, len(order)]
        ):
            edges = order[start:end]
            offsets = np.flatnonzero(np.diff(targets[edges], prepend=-1))
            log_sums[targets[edges[offsets]]] = np.logaddexp.reduceat(
                log_sums[sources[edges]] + weights[edges], offsets
            )
        return log_sums


@lru_cache(maxsize=1)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Load the non-special pieces of a SentencePiece model. Its scores and segmentation algorithm are not used."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return Vocabulary(
        [
            model.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in piece_ids
        ]
    )


@dataclass(frozen=True)
class LanguageModels:
    """A log prior and a row of piece log probabilities for each language, in alphabetical order."""

    model_file: str
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with a row per text and a column per language. Texts with no letters get zeros."""
        words = Words.of(pc.utf8_lower(texts))
        (encoded_scores, indices), rows = (
            self._word_scores.lookup(words.values),
            words.rows,
        )
        word_scores = (
            RaggedArray.of_bytes(encoded_scores)
            .values.view(np.float32)
            .reshape(-1, len(self.languages))
        )
        return np.column_stack(
            [np.bincount(rows, column[indices], len(texts)) for column in word_scores.T]
        )

    @cached_property
    def _word_scores(self) -> WordCache:
        return WordCache(
            lambda words: map(
                np.ndarray.tobytes, self._score_words(words).astype(np.float32)
            )
        )

    def _score_words(self, words: list[str]) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        runs = (
            (index, run)
            for index, word in enumerate(words)
            for run in _LETTER_RUN_REGEX.findall(word)
        )
        for batch in batched(runs, _WORDS_PER_LATTICE):
            word_indices, letter_runs = map(list, zip(*batch))
            lattice = Lattice(letter_runs, load_vocabulary(self.model_file))
            np.add.at(
                scores,
                word_indices,
                lattice.log_likelihoods(self.log_probabilities.T[lattice.pieces]),
            )
        return scores


def train(
    docs: DataFrame, model_file: str, iterations: int = 3, max_languages: int = 500
) -> LanguageModels:
    """Train on the ``text`` of all rows with a non-null ``lang``. Rows are not deduplicated.

    The models take eight bytes per language and piece. Raises ``ValueError`` if there are over ``max_languages``.
    """
    labelled = select_id_and_text(docs, col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = sorted(doc_counts)
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )

    words = stage(count_words(labelled, "lang", pattern=_LETTER_RUN_PATTERN))
    counts = np.zeros((len(languages), len(load_vocabulary(model_file).pieces)))
    for _ in range(iterations):
        models = LanguageModels(
            model_file, languages, log_priors, _smoothed_log_probs(counts)
        )
        counts = _expected_counts(words.frame, models)
    words.discard()
    return LanguageModels(
        model_file, languages, log_priors, _smoothed_log_probs(counts)
    )


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior probability ``score``.

    Ties are broken alphabetically. Null texts and texts with no letters get ``und`` with score 0, as do all texts if no
    languages were trained. Long texts are not truncated, rows with null or duplicate ids are scored like any other,
    extra columns are ignored, and empty input gives empty output.
    """
    if not models.languages:
        return select_id_and_text(docs).select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    # Broadcast a copy without the word cache; each worker builds its own.
    shared = docs.sparkSession.sparkContext.broadcast(replace(models))

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        log_likelihoods = shared.value.log_likelihoods(batch["text"])
        languages = np.array(shared.value.languages, object)
        has_letters = log_likelihoods[:, 0] < 0
        log_joint = log_likelihoods + shared.value.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = pa.array(
            np.where(has_letters, languages[log_joint.argmax(axis=1)], UNDETERMINED),
            pa.string(),
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": predictions,
                "score": posterior * has_letters,
            }
        )

    return map_texts(
        select_id_and_text(docs),
        predict,
        "doc_id bigint, lang_pred string, score double",
    )


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    pooled = counts.sum(axis=0) + 1
    smoothed = counts + _SHARED_PIECES * pooled / pooled.sum()
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _expected_counts(words: DataFrame, models: LanguageModels) -> np.ndarray:
    """Compute the expected count of each piece per language under the current models (the E-step)."""
    shared = words.sparkSession.sparkContext.broadcast(models)
    partial_counts = map_batches(
        words,
        partial(_count_pieces, shared),
        "language bigint, piece bigint, count double",
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    total = F.sum(col("count").cast("decimal(24, 6)")).cast("double").alias("count")
    summed = partial_counts.groupBy("language", "piece").agg(total).toArrow()
    shared.destroy()
    counts = np.zeros_like(models.log_probabilities)
    counts[summed["language"].to_numpy(), summed["piece"].to_numpy()] = summed[
        "count"
    ].to_numpy()
    return counts


def _count_pieces(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    models: LanguageModels = shared.value
    counts = np.zeros_like(models.log_probabilities)
    for batch in filter(len, batches):
        lattice = Lattice(batch["word"].to_pylist(), load_vocabulary(models.model_file))
        language = pc.index_in(batch["lang"], pa.array(models.languages)).to_numpy()
        indices = language[lattice.words], lattice.pieces
        edge_counts = (
            lattice.posteriors(models.log_probabilities[indices])
            * batch["count"].to_numpy()[lattice.words]
        )
        np.add.at(counts, indices, edge_counts)
    language, piece = np.nonzero(counts)
    yield pa.record_batch(
        {"language": language, "piece": piece, "count": counts[language, piece]}
    )
