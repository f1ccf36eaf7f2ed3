"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded counts.

With ``D`` the discount for a count, and ``G`` the total discount mass of a context::

    P(w | u v) = G(u v) / c(u v .) * ((c(u v w) - D) / G(u v) + P(w | v))
    P(w | v)   = (N(. v w) - D + G(v) * P(w)) / N(. v .)

``N`` is the continuation count: the number of distinct words seen at a dot. Trigrams are sharded by their last two
words and stored with their context statistics. A shard can therefore derive ``N(. v w)`` and apply the next word's
backoff weight ``G(v w) / c(v w .)`` in advance, so scoring joins each word of a document to a single shard.

The vocabulary is unbounded. Only frequent words are broadcast, along with a Bloom filter of the rare ones. A word that
matches the filter is *pending*: its trigrams are deferred until a join with the rare-word table resolves it to an id or
to the unknown token. Either way, each trigram of a text is sent to its shard once.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    explode,
    expr,
    floor,
    from_json,
    get,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm import packed
from ledgerloom.llm.documents import select_id_and_text, evaluate_once, map_texts
from ledgerloom.llm.packed import BLOCK_SCHEMA, ShardBlock, ShardRouter
from ledgerloom.llm.word_index import WordBloomFilter, WordIndex
from ledgerloom.llm.words import GOLDEN_RATIO, Words, count_words
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.ordered import with_rank
from ledgerloom.plans.scratch import (
    StagedFrame,
    materialize,
    releasing_shuffles,
    stage,
    stage_in_isolated_scope,
)
from ledgerloom.plans.workers import coalesce_batches, map_batches
from ledgerloom.session import get_shuffle_partitions

_UNKNOWN, _START, _END, _PENDING, _FIRST_WORD = range(5)
# Three word ids of this width fit in one 64-bit key. N-grams with a wider id are hashed.
_ID_BITS = 21
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# Block kinds and their columns, in the order a shard reads them. ``n1``, ``n2`` and ``n3`` count the words that follow
# a context once, twice and three or more times.
_TRIGRAMS = 0  # v, w, u, count, and n1, n2, n3 of (u v)
_CONTEXTS = 1  # u, v, total, n1, n2, n3; only contexts that cannot be derived from the shard's trigrams
_COUNT_OF_COUNTS = 2  # a count from 1 to 4, and the number of trigrams with that count
_REQUESTS = 3  # doc_id, u, v, w
_RARE_REQUESTS = 4  # doc_id, u, v, w, copies, and the statistics of a rare v and w
# Per word: the number of bigrams starting with it whose ``N`` is 1, 2 or any value, then ``N(. v .)`` and ``N(. w)``.
_STATISTICS = ("once", "twice", "following", "total", "preceding")
_NEIGHBOUR_OFFSETS = {"second_before": -2, "before": -1, "after": 1, "second_after": 2}
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Log probabilities are summed as fixed-point integers in this unit, so that results do not depend on partitioning.
_LOG_UNIT = 2.0**-20
_NULL_ID_SENTINEL = -(2**63)
_SKEW_SAMPLE_FRACTION = 0.01
_OCCURRENCES_PER_BATCH = 1 << 17
# Low-cardinality aggregations need only a few shards.
_AGGREGATION_ROUTER = ShardRouter(32)
# Scores for doc ids that differ only in this many low bits go to the same shard, which improves compression.
_NEIGHBOUR_BITS = 8


class _Vocabulary(NamedTuple):
    """The broadcast part of the vocabulary, available to tasks without a join."""

    frequent: WordIndex
    rare: WordBloomFilter | None


class _LowerOrderStats(NamedTuple):
    """Discounts indexed by count (0 to 3), vocabulary-wide totals, and the ``_STATISTICS`` of frequent words."""

    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    unigram_discounts: np.ndarray
    uniform_share: float
    bigrams: int
    unknown_words: int
    frequent: np.ndarray

    def terms(
        self, statistics: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``G(v)``, ``N(. v .)`` and ``P(w)``. If ``v`` starts no bigram, back off fully to ``P(w)``."""
        once, twice, following, total, preceding = statistics
        discount_mass = self.bigram_discounts[1:] @ [
            once,
            twice,
            following - once - twice,
        ]
        discounted = preceding - self.unigram_discounts[np.minimum(preceding, 3)]
        return (
            np.where(total, discount_mass, 1),
            total.clip(1),
            (discounted + self.uniform_share) / (self.bigrams or 1),
        )


@dataclass(frozen=True)
class TrigramModel:
    """A trained model: staged count shards and rare words (if any), plus broadcast vocabulary and lower-order stats."""

    counts: DataFrame
    router: ShardRouter
    vocabulary: Broadcast
    lower_orders: Broadcast
    rare_words: StagedFrame | None


def train(
    reference_docs: DataFrame,
    broadcast_words: int = 1 << 18,
    shard_words: int = 500_000,
    fan_out: int = packed.FAN_OUT,
) -> TrigramModel:
    """Train a trigram model on the lower-cased words of all rows, treating each document as one sequence.

    The vocabulary is all words that occur at least twice. The others map to a single unknown token and share its
    probability. With no text, the model is uniform. Up to ``broadcast_words`` words are broadcast and the rest are
    joined, which affects performance but not the model. Each shard covers about ``shard_words`` words and must fit in
    a task's memory. ``fan_out`` configures the ``ShardRouter``.
    """
    spark = reference_docs.sparkSession
    texts = select_id_and_text(reference_docs).fillna({"doc_id": _NULL_ID_SENTINEL})
    with releasing_shuffles(spark):
        words = stage(
            count_words(texts), total=F.sum("count"), known=count_if(col("count") > 1)
        )
        frequent, min_count = _select_frequent_words(words.frame, broadcast_words)
        known, first_rare_id, rare = (
            words.metrics["known"] or 0,
            len(frequent) + _FIRST_WORD,
            None,
        )
        if known > len(frequent):
            ranked = with_rank(
                words.frame.where((col("count") > 1) & (col("count") < min_count)),
                ["word"],
            )
            rare = ranked.select("word", (col("rank") + first_rare_id).alias("id"))
        words.discard()
        vocabulary = spark.sparkContext.broadcast(
            _Vocabulary(WordIndex(frequent), rare and WordBloomFilter.of(rare))
        )
        router = ShardRouter(
            max(
                (words.metrics["total"] or 0) // shard_words,
                get_shuffle_partitions(spark),
            ),
            fan_out,
        )
        counts = stage_in_isolated_scope(
            lambda: _count_trigrams(texts, vocabulary, rare, router)
        ).frame
        statistics = stage(_compute_word_statistics(counts, router))
        lower_orders = _estimate_lower_orders(
            counts, statistics.frame, first_rare_id, known, words.rows - known + 1
        )
        if rare:
            rare = stage(
                rare.frame.join(
                    statistics.frame.select("id", *_STATISTICS).hint("merge"), "id"
                )
            )
            ranked.discard()
        statistics.discard()
    return TrigramModel(
        counts, router, vocabulary, spark.sparkContext.broadcast(lower_orders), rare
    )


def compute_perplexities(
    docs: DataFrame, model: TrigramModel, passes: int = 3
) -> DataFrame:
    """Compute ``perplexity`` per ``doc_id`` over its words and end token; null if the text is null or has no words.

    Rows with the same id, including null, are aggregated, so repeating a row does not change its perplexity. Each of
    the ``passes`` scans the texts and joins them to a subset of the shards, which reduces peak shuffle storage.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).fillna({"doc_id": _NULL_ID_SENTINEL})
    with releasing_shuffles(spark):
        replicas = _estimate_shard_replicas(texts, model)
        occurrences = model.rare_words and _materialize_occurrences(
            texts, model.vocabulary, model.rare_words
        )
        sums = [
            materialize(_join_shards(texts, occurrences, model, replicas, i, passes))
            for i in range(passes)
        ]
    if occurrences:
        occurrences.discard()
    totals = reduce(DataFrame.unionByName, sums)
    perplexity = when(
        F.sum("words") > 0,
        exp(F.sum("cost") * _LOG_UNIT / F.sum(col("words") + col("ends"))),
    )
    return totals.groupBy(nullif("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id")).agg(
        perplexity.alias("perplexity")
    )


def discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen 1, 2, 3 and 4 times."""
    if all(count_of_counts):
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


class _Shard:
    """Sorted lookup tables that map one shard's trigrams and contexts to their probability terms."""

    def __init__(
        self,
        trigrams: list[np.ndarray],
        contexts: list[np.ndarray],
        lower: _LowerOrderStats,
    ):
        self._lower = lower
        self._frequent_terms = lower.terms(lower.frequent)
        v, w, u, count, *followers = trigrams
        discount = lower.trigram_discounts
        self._shares = _build_lookup_table(
            _ngram_key(v, w, u),
            (count - discount[np.minimum(count, 3)]) / (discount[1:] @ followers),
        )
        bigram_keys, preceding = np.unique(_ngram_key(v, w), return_counts=True)
        self._continuations = _build_lookup_table(
            bigram_keys, preceding - lower.bigram_discounts[np.minimum(preceding, 3)]
        )
        u, v, total, *followers = contexts
        self._log_backoffs = _build_lookup_table(
            _ngram_key(u, v), np.log(discount[1:] @ followers / total)
        )

    def log_terms(
        self,
        u: np.ndarray,
        v: np.ndarray,
        w: np.ndarray,
        statistics: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Return one term per trigram. The terms of a whole document sum to its log probability.

        For trigrams that contain rare words, the caller must supply those words' ``statistics``.
        """
        lower = self._lower
        bigram_keys = _ngram_key(v, w)
        word_ids = (v, v, w)
        terms = [
            column.take(ids, mode="clip")
            for column, ids in zip(self._frequent_terms, word_ids)
        ]
        if statistics:
            terms = np.where(
                np.array(word_ids) < lower.frequent.shape[1],
                terms,
                lower.terms(statistics),
            )
        discount_mass, total, unigram_prob = terms
        continuation = _find(self._continuations, bigram_keys)
        bigram_prob = (continuation + discount_mass * unigram_prob) / total
        trigram_term = np.where(
            w == _START, 1, _find(self._shares, _ngram_key(v, w, u)) + bigram_prob
        )
        # Any bigram seen inside a text is a context. If it is not stored, no word followed it more than once.
        default_backoff = ((continuation > 0) & (w != _END)) * math.log(
            lower.trigram_discounts[1]
        )
        return (
            np.log(trigram_term)
            + _find(self._log_backoffs, bigram_keys, default_backoff)
            - (w == _UNKNOWN) * math.log(lower.unknown_words)
        )


def _select_frequent_words(words: DataFrame, limit: int) -> tuple[pa.Array, float]:
    """Return the words to broadcast and their minimum count. Words tied across the limit are all joined instead.

    The collected histogram is small: there are fewer than ``sqrt(2 * total words)`` distinct counts.
    """
    min_count, running_total = math.inf, 0
    for count, num_words in sorted(
        words.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if count == 1 or (running_total := running_total + num_words) > limit:
            break
        min_count = count
    frequent = (
        words.where(col("count") >= min_count)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return frequent["word"].combine_chunks().cast(pa.large_string()), min_count


def _encode_with_boundaries(
    words: Words, vocabulary: _Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word id of every token, adding start and end tokens around each text."""
    ids = vocabulary.frequent.find(words.values) + _FIRST_WORD
    unmatched = np.flatnonzero(ids < _FIRST_WORD)
    ids[unmatched] = _UNKNOWN
    if vocabulary.rare:
        ids[unmatched[vocabulary.rare.passes(words.values.take(unmatched))]] = _PENDING
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    padded_ids = np.full(offsets[-1], _START)
    (
        padded_ids[np.arange(len(ids)) + 2 * words.rows + 1],
        padded_ids[offsets[1:] - 1],
    ) = (ids, _END)
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), padded_ids


def _extract_trigrams(
    texts: pa.Array, vocabulary: _Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the row index and trigram ids ``u``, ``v``, ``w`` for every token, with rare words still pending."""
    row, w = _encode_with_boundaries(Words.of(pc.utf8_lower(texts)), vocabulary)
    v = np.where(w == _START, _START, np.roll(w, 1))
    u = np.where(v == _START, _START, np.roll(v, 1))
    return row, u, v, w


def _is_resolved(*ids: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (column != _PENDING for column in ids))


def _lookup_rare_words(
    texts: DataFrame, vocabulary: Broadcast, rare: StagedFrame
) -> DataFrame:
    """Return a row per pending word occurrence: ``doc_id``, neighbour ids and ``rare`` columns (zero if unmatched).

    ``version`` (the text hash) and ``place`` (the token position) are null unless a neighbour is also pending.
    """

    def extract_pending(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(pc.utf8_lower(batch["text"]))
        row, ids = _encode_with_boundaries(words, vocabulary.value)
        positions = np.flatnonzero(ids == _PENDING)
        row, offsets = row[positions], np.searchsorted(row, np.arange(len(batch) + 1))
        start, end = offsets[row], offsets[row + 1] - 1
        neighbours = {
            name: ids[np.clip(positions + offset, start, end)]
            for name, offset in _NEIGHBOUR_OFFSETS.items()
        }
        is_isolated = _is_resolved(*neighbours.values())
        columns = {
            "word": words.values.take(positions - 2 * row - 1).cast(pa.string()),
            "doc_id": batch["doc_id"].take(row),
        }
        location = {
            "version": batch["version"].to_numpy()[row],
            "place": positions - start,
        }
        columns |= {
            name: pa.array(values, mask=is_isolated)
            for name, values in location.items()
        }
        return pa.record_batch(columns | neighbours)

    def get_pending(df: DataFrame) -> DataFrame:
        bigint_fields = ", ".join(
            f"{name} bigint"
            for name in ("doc_id", "version", "place", *_NEIGHBOUR_OFFSETS)
        )
        return map_texts(
            df.withColumn("version", xxhash64("text")),
            extract_pending,
            f"word string, {bigint_fields}",
        )

    joined = lookup(
        get_pending(texts),
        rare,
        ["word"],
        keys=get_pending(texts.sample(_SKEW_SAMPLE_FRACTION, seed=0)),
    )
    return joined.drop("word").fillna(0, rare.frame.drop("word").columns)


def _link_occurrences(found: DataFrame) -> DataFrame:
    """Resolve each occurrence's pending predecessors, and add the adjacent one's statistics and a ``copies`` count.

    Occurrences with no pending neighbour need no linking and skip the shuffle.
    """
    fields = found.drop("doc_id", "version", "place").columns
    context_stats = [name for name in _STATISTICS[:-1] if name in fields]

    def link_all(occurrences: Column) -> Column:
        def link(current: Column, index: Column) -> Column:
            is_adjacent = current["before"] == _PENDING
            lag1 = when(is_adjacent, get(occurrences, index - 1))
            lag2 = when(
                current["second_before"] == _PENDING,
                get(occurrences, index - 1 - is_adjacent.cast("int")),
            )
            values = {name: current[name] for name in fields} | {
                f"{name}_before": lag1[name] for name in context_stats
            }
            for name, neighbour in (("before", lag1), ("second_before", lag2)):
                values[name] = coalesce(neighbour["id"], current[name])
            return struct(*(value.alias(name) for name, value in values.items()))

        return transform(occurrences, link)

    linked = (
        found.where(col("place").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            collect_set(struct("place", *fields)).alias("finds"),
            F.count("*").alias("rows"),
        )
        .select(
            "doc_id",
            expr("rows div size(finds)").alias("copies"),
            inline(evaluate_once(sort_array("finds"), link_all)),
        )
    )
    isolated = found.where(col("place").isNull()).select(
        "doc_id", lit(1).alias("copies"), *fields
    )
    return linked.unionByName(isolated, allowMissingColumns=True).fillna(0)


def _materialize_occurrences(
    texts: DataFrame, vocabulary: Broadcast, rare: StagedFrame
) -> StagedFrame:
    """Stage the linked occurrences of all texts as one row of packed columns per batch."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _OCCURRENCES_PER_BATCH):
            columns = [
                [packed.pack(column.to_numpy())]
                for column in batch.sort_by("doc_id").columns
            ]
            yield pa.record_batch(columns, batch.column_names)

    def build_packed_occurrences() -> DataFrame:
        occurrences = _link_occurrences(
            materialize(_lookup_rare_words(texts, vocabulary, rare))
        )
        return map_batches(
            occurrences,
            pack_batches,
            ", ".join(f"{name} binary" for name in occurrences.columns),
        )

    return stage_in_isolated_scope(build_packed_occurrences)


def _resolve_rare_trigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield the deferred trigrams for each batch of occurrences. Each is emitted once, by its last pending word.

    The columns are ``doc_id``, ``u``, ``v``, ``w``, ``copies``, and the word statistics if present.
    """
    for packed_row in (row for batch in batches for row in batch.to_pylist()):
        occurrences = {
            name: packed.unpack(column) for name, column in packed_row.items()
        }
        window = [
            occurrences[name]
            for name in ("second_before", "before", "id", "after", "second_after")
        ]
        # An occurrence ends one trigram, is the middle of the next and, unless the text ends, starts a third.
        columns = [
            [occurrences["doc_id"]] * 3,
            window[:3],
            window[1:4],
            window[2:],
            [occurrences["copies"]] * 3,
        ]
        if "preceding" in occurrences:
            zeros = np.zeros_like(occurrences["id"])
            columns += [
                [occurrences[f"{name}_before"], occurrences[name], zeros]
                for name in _STATISTICS[:-1]
            ]
            columns.append([occurrences["preceding"], zeros, zeros])
        v, w = map(np.column_stack, columns[2:4])
        valid_indices = np.flatnonzero(_is_resolved(v, w) & (v != _END))
        yield [np.column_stack(arrays).take(valid_indices) for arrays in columns]


def _count_trigrams(
    texts: DataFrame,
    vocabulary: Broadcast,
    rare: StagedFrame | None,
    router: ShardRouter,
) -> DataFrame:
    """Aggregate trigram counts sharded by context, then route each trigram to the shard of its last two words."""

    def sum_counts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
        _, *columns = packed.sum_by_key(
            ([_ngram_key(*part[:3]), *part] for part in parts), labels=3
        )
        return [column[columns[-1] != 0] for column in columns]

    def route_by_context(*columns: np.ndarray) -> pa.RecordBatch:
        u, v, w, counts = sum_counts([columns])
        return router.address(router.shard_of(_ngram_key(u, v)), [u, v, w, counts])

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, u, v, w = _extract_trigrams(batch["text"], vocabulary.value)
        return route_by_context(
            u, v, w, ((w != _START) & _is_resolved(u, v, w)).astype(np.int64)
        )

    def count_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            route_by_context(*columns)
            for _, *columns in _resolve_rare_trigrams(batches)
        )

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in packed.received(batches):
            u, v, w, counts = sum_counts(block.columns for block in blocks)
            if not len(counts):
                continue
            order = np.argsort(_ngram_key(u, v), kind="stable")
            u, v, w, counts = u[order], v[order], w[order], counts[order]
            group_starts = np.flatnonzero(
                np.diff(u, prepend=-1) | np.diff(v, prepend=-1)
            )
            followers = [
                np.add.reduceat(np.minimum(counts, 3) == k, group_starts)
                for k in (1, 2, 3)
            ]
            context_stats = [
                np.repeat(column, np.diff(group_starts, append=len(counts)))
                for column in followers
            ]
            yield router.address(
                router.shard_of(_ngram_key(v, w)),
                [v, w, u, counts, *context_stats],
                _TRIGRAMS,
            )
            u = u[group_starts]
            v = v[group_starts]
            totals = np.add.reduceat(counts, group_starts)
            context_shards = router.shard_of(_ngram_key(u, v))
            is_derivable = (followers[0] == totals) & (v != _START)
            yield router.address(
                np.where(is_derivable, -1, context_shards),
                [u, v, totals, *followers],
                _CONTEXTS,
            )
            yield router.address(
                np.full(4, context_shards[0] % _AGGREGATION_ROUTER.shards),
                [np.arange(1, 5), _count_of_counts(counts)],
                _COUNT_OF_COUNTS,
            )

    partial_counts = map_texts(texts.select("text"), count_batch, BLOCK_SCHEMA)
    if rare:
        partial_counts = partial_counts.unionByName(
            map_batches(
                _materialize_occurrences(texts, vocabulary, rare).frame,
                count_rare,
                BLOCK_SCHEMA,
            )
        )
    by_context = packed.shuffle_by_shard(router.relay(partial_counts))
    return router.relay(map_batches(by_context, aggregate_shards, BLOCK_SCHEMA))


def _sum_blocks(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum blocks by a small integer key and collect them into an array with a row per value and a column per key."""

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_blocks in packed.received(batches):
            sums = packed.sum_by_key(block.columns for block in shard_blocks)
            yield pa.record_batch({"columns": [list(map(packed.pack, sums))]})

    table = np.zeros(shape, dtype=np.int64)
    for (columns,) in map_batches(
        packed.shuffle_by_shard(blocks), aggregate_shards, "columns array<binary>"
    ).collect():
        keys, *values = map(packed.unpack, columns)
        table[:, keys] += values
    return table


def _compute_word_statistics(counts: DataFrame, router: ShardRouter) -> DataFrame:
    """Compute, per word ``id``, statistics of the bigrams starting with it and the number of bigrams ending with it."""
    names = [
        "id",
        "once",
        "twice",
        "thrice",
        "four_times",
        "following",
        "total",
        "preceding",
    ]

    def compute_partial_stats(blocks: Iterator[ShardBlock]) -> pa.RecordBatch:
        bigrams = ([_ngram_key(v, w), v, w, np.ones_like(v)] for _, _, (v, w) in blocks)
        _, v, w, preceding = packed.sum_by_key(bigrams, labels=2)
        word_ids, inverse = np.unique(np.concatenate([v, w]), return_inverse=True)
        (v, w), size = np.split(inverse, 2), len(word_ids)
        count_of_counts = [
            np.bincount(v[preceding == k], minlength=size) for k in (1, 2, 3, 4)
        ]
        totals = np.bincount(v, preceding, size).astype(np.int64)
        columns = [
            *count_of_counts,
            np.bincount(v, minlength=size),
            totals,
            np.bincount(w, minlength=size),
        ]
        return router.address(router.shard_of(word_ids), [word_ids, *columns])

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in packed.received(batches):
            yield pa.record_batch(
                packed.sum_by_key(block.columns for block in blocks), names
            )

    suffixes = packed.shuffle_by_shard(
        counts.where(col("kind") == _TRIGRAMS).withColumn(
            "columns", F.slice("columns", 1, 2)
        )
    )
    partial_stats = router.relay(
        map_batches(
            suffixes,
            lambda batches: map(compute_partial_stats, packed.received(batches)),
            BLOCK_SCHEMA,
        )
    )
    return map_batches(
        packed.shuffle_by_shard(partial_stats),
        aggregate_shards,
        ", ".join(f"{name} bigint" for name in names),
    )


def _estimate_lower_orders(
    counts: DataFrame,
    statistics: DataFrame,
    first_rare_id: int,
    known: int,
    unknown_words: int,
) -> _LowerOrderStats:
    """Estimate discounts from the ``statistics`` of all words, and collect the statistics of frequent words."""
    histograms = [*map(F.sum, ("once", "twice", "thrice", "four_times"))]
    histograms += [count_if(col("preceding") == k) for k in (1, 2, 3, 4)]
    totals = statistics.agg(
        *histograms, count_if(col("preceding") > 2), F.sum("preceding")
    ).first()
    *histograms, n3_plus, bigrams = (value or 0 for value in totals)
    trigram_histogram = _sum_blocks(
        counts.where(col("kind") == _COUNT_OF_COUNTS), (1, 5)
    )[0, 1:]
    discounts_by_order = [
        discounts(histogram)
        for histogram in (trigram_histogram, histograms[:4], histograms[4:])
    ]
    # The unknown and end tokens are the only special tokens that are ever predicted.
    uniform_share = (discounts_by_order[2][1:] @ [*histograms[4:6], n3_plus] or 1) / (
        known + 2
    )
    collected = (
        statistics.where(col("id") < first_rare_id).select("id", *_STATISTICS).toArrow()
    )
    frequent_stats = np.zeros((len(_STATISTICS), first_rare_id), dtype=np.int64)
    frequent_stats[:, collected["id"].to_numpy()] = [
        collected[name].to_numpy() for name in _STATISTICS
    ]
    downcast_stats = frequent_stats.astype(np.min_scalar_type(frequent_stats.max()))
    return _LowerOrderStats(
        *discounts_by_order, uniform_share, bigrams, unknown_words, downcast_stats
    )


def _estimate_shard_replicas(texts: DataFrame, model: TrigramModel) -> dict[int, int]:
    """Return a replica count for each hot shard, one whose sampled load is at least twice the average task's."""

    def count_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
        v, w = (
            np.where(ids == _PENDING, _UNKNOWN, ids)
            for ids in _extract_trigrams(batch["text"], vocabulary.value)[2:]
        )
        return pa.record_batch(
            list(np.unique(router.shard_of(_ngram_key(v, w)), return_counts=True)),
            ["shard", "words"],
        )

    vocabulary = model.vocabulary
    router = model.router
    sampled = map_texts(
        texts.sample(_SKEW_SAMPLE_FRACTION, seed=0),
        count_requests,
        "shard bigint, words bigint",
    )
    loads = stage(
        sampled.groupBy("shard").agg(F.sum("words").alias("words")),
        total=F.sum("words"),
    )
    num_replicas = floor(
        col("words")
        / (loads.metrics["total"] or 1)
        * get_shuffle_partitions(texts.sparkSession)
    )
    return dict(
        loads.frame.where(num_replicas > 1).select("shard", num_replicas).collect()
    )


def _join_shards(
    texts: DataFrame,
    occurrences: StagedFrame | None,
    model: TrigramModel,
    replicas: dict[int, int],
    pass_index: int,
    passes: int,
) -> DataFrame:
    """Score texts against the shards of one pass, returning partial ``cost``, ``words`` and ``ends`` per document."""
    vocabulary = model.vocabulary
    lower_orders = model.lower_orders
    router = model.router
    # Extra replicas of hot shards are numbered after the primary shards.
    replica_offsets = list(
        accumulate((count - 1 for count in replicas.values()), initial=router.shards)
    )
    replica_ids = {
        shard: [shard, *range(*bounds)]
        for shard, bounds in zip(replicas, pairwise(replica_offsets))
    }
    request_router = ShardRouter(replica_offsets[-1], router.fan_out)
    score_router = ShardRouter(
        get_shuffle_partitions(texts.sparkSession), router.fan_out
    )

    def route_requests(requests: list[np.ndarray], kind: int) -> pa.RecordBatch:
        shards = router.shard_of(_ngram_key(*requests[2:4]))
        partition_id = TaskContext.get().partitionId()
        shifts = [
            (shard, ids[partition_id % len(ids)] - shard)
            for shard, ids in replica_ids.items()
        ]
        targets = shards + _find(
            _build_lookup_table(*np.array(shifts, dtype=np.int64).reshape(-1, 2).T),
            shards,
        )
        should_send = (shards % passes == pass_index) & _is_resolved(*requests[1:4])
        return request_router.address(
            np.where(should_send, targets, -1), requests, kind
        )

    def build_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, u, v, w = _extract_trigrams(batch["text"], vocabulary.value)
        return route_requests([batch["doc_id"].to_numpy()[row], u, v, w], _REQUESTS)

    def build_rare_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            route_requests(requests, _RARE_REQUESTS)
            for requests in _resolve_rare_trigrams(batches)
        )

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in packed.received(batches):
            for sums in _score_shard_requests(blocks, lower_orders.value):
                yield score_router.address(
                    score_router.shard_of(sums[0] >> _NEIGHBOUR_BITS), sums
                )

    def aggregate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in packed.received(batches):
            sums = packed.sum_by_key(block.columns for block in blocks)
            yield pa.record_batch(sums, ["doc_id", "cost", "words", "ends"])

    replica_ids_col = from_json(
        lit(json.dumps(replica_ids)), "map<string, array<bigint>>"
    )[col("shard").cast("string")]
    count_blocks = model.counts.where(
        (col("kind") != _COUNT_OF_COUNTS) & (col("shard") % passes == pass_index)
    )
    replicated = count_blocks.withColumn(
        "shard", explode(coalesce(replica_ids_col, array("shard")))
    )
    request_blocks = map_texts(texts, build_requests, BLOCK_SCHEMA)
    if occurrences:
        request_blocks = request_blocks.unionByName(
            map_batches(occurrences.frame, build_rare_requests, BLOCK_SCHEMA)
        )
    joined = packed.shuffle_by_shard(
        replicated.unionByName(request_router.relay(request_blocks))
    )
    score_blocks = packed.shuffle_by_shard(
        score_router.relay(map_batches(joined, score_requests, BLOCK_SCHEMA))
    )
    return map_batches(
        score_blocks,
        aggregate_scores,
        "doc_id bigint, cost bigint, words bigint, ends bigint",
    )


def _score_shard_requests(
    blocks: Iterator[ShardBlock], lower_orders: _LowerOrderStats
) -> Iterator[list[np.ndarray]]:
    """Load one shard into memory, then stream its requests, yielding per-document sums for each block."""
    shard_data = {
        _TRIGRAMS: [np.zeros(0, np.int64)] * 7,
        _CONTEXTS: [np.zeros(0, np.int64)] * 6,
    }
    shard = None
    for kind, group in groupby(blocks, attrgetter("kind")):
        if kind in (_TRIGRAMS, _CONTEXTS):
            shard_data[kind] = packed.concat_parts(block.columns for block in group)
            continue
        shard = shard or _Shard(
            shard_data.pop(_TRIGRAMS), shard_data.pop(_CONTEXTS), lower_orders
        )
        for _, _, (doc_id, u, v, w, *extra_columns) in group:
            # Lookups are faster when the probe keys are sorted.
            order = np.argsort(_ngram_key(v, w, u))
            u, v, w = u[order], v[order], w[order]
            weight, *statistics = [column[order] for column in extra_columns] or [1]
            costs = np.rint(-shard.log_terms(u, v, w, statistics) / _LOG_UNIT)
            values = costs, (w != _START) & (w != _END), w == _END
            yield packed.sum_by_key(
                [
                    [
                        doc_id[order],
                        *(column.astype(np.int64) * weight for column in values),
                    ]
                ]
            )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _ngram_key(*ids: np.ndarray) -> np.ndarray:
    """Bit-pack the ids into one key, or hash them if too wide. Hashes are negative, so never match a packed key."""
    keys = sum(
        column << _ID_BITS * position for position, column in enumerate(reversed(ids))
    )
    overflow_indices = np.flatnonzero(reduce(np.bitwise_or, ids) >= 1 << _ID_BITS)
    hashes = np.zeros(len(overflow_indices), dtype=np.uint64)
    for column in ids:
        hashes += column[overflow_indices].astype(np.uint64) + np.uint64(GOLDEN_RATIO)
        for shift, factor in _SPLITMIX_STEPS:
            hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    keys[overflow_indices] = (hashes | np.uint64(1 << 63)).view(np.int64)
    return keys


def _build_lookup_table(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0)


def _find(
    table: tuple[np.ndarray, np.ndarray],
    probe_keys: np.ndarray,
    default: np.ndarray | int = 0,
) -> np.ndarray:
    """Look up each probe key by binary search, returning ``default`` for missing keys."""
    keys, values = table
    indices = np.searchsorted(keys, probe_keys)
    return np.where(keys[indices] == probe_keys, values[indices], default)
