"""Test sharded Kneser-Ney against an in-memory reference model, and filter thresholds against exact quantiles."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import kneser_ney, packed, perplexity_filter, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    make_edge_case_df,
    read_rows_by_doc_id,
    words_of,
)
from tests.support.compare import assert_same_rows


class ReferenceTrigramModel:
    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in words_of(text.lower()))
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown_words = len(word_counts) - len(self.known) + 1
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[order] = kneser_ney.discounts(
                [Counter(counts.values())[freq] for freq in (1, 2, 3, 4)]
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(w if w in self.known else "<unk>" for w in words_of(text.lower())),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        if not (counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        probs = [
            self.probability(g) / (self.unknown_words if g[2] == "<unk>" else 1)
            for g in self.trigrams(text)
        ]
        return math.exp(-sum(map(math.log, probs)) / len(probs))


def generate_zipf_text(rng):
    return " ".join(
        f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(1, 40))
    )


@pytest.mark.parametrize("fan_out", [packed.FAN_OUT, 3], ids=["direct", "relayed"])
def test_perplexities_match_reference_with_hot_bigram(spark, as_if_large, fan_out):
    rng = random.Random(2)
    train_texts, held_out_texts = (
        [generate_zipf_text(rng) for _ in range(size)] for size in (300, 40)
    )
    reference = ReferenceTrigramModel(train_texts)
    for context in [("<s>", "<s>"), ("w1", "w1"), ("w9", "w2"), ("w1", "</s>")]:
        assert sum(
            reference.probability((*context, w))
            for w in [*reference.known, "<unk>", "</s>"]
        ) == pytest.approx(1)

    model = kneser_ney.train(
        frame(spark, list(enumerate(train_texts))), shard_words=500, fan_out=fan_out
    )
    texts = [*train_texts[:20], *held_out_texts, *["w1 " * 100] * 600]
    docs = frame(spark, list(enumerate(texts)))
    assert max(kneser_ney._estimate_shard_replicas(docs, model).values()) > 4
    expected = {text: reference.perplexity(text) for text in set(texts)}
    actual = [
        row.perplexity
        for row in sorted(
            kneser_ney.compute_perplexities(docs, model, passes=2).collect()
        )
    ]
    assert actual == pytest.approx([expected[text] for text in texts], rel=1e-5)


def test_vocabulary_exceeding_broadcast_limit_is_not_truncated(spark):
    train_texts = [
        " ".join(f"w{i}" for i in range(start, start + 1000))
        for start in range(0, 263_000, 1000)
    ] * 2
    texts = ["w7 w8 w9", "w9 w262999", "never seen"]
    reference = ReferenceTrigramModel(train_texts)
    model = kneser_ney.train(frame(spark, list(enumerate(train_texts))))
    actual = sorted(
        kneser_ney.compute_perplexities(
            frame(spark, list(enumerate(texts))), model, passes=1
        ).collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-5
    )


def test_joined_words_with_64_bit_ids_match_reference(spark, as_if_large, monkeypatch):
    def with_large_ranks(*args):
        return original_with_rank(*args).select(
            "word", (col("rank") * 2**40).alias("rank")
        )

    original_with_rank = kneser_ney.with_rank
    rng = random.Random(3)
    monkeypatch.setattr(kneser_ney, "with_rank", with_large_ranks)
    rows = list(enumerate(generate_zipf_text(rng) for _ in range(340)))
    train_rows = rows[:300] + rows[:5]
    reference = ReferenceTrigramModel([text for _, text in train_rows])
    model = kneser_ney.train(
        frame(spark, train_rows), broadcast_words=3, shard_words=500, fan_out=4
    )
    actual = sorted(
        kneser_ney.compute_perplexities(
            frame(spark, rows + rows[290:310]), model, passes=2
        ).collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [reference.perplexity(text) for _, text in rows], rel=1e-5
    )


def test_each_trigram_with_rare_words_is_emitted_once(spark):
    rng = random.Random(4)
    texts = [generate_zipf_text(rng) for _ in range(100)]
    docs = frame(spark, list(enumerate(texts)))
    model = kneser_ney.train(docs, broadcast_words=8)
    _, *ids = kneser_ney._extract_trigrams(pa.array(texts), model.vocabulary.value)
    occurrences = kneser_ney._materialize_occurrences(
        docs, model.vocabulary, model.rare_words
    )
    _, _, _, _, counts, *_ = packed.concat_parts(
        kneser_ney._resolve_rare_trigrams(occurrences.frame.toArrow().to_batches())
    )
    assert set(counts) == {1}
    assert kneser_ney._is_resolved(*ids).sum() + len(counts) == sum(
        len(words_of(text)) + 2 for text in texts
    )


def test_bloom_filter_false_positives_are_scored_as_unknown(spark, monkeypatch):
    monkeypatch.setattr(
        kneser_ney.WordBloomFilter,
        "of",
        lambda _: kneser_ney.WordBloomFilter(np.array([-1])),
    )
    rng = random.Random(5)
    rows = list(enumerate(generate_zipf_text(rng) for _ in range(140)))
    reference = ReferenceTrigramModel([text for _, text in rows[:100]])
    model = kneser_ney.train(frame(spark, rows[:100]), broadcast_words=8)
    actual = sorted(
        kneser_ney.compute_perplexities(frame(spark, rows), model, passes=1).collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [reference.perplexity(text) for _, text in rows], rel=1e-5
    )


def test_contexts_derivable_from_trigrams_are_not_stored(spark):
    model = kneser_ney.train(
        frame(spark, list(enumerate(["a b c", "c b a", "b a b c"])))
    )
    context_rows = model.counts.where(col("kind") == kneser_ney._CONTEXTS).collect()
    # Only the start-of-text, "a b" and "b c" contexts are stored.
    assert sorted(
        total for row in context_rows for total in packed.unpack(row["columns"][2])
    ) == [2, 2, 3]


def test_sorted_values_are_delta_encoded():
    values = np.random.default_rng(0).integers(0, 4, 20_000).cumsum() - 1000
    assert packed.unpack(packed.pack(values)).tolist() == values.tolist()
    assert len(packed.pack(values)) < len(values) / 2


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert kneser_ney.discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2])
    assert kneser_ney.discounts([100, 0, 20, 10]) == pytest.approx([0, 0.5, 1, 1.5])
    assert kneser_ney.discounts([100, 1, 90, 10]) == pytest.approx([0, 0.5, 1, 1.5])


@pytest.mark.parametrize(
    "values", [[], [0], [255, 256, 0], [-1, 2**63 - 1, -(2**63)], range(300_000)]
)
def test_pack_unpack_round_trip(values):
    assert packed.unpack(
        packed.pack(np.array(values, dtype=np.int64))
    ).tolist() == list(values)


def test_filter_drops_worst_decile_per_language_and_most_low_quality_documents(
    spark, medium_dir
):
    labels = read_rows_by_doc_id(medium_dir, "labels")
    rows = queries.perplexity_verdicts(spark, medium_dir).collect()
    assert len(rows) == len(read_rows_by_doc_id(medium_dir))
    for language in {row.lang for row in rows}:
        perplexities = sorted(row.perplexity for row in rows if row.lang == language)
        assert {row.threshold for row in rows if row.lang == language} == {
            perplexities[-(-9 * len(perplexities) // 10) - 1]
        }
    assert all(row.kept == (row.perplexity <= row.threshold) for row in rows)
    low_quality_kept = [
        row.kept for row in rows if labels.get(row.doc_id, {}).get("quality") == 0
    ]
    assert sum(low_quality_kept) < 0.4 * len(low_quality_kept)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    empty_df = make_edge_case_df(spark, [])
    label_rows = [(1, 1), (4, 1), (4, 1), (5, 1), (6, 0), (7, None), (None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    classified_df = perplexity_filter.classify(
        docs, perplexity_filter.train_on_trusted(docs, labels), quantile=1
    )
    assert_same_rows(
        classified_df.select("doc_id", "kept"),
        [(doc_id, doc_id not in (1, 2, 3)) for doc_id, _ in EDGE_CASE_ROWS],
    )
    uniform_model = perplexity_filter.train_on_trusted(empty_df, labels)
    assert kneser_ney.compute_perplexities(
        frame(spark, [(1, "any words")]), uniform_model, 1
    ).first()[1] == pytest.approx(2)
    assert perplexity_filter.classify(empty_df, uniform_model).count() == 0
