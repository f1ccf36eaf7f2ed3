"""Test the word index against a dict lookup, and the Bloom filter against its false positive rate bound."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from ledgerloom.llm.word_index import WordBloomFilter, WordIndex
from ledgerloom.plans.scratch import stage

# Synthetic test data. Words that differ only in the middle cause hash collisions.
WORDS = [
    "a",
    "a\0",
    "ß",
    "語",
    *(
        template.format(n)
        for n in range(2000)
        for template in ("w{}", "same-head-{}-same-tail")
    ),
]


@pytest.mark.parametrize("known", [[], WORDS[::3]], ids=["empty", "filled"])
@pytest.mark.parametrize("wanted", [[], WORDS], ids=["none", "all"])
def test_index_matches_dict_lookup(known, wanted):
    index_by_word = {word: index for index, word in enumerate(known)}
    actual = WordIndex(pa.array(known, pa.large_string())).find(
        pa.array(wanted, pa.large_string())
    )
    assert actual.tolist() == [index_by_word.get(word, -1) for word in wanted]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    table = stage(spark.range(5000).select(concat(lit("w"), "id").alias("word")))
    matches = WordBloomFilter.of(table).passes(
        pa.array([f"w{n}" for n in range(50_000)])
    )
    assert matches[:5000].all() and matches[5000:].mean() < 0.01
