"""Test the BPE transducer against tiktoken, and the streaming UTF-8 decoder against Python's built-in decoder."""

import hashlib
import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import bpe, queries
from ledgerloom.llm.bpe_transducer import BpeTransducer
from ledgerloom.llm.documents import resolve_tokenizer_path
from ledgerloom.llm.utf8_stream import Utf8Stream
from ledgerloom.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_df,
    read_rows_by_doc_id,
    tiktoken_encoding,
)
from tests.support.compare import assert_same_rows, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aetZ'sé1.=@[`{中😀́",
    "  ",
    "'ll",
    "aaaa",
    "the",
]


def test_token_digests_match_tiktoken(spark, small_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {
        doc_id: row["text"] for doc_id, row in read_rows_by_doc_id(small_dir).items()
    }
    ids = {
        doc_id: tiktoken_encoding().encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            digest(",".join(map(str, ids[doc_id]))),
            digest(texts[doc_id]),
        )
        for doc_id in texts
    ]
    result = queries.token_digests(spark, small_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=10,
    )
)
def test_codec_matches_tiktoken_and_round_trips(texts):
    codec = bpe.load_codec(resolve_tokenizer_path(bpe.MULTILINGUAL_RANKS))
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(
        map(tiktoken_encoding().encode_ordinary, texts)
    )
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(8))
def test_transducer_matches_tiktoken_with_random_ranks_and_state_eviction(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token) for length in (2, 3, 4) for token in product(b"abc", repeat=length)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 60),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    transducer = BpeTransducer(ranks, max_states=25)
    for _ in range(300):
        text = "".join(rng.choices("abc", k=rng.randrange(150)))
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe4\xed\xf0\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    stream = Utf8Stream()
    assert "".join(map(stream.feed, chunks)) + stream.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_emits_character_on_its_last_byte():
    stream = Utf8Stream()
    assert [stream.feed(bytes([byte])) for byte in "é😀a".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "a",
    ]


def test_undersized_word_cache_returns_correct_results():
    cache = WordCache(
        lambda words: (2 * word.encode() for word in words), megabytes=0.001
    )
    rng = random.Random(0)
    for size in [*range(30), 500, 3]:
        words = ["".join(rng.choices("abé", k=rng.randrange(5))) for _ in range(size)]
        results, indices = cache.lookup(pa.array(words, pa.string()))
        assert results.take(indices).to_pylist() == [
            2 * word.encode() for word in words
        ]


def test_handles_edge_cases_invalid_token_ids_and_empty_input(spark):
    ranks_path = resolve_tokenizer_path(bpe.MULTILINGUAL_RANKS)
    encoded_df = bpe.encode(make_edge_case_df(spark), ranks_path)
    assert_same_rows(
        encoded_df,
        [
            (doc_id, tiktoken_encoding().encode_ordinary(text or ""))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert_same_rows(
        bpe.decode(encoded_df, ranks_path),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, -5, 10**6])], "doc_id bigint, ids array<int>"
    )
    assert_same_rows(
        bpe.decode(invalid_df.coalesce(1), ranks_path), [(1, ""), (2, "�" * 3)]
    )
    assert bpe.round_trip(make_edge_case_df(spark, []), ranks_path).count() == 0
