"""Test passage deduplication against a brute-force comparison of all paragraph pairs and word n-grams."""

import random
from itertools import accumulate, batched, combinations, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from ledgerloom.llm import buckets, passages, queries, substring_dedup
from ledgerloom.llm.passages import PassageDedupConfig
from ledgerloom.llm.words import Shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    frame,
    brute_force_components,
    make_edge_case_df,
    generate_text,
    read_rows_by_doc_id,
    words_of,
)
from tests.support.compare import assert_same_rows


def runs(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def expected_line_spans(line_lengths):
    """Yield the minimal and maximal spans of consecutive short lines that contain at least 50 words."""
    offsets = [0, *accumulate(line_lengths)]
    for is_short, line_indices in groupby(
        range(len(line_lengths)), lambda line: line_lengths[line] < 50
    ):
        bounds = sorted(
            {offsets[line + side] for line in line_indices for side in (0, 1)}
        )
        for a, b in combinations(range(len(bounds) * is_short), 2):
            is_minimal = min(bounds[b - 1] - bounds[a], bounds[b] - bounds[a + 1]) < 50
            if bounds[b] - bounds[a] >= 50 and (is_minimal or b - a == len(bounds) - 1):
                yield bounds[a], bounds[b]


def expected_remaining_words(rows):
    """Return each document's words after removing later near-duplicate passages and 50-grams seen in earlier documents."""
    paragraph_shingles = {}
    span_shingles = {}
    first_doc_by_ngram = {}
    removed = set()
    for doc_id, text in sorted(rows):
        for start, end in expected_line_spans(
            [len(words_of(line)) for line in text.split("\n")]
        ):
            span_shingles[doc_id, start, end] = set(
                runs(words_of(ascii_lower(text))[start:end], 5)
            )
        start = 0
        for line in map(words_of, ascii_lower(text).split("\n")):
            if len(line) >= 50:
                paragraph_shingles[doc_id, start, start + len(line)] = set(
                    runs(line, 5)
                )
            start += len(line)
        for start, ngram in enumerate(runs(words_of(ascii_lower(text)), 50)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id:
                removed.update((doc_id, pos) for pos in range(start, start + 50))

    def are_similar(a, b):
        return 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])

    shingles = paragraph_shingles | span_shingles
    for earlier, later in combinations(sorted(shingles), 2):
        if earlier[0] < later[0] and are_similar(earlier, later):
            removed.update((later[0], pos) for pos in range(*later[1:]))
    for (doc_id, start, end), canonical in brute_force_components(
        list(paragraph_shingles), are_similar
    ).items():
        removed.update(
            (doc_id, pos)
            for pos in range(start, end)
            if (doc_id, start, end) != canonical
        )
    return {
        key: [w for pos, w in enumerate(words_of(text)) if (key, pos) not in removed]
        for key, text in rows
    }


def replace_word(text, index, seed):
    words = text.split()
    return " ".join([*words[:index], f"changed{seed}", *words[index + 1 :]])


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (doc_id, row["text"]) for doc_id, row in read_rows_by_doc_id(small_dir).items()
    ]
    result = queries.repeated_passages(spark, small_dir).collect()
    assert {
        row.doc_id: words_of(row.text) for row in result
    } == expected_remaining_words(rows)
    assert all(
        (row.text == dict(rows)[row.doc_id]) == (row.removed_bytes == 0)
        for row in result
    )


def test_removes_exact_near_embedded_and_multiline_duplicates(spark):
    passage = generate_text(70, "passage")
    unique = [generate_text(30, n) for n in range(9)]
    words = passage.split()
    cases = [
        (f"{unique[0]}\n{passage}\n{passage}", f"{unique[0]}\n{passage}"),
        (
            f"{unique[1]}\n{replace_word(passage, 35, 1)}\nlast line",
            f"{unique[1]}\nlast line",
        ),
        (
            f"{unique[2]} {passage.replace('ke', 'KE')} {unique[3]}",
            f"{unique[2]} {unique[3]}",
        ),
        ("\n".join([" ".join(words[:30]), " ".join(words[30:]), unique[4]]), unique[4]),
        (f"{unique[5]} {' '.join(words[3:53])}", unique[5]),
        (f" {unique[6]} {' '.join(words[3:52])}\n",) * 2,
        (passage, ""),
    ]
    result = sorted(
        substring_dedup.remove_duplicate_spans(
            frame(spark, [(n, c[0]) for n, c in enumerate(cases)])
        ).collect()
    )
    assert [row.text for row in result] == [after for _, after in cases]
    (span,) = result[4].removed
    assert cases[4][0].encode()[span.start : span.end].decode() == " ".join(words[3:53])


@pytest.mark.parametrize(
    "tile_bytes", [1 << 24, 10_000], ids=["in a tile", "by shuffle"]
)
def test_compares_long_lines_in_full(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(substring_dedup, "_TILE_BYTES", tile_bytes, raising=False)
    words = generate_text(5010, "long line").split()
    short = generate_text(70, "short line")
    similar, dissimilar = (
        " ".join(w if n % step else f"edit{step}" for n, w in enumerate(words))
        for step in (200, 37)
    )
    texts = [
        " ".join(words[:4990]),
        similar,
        dissimilar,
        short,
        replace_word(short, 35, 0),
    ]
    result = sorted(
        substring_dedup.remove_duplicate_spans(
            frame(spark, list(enumerate(texts)))
        ).collect()
    )
    assert [row.text for row in result] == [texts[0], "", dissimilar, short, ""]


def wrap_words(words):
    return "\n".join(map(" ".join, batched(words, 20)))


@pytest.mark.parametrize("tile_bytes", [1 << 24, 1000], ids=["in a tile", "by shuffle"])
def test_removes_wrapped_near_duplicates_and_keeps_adjacent_unique_lines(
    spark, monkeypatch, tile_bytes
):
    def wrap_text(text, width=30):
        return "\n".join(map(" ".join, batched(text.split(), width)))

    monkeypatch.setattr(substring_dedup, "_TILE_BYTES", tile_bytes, raising=False)
    passage = generate_text(90, "wrapped")
    single_line = generate_text(90, "one line")
    unique = [generate_text(30, n) for n in range(2)]
    list_text, continuation = (
        wrap_text(generate_text(60, seed), 2) for seed in ("listed", "continued")
    )
    cases = [
        (wrap_text(passage),) * 2,
        (wrap_text(replace_word(passage, 45, 1)), ""),
        (
            f"{unique[0]}\n{wrap_text(replace_word(passage, 45, 2))}\n{unique[1]}",
            "\n".join(unique),
        ),
        (replace_word(passage, 45, 3), ""),
        (single_line, single_line),
        (wrap_text(replace_word(single_line, 45, 4)), ""),
        (list_text, list_text),
    ]
    rows = list(
        enumerate(
            [before for before, _ in cases] + [f"{list_text}\n{continuation}"] * 2
        )
    )
    result = sorted(
        substring_dedup.remove_duplicate_spans(
            frame(spark, rows), tile_size=4
        ).collect()
    )
    assert [row.text for row in result[:-2]] == [after for _, after in cases]
    assert words_of(result[-2].text)[-50:] == words_of(continuation)[-50:]
    assert {
        row.doc_id: words_of(row.text) for row in result
    } == expected_remaining_words(rows)


def test_detects_duplicate_despite_partial_matches_in_earlier_documents(spark):
    texts = []
    for seed in range(20):
        passage = generate_text(50, seed).split()
        for part in (passage[:49], passage[1:], passage, passage):
            padding = generate_text(60, f"around {len(texts)}").split()
            texts.append(
                wrap_words(
                    [
                        *padding[:30],
                        f"opens{len(texts)}",
                        *part,
                        f"closes{len(texts)}",
                        *padding[30:],
                    ]
                )
            )
    rows = list(enumerate(texts))
    result = substring_dedup.remove_duplicate_spans(frame(spark, rows)).collect()
    assert sorted(row.doc_id for row in result if row.removed) == list(range(3, 80, 4))
    assert {
        row.doc_id: words_of(row.text) for row in result
    } == expected_remaining_words(rows)


def test_overlapping_and_periodic_quotes_match_brute_force(spark, as_if_large):
    rng, rows = random.Random(9), []
    source = [
        *generate_text(600, "quoted").split(),
        *["la"] * 150,
        *generate_text(600, "more").split(),
        *["ti", "ta", "to"] * 50,
    ]
    for doc_id in rng.sample(range(1000), 60):
        starts = rng.choices(range(len(source)), k=2)
        quotes = [source[start : start + rng.randint(30, 130)] for start in starts]
        words = [
            word
            for quote in rng.choices(quotes, k=3)
            for word in [*quote, f"by{doc_id}"]
        ]
        rows.append((doc_id, wrap_words(words)))
    result = substring_dedup.remove_duplicate_spans(frame(spark, rows)).collect()
    assert {
        row.doc_id: words_of(row.text) for row in result
    } == expected_remaining_words(rows)


def test_skewed_buckets_and_transitive_duplicates_match_brute_force(spark, as_if_large):
    rng = random.Random(4)
    texts = [generate_text(60, "root")]
    for seed in range(120):
        positions = rng.sample(range(11, 49), rng.choice([1, 1, 2]))
        texts.append(
            replace_word(
                replace_word(rng.choice(texts), positions[0], seed), positions[-1], seed
            )
        )
    rows = list(enumerate(rng.sample(texts, len(texts)) + texts[:10]))
    expected = expected_remaining_words(rows)
    assert 10 < sum(map(bool, expected.values())) < 100
    config = PassageDedupConfig(recall=0.999_999)
    result = substring_dedup.remove_duplicate_spans(
        frame(spark, rows), config, tile_size=4
    ).collect()
    assert {row.doc_id: words_of(row.text) for row in result} == expected


def test_avoids_all_pairs_comparison_for_dissimilar_paragraphs_sharing_a_quote(
    spark, monkeypatch
):
    def cluster_spy(members, link, *args):
        def link_spy(tiles):
            tiles_per_member.append(
                (tiles.agg(F.sum(size("nodes"))).first()[0] or 0) / members.rows
            )
            return link(tiles)

        return original_cluster(members, link_spy, *args)

    original_cluster = buckets.cluster
    tiles_per_member = []
    monkeypatch.setattr(buckets, "cluster", cluster_spy)
    texts = [
        f"{generate_text(45, 'quoted')} {generate_text(15, seed)}"
        for seed in range(400)
    ]
    rows = list(enumerate(texts + [replace_word(text, 47, 0) for text in texts[:20]]))
    result = substring_dedup.remove_duplicate_spans(
        frame(spark, rows), PassageDedupConfig(recall=0.999_999), tile_size=4
    ).collect()
    assert sorted(row.doc_id for row in result if row.removed) == list(range(400, 420))
    assert sum(tiles_per_member) < 3


def test_lsh_bands_meet_target_recall_at_similarity_threshold():
    config = PassageDedupConfig()
    assert config.banding() == (12, 5)
    originals = [generate_text(50, seed) for seed in range(2000)]
    texts = pa.array(originals + [replace_word(text, 25, 0) for text in originals])
    bands = [
        set(row[0]["bands"])
        for row in passages.sketch_paragraphs(
            texts, Shingles(texts), config
        ).to_pylist()
    ]
    assert (
        sum(bool(first & second) for first, second in zip(bands, bands[2000:]))
        >= 0.985 * 2000
    )
    assert len(set().union(*bands[:2000])) == 12 * 2000
    with pytest.raises(ValueError, match="cannot reach"):
        PassageDedupConfig(similarity=0.1, max_hashes=4).banding()


def test_handles_edge_cases_and_empty_input(spark):
    long_text = dict(EDGE_CASE_ROWS)[6]
    rows = [
        *EDGE_CASE_ROWS,
        (None, long_text),
        (9, f"heading\n{long_text}"),
        (9, "same id"),
        (10, "a " * 500),
        (11, "b " + "a " * 60),
    ]
    docs = make_edge_case_df(spark, rows)
    deduped_df = substring_dedup.deduplicate_passages(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_changes = {f"heading\n{long_text}": "heading", "b " + "a " * 60: "b"}
    texts = [
        (doc_id, expected_changes.get(text, text))
        for doc_id, text in rows
        if doc_id != 5
    ]
    expected = [(doc_id, text, text and len(text) or None) for doc_id, text in texts]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)
    assert_same_rows(
        substring_dedup.remove_duplicate_spans(docs.limit(2)),
        [(1, None, []), (2, "", [])],
    )
    assert (
        substring_dedup.deduplicate_passages(make_edge_case_df(spark, [])).count() == 0
    )
