"""Remove duplicate passages from documents using MinHash LSH over their paragraphs.

Paragraphs that collide in an LSH band are verified by exact Jaccard similarity and linked. In each connected component,
the first occurrence in the corpus is kept and the rest are removed. Identical paragraphs are deduplicated before the
search, and dissimilar ones that skew a bucket by quoting the same passage are pruned without pairwise comparison.

Adjacent short lines are also merged into multi-line paragraphs. These overlap, so transitive links could connect a
duplicate to unique text. They are therefore excluded from the components: a pair that includes a multi-line paragraph
only removes the side in the later document.

Paragraph matching misses passages embedded in the middle of a line, so the MinHash of every word n-gram is also used as
a join key. A colliding passage that exactly matches an earlier one is removed immediately. Only the first document with
each distinct passage in a bucket is re-read and matched n-gram by n-gram. This finds every n-gram that occurs in an
earlier document without comparing documents pairwise.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    base64,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    lit,
    md5,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm import buckets, passages
from ledgerloom.llm.documents import (
    select_id_and_text,
    identity,
    evaluate_once,
    map_texts,
    prefilter_by_ids,
    slice_batch,
)
from ledgerloom.llm.passages import PassageDedupConfig
from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import RaggedArray, Shingles, lengths_to_offsets
from ledgerloom.plans.components import merge_roots
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import (
    StagedFrame,
    materialize,
    releasing_shuffles,
    stage,
    stage_in_isolated_scope,
)
from ledgerloom.plans.workers import map_batches

_SKETCH_SCHEMA = """identity struct<doc_id: bigint, version: bigint>,
    paragraphs array<struct<start: bigint, end: bigint, digest: binary, bands: array<bigint>, is_line: boolean>>,
    passages array<struct<key: bigint, wording: bigint, start: bigint, end: bigint>>"""
_NGRAM_SCHEMA = """identity struct<doc_id: bigint, version: bigint>,
    runs array<struct<wording: bigint, start: bigint, end: bigint>>"""
_SHINGLE_SET_SCHEMA = (
    "node binary, component bigint, doc_id bigint, shingles array<bigint>"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_SPAN_COLUMNS = ("identity", "start", "end")
# Maximum text size of a tile collected into a single row. Larger tiles count their shared shingles with a shuffle.
_TILE_BYTES = 16 << 20
# Sentinel node for multi-line matching. A paragraph similar to one in an earlier document links only to this node.
_DUPLICATE_MARKER = b""


def remove_duplicate_spans(
    docs: DataFrame,
    rules: PassageDedupConfig = PassageDedupConfig(),
    tile_size: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text`` and ``removed`` spans (byte offsets into the original text).

    The earliest occurrence in the document with the smallest id is kept. Rows with a null id are unchanged and do not
    affect other rows. Duplicate rows count as one document and get the same result, null text stays null, and a fully
    duplicated document becomes empty. Long texts are not truncated, other columns are ignored, and empty input produces
    empty output.
    """
    return _apply_span_removal(
        docs.select(col("doc_id").cast("long"), "text"), rules, tile_size
    ).select("row.*", "text", "removed")


def deduplicate_passages(
    docs: DataFrame,
    rules: PassageDedupConfig = PassageDedupConfig(),
    tile_size: int = 256,
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but keep all columns, update ``n_chars`` and drop emptied documents."""
    has_removals = F.size("removed") > 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(has_removals, length).otherwise(columns["n_chars"])
    remaining = _apply_span_removal(docs, rules, tile_size).where(
        ~has_removals | (col("text") != "")
    )
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def _apply_span_removal(
    docs: DataFrame, rules: PassageDedupConfig, tile_size: int
) -> DataFrame:
    """Return the non-text columns as a ``row`` struct, with the deduplicated ``text`` and the ``removed`` spans."""
    docs_with_id = select_id_and_text(docs, identity().alias("identity")).where(
        col("doc_id").isNotNull()
    )
    with releasing_shuffles(docs.sparkSession):
        duplicate_spans = stage_in_isolated_scope(
            lambda: _find_duplicate_spans(docs_with_id, rules, tile_size)
        )
    passthrough_columns = [
        col("whole")[name].alias(name) for name in docs.columns if name != "text"
    ]
    rows = docs.select(identity().alias("identity"), "text", struct("*").alias("whole"))
    with_spans = lookup(
        rows.select("identity", "text", struct(*passthrough_columns).alias("row")),
        duplicate_spans,
        ["identity"],
    )
    schema = with_spans.select(
        "row", "text", col("spans").alias("removed")
    ).schema.toNullable()
    return map_texts(with_spans.drop("identity"), _remove_spans_from_batch, schema)


def _find_duplicate_spans(
    docs: DataFrame, rules: PassageDedupConfig, tile_size: int
) -> DataFrame:
    """Return the ``spans`` of duplicate paragraphs and n-grams for each ``identity``. Spans may overlap."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        WordCache.release()
        shingles = Shingles(batch["text"])
        paragraphs = passages.sketch_paragraphs(batch["text"], shingles, rules)
        columns = [
            batch["identity"],
            paragraphs,
            passages.sketch_passages(shingles, rules),
        ]
        return pa.record_batch(columns, ["identity", "paragraphs", "passages"])

    sketches = materialize(map_texts(docs, sketch_batch, _SKETCH_SCHEMA))
    paragraphs = sketches.select("identity", inline("paragraphs")).withColumnRenamed(
        "digest", "node"
    )
    paragraph_spans = stage_in_isolated_scope(
        lambda: _find_duplicate_paragraphs(docs, paragraphs, rules, tile_size)
    )
    ngram_spans = _find_duplicate_ngrams(
        docs, sketches.select("identity", inline("passages")), rules.min_words
    )
    duplicates = paragraph_spans.frame.unionByName(ngram_spans)
    return duplicates.groupBy("identity").agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _find_duplicate_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, rules: PassageDedupConfig, tile_size: int
) -> DataFrame:
    """Return the spans of lines and multi-line paragraphs that duplicate earlier ones."""
    first_span = F.min(struct(*_SPAN_COLUMNS)).alias("place")
    last_id = F.max("identity.doc_id").alias("last_id")
    unique_paragraphs = materialize(
        paragraphs.groupBy("node", "is_line").agg(
            first_span, last_id, first("bands").alias("bands")
        )
    )
    candidates = materialize(_find_candidates(unique_paragraphs))
    candidate_spans = unique_paragraphs.join(
        candidates.select("node").distinct(), "node"
    ).select("node", "place.*")
    excerpts = _with_excerpts(materialize(candidate_spans), docs).select(
        "node", "identity.doc_id", "excerpt"
    )
    texts = stage(
        excerpts.withColumn("weight", octet_length("excerpt")), heaviest=F.max("weight")
    )

    def cluster_candidates(members: StagedFrame, directly: bool) -> StagedFrame:
        build_edges = partial(_build_similarity_edges, texts, rules, directly)
        filter_nodes = partial(_filter_linkable_nodes, texts.frame, rules, directly)
        return buckets.cluster(members, build_edges, tile_size, filter_nodes)

    components = cluster_candidates(
        buckets.drop_singleton_buckets(
            candidates.where("is_line").select("bucket", "node")
        ),
        directly=False,
    )
    first_id = col("place.identity.doc_id")
    shared_multiline = unique_paragraphs.where(
        ~col("is_line") & (first_id < col("last_id"))
    ).select("node", first_id.alias("first"))
    spans = paragraphs.select("node", "is_line", *_SPAN_COLUMNS)
    exact_duplicates = lookup(
        spans.where(~col("is_line")), shared_multiline, ["node"], "inner"
    ).where("first < identity.doc_id")
    duplicates = _drop_first_occurrences(
        spans.where("is_line"), components
    ).unionByName(exact_duplicates.select(*_SPAN_COLUMNS))
    mixed_members = stage(
        candidates.where("is_mixed").select("bucket", "node", "size"),
        largest=F.max("size"),
    )
    if not mixed_members.rows:
        return duplicates
    return duplicates.unionByName(
        lookup(
            spans,
            cluster_candidates(mixed_members, directly=True),
            ["node"],
            "left_semi",
        ).select(*_SPAN_COLUMNS)
    )


def _find_candidates(unique_paragraphs: DataFrame) -> DataFrame:
    """Return members of buckets with 2+ lines, or with a multi-line paragraph and 2+ documents (``is_mixed``)."""
    members = unique_paragraphs.select(
        explode("bands").alias("bucket"), "node", "is_line", "place.identity.doc_id"
    )
    is_mixed = (~bool_and("is_line") & (F.min("doc_id") < F.max("doc_id"))).alias(
        "is_mixed"
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"), count_if("is_line").alias("lines"), is_mixed
    )
    candidate_buckets = bucket_stats.where(col("is_mixed") | (col("lines") > 1)).drop(
        "lines"
    )
    return lookup(members.drop("doc_id"), candidate_buckets, ["bucket"], "inner")


def _drop_first_occurrences(lines: DataFrame, components: StagedFrame) -> DataFrame:
    """Return the spans of all lines except the first in each connected component."""
    labelled = materialize(
        buckets.with_component(
            lines.select("node", struct(*_SPAN_COLUMNS).alias("place")), components
        )
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    duplicates = lookup(
        labelled, component_stats.where(col("size") > 1), ["component"], "inner"
    )
    return duplicates.where(col("place") != col("first")).select("place.*")


def _build_similarity_edges(
    texts: StagedFrame, rules: PassageDedupConfig, directly: bool, tiles: DataFrame
) -> DataFrame:
    """Build edges ``(a, b)`` between similar paragraphs in each tile, using a shuffle for oversized tiles.

    If ``directly`` is set, link the later document's side of each similar pair to ``_DUPLICATE_MARKER`` instead.
    """
    tile_id = md5(array_join(transform("nodes", base64), ""))
    keyed_tiles = stage(
        tiles.select(tile_id.alias("tile"), "nodes"), widest=F.max(F.size("nodes"))
    )
    members, edges = (
        keyed_tiles.frame.select("tile", explode("nodes").alias("node")),
        [],
    )
    if (
        keyed_tiles.rows
        and keyed_tiles.metrics["widest"] * texts.metrics["heaviest"] > _TILE_BYTES
    ):
        member_bytes = lookup(
            members, texts.select("node", "weight"), ["node"], "inner"
        )
        tile_bytes = member_bytes.groupBy("tile").agg(F.sum("weight").alias("weight"))
        large_tiles = stage(
            tile_bytes.where(col("weight") > _TILE_BYTES).select("tile")
        )
        if large_tiles.rows:
            large_tile_members, members = (
                lookup(members, large_tiles, ["tile"], how)
                for how in ("left_semi", "left_anti")
            )
            edges.append(
                _find_similar_pairs_by_shuffle(
                    lookup(large_tile_members, texts, ["node"], "inner"),
                    rules,
                    directly,
                )
            )
    collected_tiles = (
        lookup(members, texts, ["node"], "inner")
        .groupBy("tile")
        .agg(
            collect_list(struct("node", "doc_id", "excerpt")).alias("members"),
            F.sum("weight").alias("weight"),
        )
    )
    edges.append(
        map_batches(
            collected_tiles,
            partial(_find_similar_paragraphs, rules, directly),
            "a binary, b binary",
        )
    )
    return reduce(DataFrame.unionByName, edges)


def _find_similar_pairs_by_shuffle(
    members: DataFrame, rules: PassageDedupConfig, directly: bool
) -> DataFrame:
    """Find similar pairs per tile with an inverted shingle index. Identical posting lists are expanded only once."""
    excerpts = members.select("tile", "node", "doc_id", col("excerpt").alias("text"))
    schema = "tile string, node binary, doc_id bigint, shingles array<bigint>"
    shingle_sets = map_texts(excerpts, partial(_shingle_batch, rules), schema)
    posting = struct("doc_id", "node", F.size("shingles").alias("size"))
    postings = shingle_sets.withColumn("holder", posting).select(
        "tile", "holder", explode("shingles").alias("shingle")
    )
    inverted_index = postings.groupBy("tile", "shingle").agg(
        sort_array(collect_list("holder")).alias("holders")
    )
    posting_list_counts = (
        inverted_index.where(F.size("holders") > 1).groupBy("tile", "holders").count()
    )
    pairs = (
        posting_list_counts.withColumn("a", explode("holders"))
        .withColumn("b", explode("holders"))
        .where("a > b")
    )
    overlap_counts = pairs.groupBy("tile", "a", "b").agg(F.sum("count").alias("common"))
    similar_pairs = overlap_counts.where(
        expr("common / (bigint(a.size) + b.size - common)") >= rules.similarity
    )
    if directly:
        return similar_pairs.where("a.doc_id > b.doc_id").select(
            col("a.node").alias("a"), lit(_DUPLICATE_MARKER).alias("b")
        )
    return similar_pairs.select(col("a.node").alias("a"), col("b.node").alias("b"))


def _shingle_batch(rules: PassageDedupConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    values, offsets = passages.shingle_sets(batch["text"], rules.shingle_words)
    return batch.drop_columns("text").append_column(
        "shingles", RaggedArray(values.view(np.int64), offsets).to_lists()
    )


def _filter_linkable_nodes(
    texts: DataFrame, rules: PassageDedupConfig, directly: bool, crowd: DataFrame
) -> DataFrame:
    """Return each ``node`` in ``crowd`` that could be similar to a paragraph in another ``component``.

    The fraction of a node's shingles that occur in any other component is an upper bound on that similarity. If
    ``directly`` is set, the shingles must also occur in another document.
    """
    excerpts = texts.join(crowd.hint("merge"), "node").select(
        "node", xxhash64("component"), "doc_id", "excerpt"
    )
    extract_shingles = partial(_shingle_batch, rules)
    shingle_sets = materialize(
        map_texts(
            excerpts.toDF("node", "component", "doc_id", "text"),
            extract_shingles,
            _SHINGLE_SET_SCHEMA,
        )
    )
    size = F.size("shingles").alias("size")
    postings = shingle_sets.select(
        "node", "component", "doc_id", size, explode("shingles").alias("shingle")
    )
    is_cross_component, is_cross_document = (
        F.min(name) < F.max(name) for name in ("component", "doc_id")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (
            is_cross_component & is_cross_document if directly else is_cross_component
        ).alias("differ")
    )
    postings = postings.drop("component", "doc_id")
    shared_postings = lookup(
        postings,
        shingle_flags.where("differ").select("shingle"),
        ["shingle"],
        "left_semi",
    )
    overlap_counts = shared_postings.groupBy("node", "size").count()
    return overlap_counts.where(col("count") / col("size") >= rules.similarity).select(
        "node"
    )


def _find_duplicate_ngrams(
    docs: DataFrame, sketches: DataFrame, min_words: int
) -> DataFrame:
    """Return spans covering exactly the ``min_words``-word n-grams that also occur in a document with a smaller id."""
    doc_id = col("identity.doc_id")
    first_id = F.min(doc_id).alias("first_id")
    seen_earlier = col("first_id") < doc_id
    is_shared = (F.min(doc_id) < F.max(doc_id)).alias("shared")

    def extract_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_ngrams = passages.extract_ngrams_in_spans(
            batch["text"], batch["places"], min_words
        )
        return pa.record_batch({"identity": batch["identity"], "runs": batch_ngrams})

    key_flags = sketches.groupBy("key").agg(
        is_shared, (F.min("wording") < F.max("wording")).alias("varies")
    )
    candidates = materialize(
        lookup(sketches, key_flags.where("shared"), ["key"], "inner").drop(
            "key", "shared"
        )
    )
    with_first_id = materialize(
        lookup(
            candidates,
            candidates.groupBy("wording").agg(first_id),
            ["wording"],
            "inner",
        )
    )

    unresolved = _with_texts(
        with_first_id.where(col("varies") & ~seen_earlier).select(*_SPAN_COLUMNS), docs
    )
    ngrams = materialize(map_texts(unresolved, extract_ngrams, _NGRAM_SCHEMA)).select(
        "identity", inline("runs")
    )
    shared_ngrams = ngrams.groupBy("wording").agg(first_id, is_shared).where("shared")
    matched = lookup(ngrams, shared_ngrams, ["wording"], "inner")
    return (
        with_first_id.where(seen_earlier)
        .select(*_SPAN_COLUMNS)
        .union(matched.where(seen_earlier).select(*_SPAN_COLUMNS))
    )


def _with_texts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """Group the spans in ``places`` by ``identity`` and join each group to its document's ``text``."""
    spans_by_doc = places.groupBy("identity").agg(
        collect_set(struct("*")).alias("places")
    )
    texts = prefilter_by_ids(docs, places.select("identity.doc_id")).dropDuplicates(
        ["identity"]
    )
    return texts.join(spans_by_doc.hint("merge"), "identity").select(
        "identity", "text", "places"
    )


def _with_excerpts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """Add an ``excerpt`` column with the document text between each span's ``start`` and ``end`` byte offsets."""

    def add_excerpts(text: Column) -> Column:
        def extract_excerpt(span: Column) -> Column:
            return substring(text, span["start"] + 1, span["end"] - span["start"]).cast(
                "string"
            )

        return transform(
            "places", lambda span: span.withField("excerpt", extract_excerpt(span))
        )

    return _with_texts(places, docs).select(
        inline(evaluate_once(col("text").cast("binary"), add_excerpts))
    )


def _find_similar_paragraphs(
    rules: PassageDedupConfig, directly: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Jaccard similarity within each tile and yield at most one edge per paragraph."""
    for batch in batches:
        for chunk in slice_batch(batch, batch["weight"].to_numpy()):
            nodes, doc_ids, texts = chunk["members"].flatten().flatten()
            nodes = pa.concat_arrays([nodes, pa.array([_DUPLICATE_MARKER], nodes.type)])
            doc_ids = doc_ids.to_numpy()
            values, offsets = passages.shingle_sets(texts, rules.shingle_words)
            tile_offsets = lengths_to_offsets(
                chunk["members"].value_lengths().to_numpy()
            ).tolist()
            roots = np.arange(len(nodes))
            for start, end in zip(tile_offsets, tile_offsets[1:]):
                tile = RaggedArray(
                    values[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )
                pairs = passages.find_similar_pairs(tile, rules.similarity)
                if directly:
                    a, b = (start + indices for indices in pairs)
                    roots[a[doc_ids[a] > doc_ids[b]]] = roots[
                        b[doc_ids[b] > doc_ids[a]]
                    ] = (len(nodes) - 1)
                else:
                    roots[start:end] = start + merge_roots(
                        np.arange(end - start), *pairs
                    )
            linked = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"a": nodes.take(linked), "b": nodes.take(roots[linked])}
            )


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    removed = [[] for _ in range(len(batch))]
    span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    starts, ends = (
        RaggedArray(field.to_numpy(), lengths_to_offsets(span_counts))
        for field in batch["spans"].flatten().flatten()
    )
    for row in np.flatnonzero(span_counts):
        spans = sorted(zip(starts.row(row).tolist(), ends.row(row).tolist()))
        texts[row], removed[row] = _remove_spans(texts[row], spans)
    columns = [
        batch["row"],
        pa.array(texts, pa.string()),
        pa.array(removed, _SPANS_TYPE),
    ]
    return pa.record_batch(columns, ["row", "text", "removed"])


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Replace sorted spans with a space or newline, merging those that overlap or are separated only by whitespace."""
    merged = [spans[0]]
    for start, end in spans[1:]:
        if text[merged[-1][1] : start].strip():
            merged.append((start, end))
        else:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
    starts, ends = zip(*merged)
    fragments = list(map(text.__getitem__, map(slice, (0, *ends), (*starts, None))))
    parts = [fragments[0].rstrip()]
    for before, after in zip(fragments, fragments[1:]):
        whitespace = (
            before[len(before.rstrip()) :] + after[: len(after) - len(after.lstrip())]
        )
        parts += [b"\n" if b"\n" in whitespace else b" ", after.strip()]
    return b"".join(parts).strip(), merged
