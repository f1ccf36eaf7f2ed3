"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document has a segment tree whose leaves cover consecutive pre-tokens. Every node stores the character and BPE
token counts of its subtree, so the root holds the totals. An edit locates its leaves by descending the character sums.
Those leaves are re-encoded, along with a neighbour if the edit touches a boundary, and their ancestors are updated.

Trees are stored as two arrays in heap order: node ``i`` has the children ``2i`` and ``2i + 1``, the root is node 1, and
the leaves fill the second half.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    sort_array,
    struct,
    transform,
)

from ledgerloom.llm.bpe import Codec, load_codec, split_segments
from ledgerloom.llm.documents import select_id_and_text, map_texts
from ledgerloom.llm.words import RaggedArray
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.ordered import running_count, with_running_aggregates
from ledgerloom.plans.scratch import materialize, stage

_TREE_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"
_SEGMENTS_PER_LEAF = 32


class EditRegion(NamedTuple):
    """The inclusive range of leaves affected by an edit, and their updated text."""

    first: int
    last: int
    text: str


@dataclass
class CountTree:
    """A text and its segment tree of character and token counts."""

    text: str
    chars: list[int]
    tokens: list[int]

    def edit(self, start: int, length: int, replacement: str) -> EditRegion:
        """Replace ``length`` characters from ``start``. Sums are stale until the result is passed to ``recount``."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # Include one unchanged character on each side so the outer leaf boundaries remain valid segment boundaries.
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_start = self._leaf_at(end)
        region_text = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.chars[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        return EditRegion(first_leaf, last_leaf, region_text)

    def recount(self, region: EditRegion, chars: list[int], tokens: list[int]) -> None:
        """Distribute a region's segments across its leaves, rebuilding the tree if the leaves would be too large."""
        first_leaf, last_leaf, _ = region
        n_leaves = last_leaf - first_leaf + 1
        segments_per_leaf = len(chars) // n_leaves + 1
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            if segments_per_leaf > 2 * _SEGMENTS_PER_LEAF:
                leaves = (
                    sums[len(sums) // 2 : first_leaf]
                    + _sum_chunks(values, _SEGMENTS_PER_LEAF)
                    + sums[last_leaf + 1 :]
                )
                sums[:] = _build_segment_tree([leaf for leaf in leaves if leaf])
                continue
            leaves = _sum_chunks(values, segments_per_leaf)
            sums[first_leaf : last_leaf + 1] = leaves + [0] * (n_leaves - len(leaves))
            for level in range(1, first_leaf.bit_length()):
                for node in range(first_leaf >> level, (last_leaf >> level) + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start


def build_trees(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and segment tree. Null text becomes empty, with 0 tokens.

    Long texts are not truncated, rows with null or duplicate ids are processed normally, other columns are ignored, and
    empty input produces empty output.
    """

    def build_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        char_sums, token_sums = (
            [
                _build_segment_tree(
                    _sum_chunks(sizes.row(row).tolist(), _SEGMENTS_PER_LEAF)
                )
                for row in range(len(batch))
            ]
            for sizes in _measure_segments(batch["text"], load_codec(ranks_file))
        )
        return _build_tree_batch(batch["doc_id"], batch["text"], char_sums, token_sums)

    return map_texts(select_id_and_text(docs), build_batch, _TREE_SCHEMA)


def apply_edits(trees: DataFrame, ranks_file: str) -> DataFrame:
    """Apply each row's ``edits`` in order and return the new trees with ``n_tokens_before`` and ``n_chars_encoded``.

    An edit is a struct of ``start`` (zero-based), ``length`` and ``replacement``. Positions are code point offsets into
    the text after all previous edits, and are clamped to its bounds. Edits with a null start are skipped, a null length
    is treated as zero, and a null replacement or edit list is treated as empty.
    """

    def edit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        char_sums = RaggedArray.of_lists(batch["char_sums"])
        token_sums = RaggedArray.of_lists(batch["token_sums"])
        batch_trees = [
            CountTree(text, char_sums.row(row).tolist(), token_sums.row(row).tolist())
            for row, text in enumerate(batch["text"].to_pylist())
        ]
        edits = [
            list(_normalize_edits(row_edits or ()))
            for row_edits in batch["edits"].to_pylist()
        ]
        n_chars_encoded = _apply_edits_in_rounds(
            batch_trees, edits, load_codec(ranks_file)
        )
        texts = pa.array([tree.text for tree in batch_trees], pa.string())
        return (
            _build_tree_batch(
                batch["doc_id"],
                texts,
                [tree.chars for tree in batch_trees],
                [tree.tokens for tree in batch_trees],
            )
            .append_column("n_tokens_before", batch["n_tokens"])
            .append_column("n_chars_encoded", pa.array(n_chars_encoded, pa.int64()))
        )

    rows = trees.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", "edits"
    )
    return map_texts(
        rows,
        edit_batch,
        f"{_TREE_SCHEMA}, n_tokens_before bigint, n_chars_encoded bigint",
    )


def apply_edit_log(
    trees: DataFrame,
    edit_log: DataFrame,
    ranks_file: str,
    edits_per_pass: int = 100_000,
) -> DataFrame:
    """Apply an edit log with columns ``doc_id``, ``seq``, ``start``, ``length`` and ``replacement`` to the trees.

    Edits are ordered by ``seq``, with ties broken by the other fields. Edits with an unknown or null id are ignored.
    A document's edits must be applied sequentially, so more than ``edits_per_pass`` of them require additional passes.
    """
    fields = ["seq", "start", "length", "replacement"]
    numbered_edits = with_running_aggregates(
        edit_log.select("doc_id", *fields),
        ["doc_id"],
        fields,
        {"earlier": running_count()},
    )
    sorted_edits = transform(
        sort_array(collect_list(struct(*fields))), lambda edit: edit.dropFields("seq")
    )
    pass_column = floor(col("earlier") / edits_per_pass).alias("turn")
    edits_by_pass = stage(
        numbered_edits.groupBy("doc_id", pass_column).agg(sorted_edits.alias("edits")),
        turns=F.max("turn") + 1,
    )
    for pass_index in range(edits_by_pass.metrics["turns"] or 0):
        trees_with_edits = lookup(
            trees, edits_by_pass.where(col("turn") == pass_index), ["doc_id"]
        )
        trees = materialize(
            apply_edits(trees_with_edits, ranks_file).drop(
                "n_tokens_before", "n_chars_encoded"
            )
        )
    return trees


def _apply_edits_in_rounds(
    trees: list[CountTree], edits: list[list[tuple[int, int, str]]], codec: Codec
) -> list[int]:
    """Apply one edit per tree per round, batch-encoding the regions. Return each tree's encoded character count."""
    n_chars_encoded, active_rows = [0] * len(trees), range(len(trees))
    for round_index in count():
        if not (
            active_rows := [row for row in active_rows if round_index < len(edits[row])]
        ):
            return n_chars_encoded
        regions = [trees[row].edit(*edits[row][round_index]) for row in active_rows]
        char_counts, token_counts = _measure_segments(
            pa.array([region.text for region in regions]), codec
        )
        for index, (row, region) in enumerate(zip(active_rows, regions)):
            trees[row].recount(
                region,
                char_counts.row(index).tolist(),
                token_counts.row(index).tolist(),
            )
            n_chars_encoded[row] += len(region.text)


def _measure_segments(texts: pa.Array, codec: Codec) -> tuple[RaggedArray, RaggedArray]:
    """Return the per-segment character and token counts for each text."""
    segments, segment_offsets = split_segments(texts)
    token_counts = np.diff(codec.encode_segments(segments).offsets)
    return RaggedArray(
        pc.utf8_length(segments).to_numpy(), segment_offsets
    ), RaggedArray(token_counts, segment_offsets)


def _normalize_edits(edits: Iterable[dict | None]) -> Iterable[tuple[int, int, str]]:
    for edit in edits:
        if edit and edit["start"] is not None:
            yield edit["start"], edit["length"] or 0, edit["replacement"] or ""


def _sum_chunks(values: list[int], chunk_size: int) -> list[int]:
    return [
        sum(values[start : start + chunk_size])
        for start in range(0, len(values), chunk_size)
    ]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _build_tree_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    char_sums: list[list[int]],
    token_sums: list[list[int]],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "n_tokens": pa.array([sums[1] for sums in token_sums], pa.int64()),
            "char_sums": pa.array(char_sums, pa.list_(pa.int32())),
            "token_sums": pa.array(token_sums, pa.list_(pa.int32())),
        }
    )
