"""Helpers for filtering documents by id and passing their text to Python workers in size-bounded batches."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import stage
from ledgerloom.plans.workers import map_batches

# Intermediate arrays take about 20x the size of the text. Each row counts as a minimum size to cover per-row arrays.
_SLICE_BYTES = 3 << 20
_ROW_BYTES = 256
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Maximum number of hash buckets (four bytes each) that ``prefilter_by_ids`` broadcasts.
_FILTER_CELLS = 1 << 22


def select_id_and_text(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def identity() -> Column:
    """Return a composite key of id and text hash that distinguishes rows with null or duplicate ids. It sorts by id."""
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("version")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``identity`` marked ``kept`` in ``verdicts``.

    ``verdicts`` must have a row with the ``doc_id`` of every input row. If ids alone identify the kept rows, they are
    selected with a bitmap, which avoids shuffling text as long as the bitmap can be broadcast.
    """
    keyed_df = docs.select(
        col("doc_id").cast("long"),
        identity().alias("identity"),
        struct("*").alias("row"),
    )
    id_stats = verdicts.groupBy("doc_id").agg(
        count("doc_id").alias("rows"), bool_or("kept").alias("kept")
    )
    kept_ids = stage(id_stats.where("kept"), ambiguous=count_if(col("rows") != 1))
    if not kept_ids.metrics["ambiguous"]:
        return filter_by_ids(keyed_df, kept_ids.frame).select("row.*")
    return (
        keyed_df.dropDuplicates(["identity"])
        .join(verdicts.where("kept"), "identity", "left_semi")
        .select("row.*")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``. A bitmap fits up to 64 times as many ids in a broadcast."""
    word_index = expr("shiftright(bigint(doc_id), 6)")
    bit_mask = expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = lookup(docs.withColumn("_word", word_index), bitmap, ["_word"], "inner")
    return joined_df.where(col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``, allowing false positives, so a later join shuffles less text."""
    hash_bucket = pmod(F.hash(col("doc_id").cast("long")), lit(_FILTER_CELLS))
    id_buckets = ids.select(hash_bucket.alias("_wanted_cell")).distinct()
    return docs.join(
        broadcast(id_buckets), hash_bucket == id_buckets["_wanted_cell"], "left_semi"
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder`` (default ``TOKENIZER_DIR``). All executors need read access."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batch slices holding a few megabytes of ``text``. A single longer text is never split.

    Sets the session's Arrow batch size to about the slice size unless it is already configured. Spark's default would
    keep several off-heap copies of about 64 MB per task.
    """
    conf = df.sparkSession.conf
    conf.set(
        _ARROW_BATCH_BYTES_KEY,
        conf.get(_ARROW_BATCH_BYTES_KEY, str(_SLICE_BYTES * 15 // 16)),
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                func,
                slice_batch(
                    batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                ),
            )
        # Workers are reused across tasks, and their allocators would otherwise retain freed memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return map_batches(df, process_batches, schema)


def slice_batch(
    batch: pa.RecordBatch, row_bytes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices of bounded size in bytes."""
    slice_ids = (
        np.cumsum(np.maximum(row_bytes, _ROW_BYTES), dtype=np.int64) // _SLICE_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)
