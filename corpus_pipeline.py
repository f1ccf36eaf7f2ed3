"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. Every stage except the last preserves its input columns. Empty input produces empty output.
"""

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import exact_dedup, packing, simhash, substring_dedup, toxicity
from ledgerloom.llm.documents import resolve_tokenizer_path
from ledgerloom.llm.queries import read_documents, read_labels
from ledgerloom.llm.stored_run import CheckpointedRun
from ledgerloom.plans.scratch import releasing_shuffles, stage_in_isolated_scope
from ledgerloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``sf_dir`` and drop documents scoring 0.7 or higher. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster, using four-word shingles and a maximum Hamming distance of 4.

    Documents with no words hash to zero.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first. A document is dropped only if this empties it."""
    return substring_dedup.deduplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized document chunks into 4,096-token sequences. Null or empty text yields only the end token."""
    return packing.pack(
        packing.tokenize_and_split(
            docs, resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE)
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet in shared cluster storage."""
    docs, staged = read_documents(spark, sf_dir), None
    with releasing_shuffles(spark):
        for _, stage_fn in STAGES:
            previous, staged = staged, stage_in_isolated_scope(
                partial(stage_fn, spark, docs, sf_dir)
            )
            docs = staged.frame
            if previous:
                previous.discard()
    return docs


def export(spark: SparkSession, data_dir: str, target: str) -> CheckpointedRun:
    """Run all stages, checkpoint each in ``target``, and write the packed token ids as ``sequences``.

    An interrupted run resumes after the last completed stage.
    """
    docs = read_documents(spark, data_dir)
    checkpointed_run = CheckpointedRun(
        spark, target, docs, read_labels(spark, data_dir)
    )
    *cleaning_stages, (packing_name, packing_fn) = STAGES
    for name, stage_fn in cleaning_stages:
        docs = checkpointed_run.step(name, partial(stage_fn, spark, docs, data_dir))
    layout = checkpointed_run.step(
        packing_name, partial(packing_fn, spark, docs, data_dir)
    )
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE), with_ids=True
    )
    checkpointed_run.step("sequences", partial(packing.assemble, layout, chunks))
    return checkpointed_run


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="a new folder for the results, or that of a stopped run"
    )
    args = parser.parse_args()
    print(
        json.dumps(export(build_session(), args.data_dir, args.target).steps, indent=2)
    )


if __name__ == "__main__":
    main()
