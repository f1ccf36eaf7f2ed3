"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (``doc_id``, ``text``, ``lang``) and, for training, ``labels`` (``doc_id``,
``quality``, ``toxic``). Each ``*_SQL`` constant is DuckDB reference SQL for a query's result or its leading columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from ledgerloom.llm import (
    bpe,
    exact_dedup,
    language_id,
    packing,
    perplexity_filter,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
)
from ledgerloom.llm.documents import resolve_tokenizer_path
from ledgerloom.sources.tables import table_path

_BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotator labels, which cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


QUALITY_SIGNALS_SQL = r"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
phrases AS (
  SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
         unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
  FROM split),
repeats AS (SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS words FROM repeats, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(split.words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.words, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, whether it is too short or repetitive, and whether it passes all rules."""
    evaluated = quality_rules.apply_rules(
        read_documents(spark, data_dir), report=_BASE_SIGNALS
    )
    too_short, repetitive = (
        rule.condition(_BASE_SIGNALS) for rule in quality_rules.BASE_RULES
    )
    return evaluated.select(
        "doc_id", *_BASE_SIGNALS, (too_short | repetitive).alias("base_failed"), "kept"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents)
WINDOW same AS (PARTITION BY folded)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return (
        exact_dedup.build_index(read_documents(spark, data_dir))
        .groups()
        .drop("identity")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on all text labelled high quality; reject the worst 10% per language."""
    docs = read_documents(spark, data_dir)
    return perplexity_filter.classify(
        docs, perplexity_filter.train_on_trusted(docs, read_labels(spark, data_dir))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, holding out a quarter of the corpus for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    models = language_id.train(
        docs.where(~held_out),
        resolve_tokenizer_path(language_id.SENTENCEPIECE_MODEL_FILE),
    )
    return language_id.identify(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(bpe.MULTILINGUAL_RANKS)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's sequence id and offset."""
    return packing.pack(
        packing.tokenize_and_split(
            read_documents(spark, data_dir),
            resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its text alone, holding out a third of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    scored = toxicity.score(
        docs, toxicity.train(docs, read_labels(spark, data_dir).where(~held_out))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "matched_clauses"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear earlier in the corpus, and report the removed spans."""
    deduped = substring_dedup.remove_duplicate_spans(read_documents(spark, data_dir))
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped.withColumns(
        {"n_removed": size("removed"), "removed_bytes": removed_bytes}
    )
