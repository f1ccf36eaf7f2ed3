"""Quality filtering by perplexity under a language model trained on trusted text.

Based on Wenzek et al., "CCNet" (2020). Typical perplexity varies by language, so each language has its own threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from ledgerloom.llm import kneser_ney
from ledgerloom.llm.documents import filter_by_ids, select_id_and_text
from ledgerloom.plans.distributions import with_cumulative_counts
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import materialize, releasing_shuffles, stage


def train_on_trusted(docs: DataFrame, labels: DataFrame) -> kneser_ney.TrigramModel:
    """Train a trigram model on all documents whose ``doc_id`` has a ``quality`` label of 1."""
    with releasing_shuffles(docs.sparkSession):
        trusted = stage(
            filter_by_ids(select_id_and_text(docs), labels.where(col("quality") == 1))
        )
    model = kneser_ney.train(trusted.frame)
    trusted.discard()
    return model


def classify(
    docs: DataFrame, model: kneser_ney.TrigramModel, quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the per-language ``threshold`` and a ``kept`` flag for each row.

    The threshold is the exact ``quantile`` within the language: the lowest perplexity with at least that fraction of
    rows at or below it. Rows at or below the threshold are kept. A null ``lang`` is treated as a separate language.
    Text with no words has a null perplexity and is not kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    # Wrap the join keys in structs to make the joins null-safe.
    doc_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("document")
    lang_key = struct("lang")
    scores = kneser_ney.compute_perplexities(docs, model).select(doc_key, "perplexity")
    scored = materialize(
        lookup(docs.select(doc_key, lang_key.alias("language")), scores, ["document"])
    )
    histogram = (
        scored.dropna(subset="perplexity").groupBy("language", "perplexity").count()
    )
    thresholds = (
        with_cumulative_counts(histogram, ["language"], "perplexity", ["count"])
        .where((col("count_below") + col("count")) / col("count_total") >= quantile)
        .groupBy("language")
        .agg(F.min("perplexity").alias("threshold"))
    )
    is_kept = coalesce(col("perplexity") <= col("threshold"), lit(False)).alias("kept")
    return lookup(scored, thresholds, ["language"]).select(
        "document.*", "language.*", "perplexity", "threshold", is_kept
    )
