"""Evaluation of simple alert rules against the fraud label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from ledgerloom.functions.payments import (
    drains_sender,
    is_flagged,
    is_fraud,
    is_labelled,
    is_transfer_or_cash_out,
)
from ledgerloom.operators.payments.outliers import (
    is_above_threshold,
    compute_type_thresholds,
)
from ledgerloom.operators.payments.reports import top_recipients
from ledgerloom.plans.distributions import with_cumulative_counts
from ledgerloom.plans.joins import lookup


def evaluate_rules(payments: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each fraud signal and for their logical OR, ``any``.

    Thresholds and top recipients are derived from all payments, but only labelled payments are evaluated.
    """
    top_accounts = [
        row.namedest
        for row in top_recipients(payments).collect()
        if row.namedest is not None
    ]
    signals = {
        "flag": is_flagged(),
        "drained": drains_sender(),
        "outlier": is_above_threshold(),
        "top_recipient": is_transfer_or_cash_out() & col("namedest").isin(top_accounts),
    }
    predictions = (
        lookup(
            payments.where(is_labelled()), compute_type_thresholds(payments), ["type"]
        )
        .select(
            "isfraud",
            *(
                coalesce(signal, lit(False)).alias(name)
                for name, signal in signals.items()
            )
        )
        .withColumn("any", greatest(*signals))
    )
    confusion_matrices = [
        struct(
            lit(name).alias("rule_name"),
            count_if(col(name) & is_fraud()).alias("true_positives"),
            count_if(col(name) & ~is_fraud()).alias("false_positives"),
            count_if(~col(name) & is_fraud()).alias("false_negatives"),
            count_if(~col(name) & ~is_fraud()).alias("true_negatives"),
        )
        for name in [*signals, "any"]
    ]
    true_positives = col("true_positives")
    return (
        predictions.agg(array(*confusion_matrices).alias("cards"))
        .select(inline("cards"))
        .withColumn(
            "precision_rate",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def compute_threshold_curve(payments: DataFrame) -> DataFrame:
    """Compute a precision-recall curve per type, using each fraudulent amount as an inclusive alert threshold."""
    histogram = (
        payments.where(is_labelled())
        .dropna(subset=["type", "amount"])
        .groupBy("type", "amount")
        .agg(count("*").alias("cnt"), count_if(is_fraud()).alias("fraud"))
    )
    alert_count = col("cnt_total") - col("cnt_below")
    true_positives = col("fraud_total") - col("fraud_below")
    return (
        with_cumulative_counts(histogram, ["type"], "amount", ["cnt", "fraud"])
        .where(col("fraud") > 0)
        .select(
            "type",
            col("amount").alias("threshold"),
            alert_count.alias("alerts"),
            true_positives.alias("caught"),
            (true_positives / alert_count).alias("precision_rate"),
            (true_positives / col("fraud_total")).alias("recall_rate"),
        )
    )
