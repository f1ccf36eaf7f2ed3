"""Unsupervised anomaly scoring for payments.

Based on Goldstein and Dengel, "Histogram-based outlier score" (2012). Each feature is binned and contributes the
surprisal of its bin, in bits, among payments of the same type. The score is the sum over all features, so every
score can be explained by its largest term.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    floor,
    lit,
    log2,
    map_from_entries,
    nullifzero,
    pmod,
    rint,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ledgerloom.functions.payments import (
    HOURS_PER_DAY,
    PAYMENT_TYPES,
    balance_check_status,
    log_amount,
    sends_whole_balance,
)
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import materialize

ANOMALY_FEATURES = (
    "amount_size",
    "hour_of_day",
    "sender_balance",
    "recipient_balance",
    "sender_habit",
    "recipient_habit",
)

_OUTPUT_COLUMNS = ("step", "type", "amount", "nameorig", "namedest", "isfraud")
# Sum log amounts as integer thousandths so that bin assignment does not depend on partitioning.
_LOG_AMOUNT_SCALE = 1000


def score_anomalies(payments: DataFrame) -> DataFrame:
    """Return every payment with a non-null ``score`` in bits and its top contributing feature as ``main_reason``."""
    with_log_amount = payments.withColumn(
        "size", rint(log_amount() * _LOG_AMOUNT_SCALE).try_cast("int")
    )
    # Pool rare types under index 0: on its own, a type with a single payment could never score as anomalous.
    type_index = zeroifnull(array_position(lit(list(PAYMENT_TYPES)), col("type")))
    binned = with_log_amount.select(
        *_OUTPUT_COLUMNS, "size", type_index.alias("kind"), *_payment_feature_bins()
    )
    for feature, account_col in (
        ("sender_habit", "nameorig"),
        ("recipient_habit", "namedest"),
    ):
        account_stats = with_log_amount.groupBy(account_col).agg(
            count("size").alias("seen"), F.sum("size").alias("sizes")
        )
        with_stats = lookup(
            binned, account_stats.where("seen > 1"), [account_col], keys=payments
        )
        binned = with_stats.withColumn(feature, _log_ratio_to_account_mean()).drop(
            "seen", "sizes"
        )
    binned = materialize(binned.drop("size"))

    # Missing values are a data quality issue and contribute nothing to the score.
    terms = array(
        *(
            zeroifnull(try_element_at(f"{feature}_bits", feature))
            for feature in ANOMALY_FEATURES
        )
    )
    max_term_position = array_position("terms", array_max("terms")).cast("int")
    return (
        binned.join(broadcast(_compute_surprisal(binned)), "kind", "left")
        .withColumn("terms", terms)
        .select(
            *_OUTPUT_COLUMNS,
            sum(col("terms")[i] for i in range(len(ANOMALY_FEATURES))).alias("score"),
            element_at(lit(list(ANOMALY_FEATURES)), max_term_position).alias(
                "main_reason"
            ),
        )
    )


def _payment_feature_bins() -> list[Column]:
    """Return bin columns for the row-level features. A bin is null where its input is missing."""

    def bin_balance(side: str, is_special_case: Column) -> Column:
        status_index = array_position(
            lit(["ok", "mismatch", "untracked"]), balance_check_status(side)
        )
        return (
            when(is_special_case, 0)
            .otherwise(nullifzero(status_index))
            .alias(f"{side}_balance")
        )

    return [
        floor(col("size") / _LOG_AMOUNT_SCALE).alias("amount_size"),
        pmod("step", lit(HOURS_PER_DAY)).cast("bigint").alias("hour_of_day"),
        bin_balance("sender", is_special_case=sends_whole_balance()),
        bin_balance(
            "recipient",
            is_special_case=(col("oldbalancedest") == 0) & (col("newbalancedest") > 0),
        ),
    ]


def _log_ratio_to_account_mean() -> Column:
    """Bin the log ratio (clipped at 0) of the amount to the geometric mean of the account's other payments, if any."""
    leave_one_out_mean = (col("sizes") - col("size")) / (col("seen") - 1)
    log_ratio = floor((col("size") - leave_one_out_mean) / _LOG_AMOUNT_SCALE)
    return when(log_ratio < 0, 0).otherwise(log_ratio)


def _compute_surprisal(binned: DataFrame) -> DataFrame:
    """Build a bin-to-surprisal map per feature for each of the six ``kind`` values. Log scaling keeps the maps small."""
    surprisal = log2(
        F.sum("count").over(Window.partitionBy("kind", "trait")) / col("count")
    )
    entries = {
        feature: when(col("trait") == feature, struct("bin", "bits"))
        for feature in ANOMALY_FEATURES
    }
    return (
        binned.groupBy("kind", *ANOMALY_FEATURES)
        .count()
        .unpivot(["kind", "count"], list(ANOMALY_FEATURES), "trait", "bin")
        .dropna()
        .groupBy("kind", "trait", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("bits", surprisal)
        .groupBy("kind")
        .agg(
            *(
                map_from_entries(collect_list(entry)).alias(f"{feature}_bits")
                for feature, entry in entries.items()
            )
        )
    )
