"""Standard fraud reports. Each uses a single scan, with map-side aggregation before any shuffle.

Where a report takes ``copies``, it is the number of payments each row represents (see ``preaggregate_payments``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from ledgerloom.functions.numbers import percent
from ledgerloom.functions.payments import (
    TRANSFER_OR_CASH_OUT_TYPES,
    day_no,
    drains_sender,
    flag_outcomes,
    is_fraud,
    received_totals,
    volume_totals,
)


def preaggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate the row count (``copies``) and total ``amount`` by hour, type, label and flag for reuse across reports.

    Payments with a null amount are grouped separately so that averages can exclude them.
    """
    grouped = payments.groupBy(
        "step",
        "type",
        "isfraud",
        "isflaggedfraud",
        isnull("amount").alias("lacks_amount"),
    )
    return grouped.agg(
        count("*").alias("copies"), F.sum("amount").alias("amount")
    ).drop("lacks_amount")


def type_summary(payments: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Return the count, total amount and average amount per type, largest total first."""
    avg_amount = F.sum("amount") / F.sum(when(isnotnull("amount"), copies))
    return (
        payments.groupBy("type")
        .agg(
            F.sum(lit(copies)).alias("cnt"),
            F.sum("amount").alias("total_amount"),
            avg_amount.alias("avg_amount"),
        )
        .orderBy(desc("total_amount"), "type")
    )


def fraud_rate(payments: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Return the fraud percentage per type, highest first. Unlabelled payments count towards the total."""
    return (
        payments.groupBy("type")
        .agg(
            F.sum(lit(copies)).alias("total_tx"),
            F.sum(col("isfraud") * copies).alias("fraud_tx"),
        )
        .withColumn("fraud_percent", percent(col("fraud_tx"), col("total_tx")))
        .orderBy(desc("fraud_percent"), "type")
    )


def drained_accounts(payments: DataFrame) -> DataFrame:
    """Return all payments that leave the sender's balance at zero."""
    return payments.where(drains_sender()).select(
        "step",
        "type",
        "amount",
        "nameorig",
        "oldbalanceorg",
        "newbalanceorig",
        "isfraud",
    )


def drained_accounts_preview(payments: DataFrame, rows: int = 20) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of ``drained_accounts``. The scan stops once the limit is reached."""
    return drained_accounts(payments).limit(rows)


def frauds_per_step(payments: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Count fraudulent payments per hour, in time order. Hours without fraud are omitted."""
    fraud_count = F.sum(lit(copies)).alias("frauds_per_step")
    return payments.where(is_fraud()).groupBy("step").agg(fraud_count).orderBy("step")


def top_recipients(
    payments: DataFrame,
    types: Sequence[str] = TRANSFER_OR_CASH_OUT_TYPES,
    top_n: int = 10,
) -> DataFrame:
    """Return the accounts that received the most money through the given payment types (potential money mules)."""
    return get_top_by_total_received(
        payments.where(col("type").isin(*types))
        .groupBy("namedest")
        .agg(*received_totals()),
        top_n,
    )


def get_top_by_total_received(recipients: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the recipients with the highest ``total_received``, breaking ties by ascending name."""
    return recipients.orderBy(desc("total_received"), "namedest").limit(top_n)


def flag_confusion(payments: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Count the source system flag's true positives, false positives and false negatives; nulls for empty input."""
    counts = [
        F.sum(when(condition, copies).otherwise(0)).alias(name)
        for name, condition in flag_outcomes().items()
    ]
    return payments.agg(*counts)


def sum_amount_by_step(payments: DataFrame) -> DataFrame:
    """Sum the amount per hour, in time order. Charts depend on the name ``daily_sum``, although a step is an hour."""
    return (
        payments.groupBy("step").agg(F.sum("amount").alias("daily_sum")).orderBy("step")
    )


def day_type_totals(payments: DataFrame) -> DataFrame:
    """Cube volume and fraud losses by day and type. ``grain`` distinguishes subtotals from null keys."""
    # The cube expands each input row into four, so pre-aggregate to the finest grain first.
    base_totals = payments.groupBy(day_no().alias("day_no"), "type").agg(
        *volume_totals(), F.sum(when(is_fraud(), col("amount"))).alias("fraud_amount")
    )
    measures = ["cnt", "fraud_tx", "total_amount", "fraud_amount"]
    grain = get(lit(["day_type", "day", "type", "all"]), grouping_id().cast("int"))
    return (
        base_totals.cube("day_no", "type")
        .agg(
            grain.alias("grain"),
            *(zeroifnull(F.sum(name)).alias(name) for name in measures)
        )
        .select("grain", "day_no", "type", *measures)
    )
