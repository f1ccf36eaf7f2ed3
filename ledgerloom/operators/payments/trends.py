"""Rolling-window payment metrics at hourly grain.

Payments are pre-aggregated by hour before any window function, so window partition size depends on the number of
hours covered rather than on the payment volume of a type or account.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from ledgerloom.functions.payments import (
    HOURS_PER_DAY,
    is_transfer_or_cash_out,
    volume_totals,
)
from ledgerloom.plans.joins import lookup


def _hour_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("hour")


def _with_hour(payments: DataFrame) -> DataFrame:
    """Drop null steps and add ``hour``, the step cast to bigint so that adding an offset cannot overflow."""
    return payments.where(col("step").isNotNull()).withColumn(
        "hour", col("step").cast("bigint")
    )


def compute_hourly_trend(payments: DataFrame) -> DataFrame:
    """Compute volume and fraud per type and hour, with the rolling 24-hour fraud rate and cumulative fraud count."""
    window_24h = _hour_ordered_window("type").rangeBetween(1 - HOURS_PER_DAY, 0)
    return (
        _with_hour(payments.groupBy("type", "step").agg(*volume_totals()))
        .withColumns(
            {
                "cnt_24h": F.sum("cnt").over(window_24h),
                "fraud_share_24h": F.sum("fraud_tx").over(window_24h)
                / F.sum("cnt").over(window_24h),
                "fraud_to_date": F.sum("fraud_tx").over(_hour_ordered_window("type")),
            }
        )
        .drop("hour")
    )


def compute_recipient_velocity(payments: DataFrame) -> DataFrame:
    """Compute rolling 24-hour transfer and cash-out totals and distinct sender counts per recipient and hour.

    Each sender emits +1 in the hour it appears and -1 after 24 hours or at its next appearance, whichever is first.
    A running sum of these deltas gives the exact distinct count without collecting each recipient's set of senders.
    """
    hourly_totals = (
        _with_hour(
            payments.where(is_transfer_or_cash_out() & col("namedest").isNotNull())
        )
        .groupBy("namedest", "nameorig", "hour")
        .agg(count("*").alias("cnt"), F.sum("amount").alias("amount"))
        .withColumn(
            "returns", lead("hour").over(_hour_ordered_window("namedest", "nameorig"))
        )
    )
    sender_delta = col("nameorig").isNotNull().cast("int")
    start_event = struct("hour", "cnt", "amount", sender_delta.alias("senders"))
    end_event = struct(
        least("returns", col("hour") + HOURS_PER_DAY).alias("hour"),
        lit(0).alias("cnt"),
        lit(None).alias("amount"),
        (-sender_delta).alias("senders"),
    )
    window_24h = _hour_ordered_window("namedest").rangeBetween(1 - HOURS_PER_DAY, 0)
    return (
        hourly_totals.select("namedest", inline(array(start_event, end_event)))
        .groupBy("namedest", "hour")
        .agg(*(F.sum(name).alias(name) for name in ("cnt", "amount", "senders")))
        .withColumns(
            {
                "tx_24h": F.sum("cnt").over(window_24h),
                "received_24h": coalesce(F.sum("amount").over(window_24h), lit(0.0)),
                "senders_24h": F.sum("senders").over(_hour_ordered_window("namedest")),
            }
        )
        .where(col("cnt") > 0)
        .select(
            "namedest",
            col("hour").cast("int").alias("step"),
            "tx_24h",
            "received_24h",
            "senders_24h",
        )
    )


def find_mule_cashouts(
    payments: DataFrame, within_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Find transfers whose recipient cashes out 0 to ``within_hours`` hours later, with the cash-out totals.

    Totals are computed once per account and hour and then joined back, which avoids a many-to-many join between the
    transfers and cash-outs of a high-volume account.
    """
    valid_payments = payments.where(col("step").isNotNull() & (col("amount") > 0))
    is_cashout = col("type") == "CASH_OUT"
    account = when(is_cashout, col("nameorig")).otherwise(col("namedest"))
    hourly_totals = (
        valid_payments.where(is_transfer_or_cash_out() & account.isNotNull())
        .groupBy(account.alias("account"), "step")
        .agg(
            bool_or(~is_cashout).alias("receives"),
            count_if(is_cashout).alias("cnt"),
            F.sum(when(is_cashout, col("amount"))).alias("cashed"),
        )
    )
    lookahead_window = _hour_ordered_window("account").rangeBetween(0, within_hours)
    cashout_cols = {
        "cashouts": F.sum("cnt").over(lookahead_window),
        "cashed_amount": F.sum("cashed").over(lookahead_window),
        "first_cashout_step": F.min(when(col("cnt") > 0, col("step"))).over(
            lookahead_window
        ),
    }
    cashout_totals = (
        _with_hour(hourly_totals)
        .withColumns(cashout_cols)
        .where(col("receives") & (col("cashouts") > 0))
        .select(col("account").alias("namedest"), "step", *cashout_cols)
    )
    transfers = valid_payments.where(col("type") == "TRANSFER").select(
        "step", "nameorig", "namedest", "amount", "isfraud"
    )
    return lookup(transfers, cashout_totals, ["namedest", "step"], "inner").select(
        *transfers.columns, *cashout_cols
    )
