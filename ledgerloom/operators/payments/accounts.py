"""Per-account payment aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.functions.payments import drains_sender, is_fraud


def summarize_by_sender(payments: DataFrame) -> DataFrame:
    """Return the payment count and total amount for each sender."""
    return payments.groupBy("nameorig").agg(
        count("*").alias("tx_count"), F.sum("amount").alias("total_sent")
    )


def build_account_profiles(payments: DataFrame) -> DataFrame:
    """Return one row per account summarizing its activity as sender and recipient, for fraud investigations.

    Counterparties are counted from distinct account pairs, which avoids skew on hub accounts.
    """

    def build_leg(account_col: str, is_sender: bool, fraud_flag: Column) -> Column:
        return struct(
            col(account_col).alias("account"),
            lit(is_sender).alias("sends"),
            fraud_flag.alias("fraud"),
        )

    is_self_payment = col("nameorig").eqNullSafe(col("namedest"))
    legs = payments.select(
        "step",
        "amount",
        drains_sender().alias("drains"),
        inline(
            array(
                build_leg("nameorig", True, is_fraud()),
                build_leg("namedest", False, is_fraud() & ~is_self_payment),
            )
        ),
    )
    counterparties = (
        payments.where(col("nameorig") != col("namedest"))
        .select(
            least("nameorig", "namedest").alias("a"),
            greatest("nameorig", "namedest").alias("b"),
        )
        .distinct()
        .select(explode(array("a", "b")).alias("account"), lit(True).alias("contact"))
    )
    is_sender = col("sends")
    return (
        legs.unionByName(counterparties, allowMissingColumns=True)
        .where(col("account").isNotNull())
        .groupBy("account")
        .agg(
            count_if(is_sender).alias("sent_count"),
            count_if(~is_sender).alias("received_count"),
            zeroifnull(F.sum(when(is_sender, col("amount")))).alias("sent_amount"),
            zeroifnull(F.sum(when(~is_sender, col("amount")))).alias("received_amount"),
            count("contact").alias("counterparties"),
            count_if(is_sender & col("drains")).alias("drained_count"),
            count_if("fraud").alias("fraud_tx"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )
