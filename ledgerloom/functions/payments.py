"""Predicates and aggregate expressions over payment columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, log1p, signum, when

HOURS_PER_DAY = 24
# Common payment types. The column may contain other values.
PAYMENT_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")
# Mule accounts use these payment types to forward or withdraw funds.
TRANSFER_OR_CASH_OUT_TYPES = ("TRANSFER", "CASH_OUT")
# Balances have cent precision, so a half-cent tolerance separates rounding error from a real mismatch.
BALANCE_TOLERANCE = 0.005

_BALANCE_COLUMNS = {
    "sender": ("oldbalanceorg", "newbalanceorig", -1),
    "recipient": ("oldbalancedest", "newbalancedest", 1),
}
SIDES = tuple(_BALANCE_COLUMNS)


def is_fraud() -> Column:
    """Check whether the payment is labelled as fraud."""
    return col("isfraud") == 1


def is_labelled() -> Column:
    """Check whether the payment has a valid fraud label (0 or 1)."""
    return col("isfraud").isin(0, 1)


def is_flagged() -> Column:
    """Check whether the source system flagged the payment as fraud."""
    return col("isflaggedfraud") == 1


def is_transfer_or_cash_out() -> Column:
    """Check whether the payment is a transfer or a cash-out."""
    return col("type").isin(*TRANSFER_OR_CASH_OUT_TYPES)


def has_both_accounts() -> Column:
    """Check whether the sender and recipient are both non-null."""
    return col("nameorig").isNotNull() & col("namedest").isNotNull()


def drains_sender() -> Column:
    """Check whether the amount is positive and the sender's new balance is zero, even if it was already zero."""
    return (col("newbalanceorig") == 0) & (col("amount") > 0)


def sends_whole_balance() -> Column:
    """Check whether the amount is positive and equals the sender's previous balance, within tolerance."""
    return (col("amount") > 0) & (
        F.abs(col("oldbalanceorg") - col("amount")) <= BALANCE_TOLERANCE
    )


def log_amount() -> Column:
    """Return the signed log1p transform of the amount."""
    return signum("amount") * log1p(F.abs("amount"))


def day_no() -> Column:
    """Convert the hourly step to a day number. Steps 1 to 24 are day 1."""
    return ceil(col("step") / HOURS_PER_DAY).cast("int")


def balance_check_status(side: str) -> Column:
    """Reconcile the ``sender`` or ``recipient`` balance change with the amount: ok, mismatch, untracked or unknown."""
    old_balance_col, new_balance_col, sign = _BALANCE_COLUMNS[side]
    old_balance = col(old_balance_col)
    new_balance = col(new_balance_col)
    expected = old_balance + when(col("type") == "CASH_IN", -sign).otherwise(
        sign
    ) * col("amount")
    return (
        when(expected.isNull() | new_balance.isNull(), "unknown")
        .when((old_balance == 0) & (new_balance == 0), "untracked")
        .when(F.abs(new_balance - expected) <= BALANCE_TOLERANCE, "ok")
        .otherwise("mismatch")
    )


def volume_totals() -> list[Column]:
    """Return the aggregate expressions ``cnt``, ``fraud_tx`` and ``total_amount``."""
    return [
        count("*").alias("cnt"),
        count_if(is_fraud()).alias("fraud_tx"),
        F.sum("amount").alias("total_amount"),
    ]


def received_totals() -> list[Column]:
    """Return the aggregate expressions ``total_received`` and ``tx_count``."""
    return [F.sum("amount").alias("total_received"), count("*").alias("tx_count")]


def flag_outcomes() -> dict[str, Column]:
    """Return confusion matrix predicates for the source system's fraud flag. Values other than 0 or 1 never match."""
    return {
        "true_positives": is_flagged() & is_fraud(),
        "false_positives": is_flagged() & (col("isfraud") == 0),
        "false_negatives": (col("isflaggedfraud") == 0) & is_fraud(),
    }
