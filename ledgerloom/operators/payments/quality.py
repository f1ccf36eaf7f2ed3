"""Data quality checks on loaded payments: completeness, uniqueness, timeliness and consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, zeroifnull

from ledgerloom.functions.payments import SIDES, balance_check_status, day_no, is_fraud
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import stage
from ledgerloom.schemas import PAYMENT


def row_count(payments: DataFrame) -> DataFrame:
    """Return a single row with the payment count as ``cnt``."""
    return payments.agg(count("*").alias("cnt"))


def preview(payments: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary payments. The scan stops once the limit is reached."""
    return payments.select(PAYMENT.names).limit(num_rows)


def load_check(payments: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return a preview with the table's total row count added to each row."""
    return preview(payments, num_rows).withColumn("cnt", row_count(payments).scalar())


def audit_loads(payments: DataFrame) -> DataFrame:
    """Count late arrivals, null steps and duplicates (of the same or an earlier load) per daily load."""
    deduplicated = payments.groupBy(PAYMENT.names).agg(
        F.min("load_day").alias("load_day")
    )
    first_seen_counts = deduplicated.groupBy("load_day").agg(
        count("*").alias("originals")
    )
    load_stats = payments.groupBy("load_day").agg(
        count("*").alias("cnt"),
        count_if(col("load_day") > day_no()).alias("late_rows"),
        count_if(col("step").isNull()).alias("no_step_rows"),
    )
    return (
        load_stats.join(first_seen_counts, "load_day", "left")
        .withColumn("repeated_rows", col("cnt") - zeroifnull("originals"))
        .drop("originals")
    )


def diff_restatement(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return kept, dropped and added row counts and the amount change for each hour ``incoming`` would overwrite.

    Reloading an hour drops all its existing rows, so this diff reveals an incomplete batch beforehand. Payments have
    no primary key, so they are compared on all columns as multisets.
    """
    staged = stage(
        incoming.select(PAYMENT.names), first=F.min("step"), last=F.max("step")
    )
    new, step = staged.frame, col("step")
    # The range filter lets the scan skip the rest of the history. Wrapping step in a struct makes the join null-safe.
    in_range = existing.where(
        step.between(staged.metrics["first"], staged.metrics["last"]) | step.isNull()
    )
    hour = struct(step).alias("hour")
    old = lookup(
        in_range.select(*PAYMENT.names, hour),
        new.select(hour).distinct(),
        ["hour"],
        "left_semi",
    ).drop("hour")
    old_count = col("before")
    new_count = col("after")
    matched_count = least(old_count, new_count)
    return (
        old.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .groupBy(PAYMENT.names)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy("step")
        .agg(
            F.sum(matched_count).alias("kept"),
            F.sum(old_count - matched_count).alias("dropped"),
            F.sum(new_count - matched_count).alias("added"),
            zeroifnull(F.sum((new_count - old_count) * col("amount"))).alias(
                "amount_change"
            ),
        )
    )


def reconcile_balances(payments: DataFrame) -> DataFrame:
    """Check balance changes against payment amounts, and count payments and fraud per type, side and check status."""
    status_counts = payments.groupBy(
        "type", *(balance_check_status(side).alias(side) for side in SIDES)
    ).agg(count("*").alias("cnt"), count_if(is_fraud()).alias("fraud_tx"))
    return (
        status_counts.unpivot(
            ["type", "cnt", "fraud_tx"], list(SIDES), "side", "verdict"
        )
        .groupBy("type", "side", "verdict")
        .agg(F.sum("cnt").alias("cnt"), F.sum("fraud_tx").alias("fraud_tx"))
    )
