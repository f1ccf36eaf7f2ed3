"""Training, scoring and evaluation of the payment fraud model."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, lit, pmod, sin

from ledgerloom.functions.payments import (
    HOURS_PER_DAY,
    PAYMENT_TYPES,
    SIDES,
    balance_check_status,
    drains_sender,
    is_flagged,
    is_fraud,
    is_labelled,
    log_amount,
    sends_whole_balance,
)
from ledgerloom.operators import learning
from ledgerloom.operators.learning import Features, LogisticModel

# Centre (a typical amount, about 22,000) and scale (an extreme deviation) used to normalise the log amount.
_USUAL_SIZE, _SIZE_SPREAD = 10, 10


def _build_features() -> Features:
    """Build row-level feature expressions, excluding the label and the source system's flag."""
    hour_angle = pmod("step", lit(HOURS_PER_DAY)) * (2 * math.pi / HOURS_PER_DAY)
    statuses = {side: balance_check_status(side) for side in SIDES}
    return {
        **{name.lower(): col("type") == name for name in PAYMENT_TYPES},
        "size": (log_amount() - _USUAL_SIZE) / _SIZE_SPREAD,
        "no_amount": col("amount").isNull(),
        "whole_thousands": col("amount") % 1000 == 0,
        "drains_sender": drains_sender(),
        "sends_whole_balance": sends_whole_balance(),
        "recipient_was_empty": col("oldbalancedest") == 0,
        **{
            f"{side}_{status}": statuses[side] == status
            for side in SIDES
            for status in ("untracked", "mismatch")
        },
        # Cyclical encoding with two harmonics lets the risk peak at any time of day.
        **{
            f"{fn.__name__}_{harmonic}": fn(harmonic * hour_angle)
            for fn in (sin, cos)
            for harmonic in (1, 2)
        },
    }


def train_fraud_model(payments: DataFrame) -> LogisticModel:
    """Fit a logistic regression model on all labelled payments."""
    return learning.fit(
        payments.where(is_labelled()),
        _build_features(),
        is_fraud(),
        regularisation=1e-4,
    )


def score_payments(model: LogisticModel, payments: DataFrame) -> DataFrame:
    """Add ``score``, the predicted fraud probability. It is never null and requires no shuffle."""
    return payments.withColumn("score", model.probability(_build_features()))


def evaluate_fraud_model(scored: DataFrame) -> DataFrame:
    """Compare the model's ranking performance on labelled payments against the heuristic baselines."""
    signals = {
        "model": col("score"),
        "flag": is_flagged(),
        "drained": drains_sender(),
        "amount": col("amount"),
    }
    return learning.evaluate_signals(scored.where(is_labelled()), signals, is_fraud())
