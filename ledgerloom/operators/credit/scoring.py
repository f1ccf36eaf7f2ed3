"""Predict each client's probability of being overdue with logistic regression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    zeroifnull,
)

from ledgerloom.operators import learning
from ledgerloom.operators.credit.portfolio import (
    MEASURE_RANGES,
    MEASURES,
    has_label,
    is_overdue,
)
from ledgerloom.operators.learning import Features, LogisticModel


def is_holdout() -> Column:
    """Return whether the client is held out of training for evaluation (every fifth client ID)."""
    return col("client_id") % 5 == 0


def _scale_measure(measure: str) -> Column:
    """Scale a measure so its usual range maps to [-0.5, 0.5], clipping to [-1, 1]. Nulls are imputed as the midpoint."""
    low, high = MEASURE_RANGES[measure]
    scaled = zeroifnull((col(measure) - (low + high) / 2) / (high - low))
    return least(greatest(scaled, lit(-1.0)), lit(1.0))


def _build_features() -> Features:
    return {
        **{name: _scale_measure(name) for name in MEASURES},
        **{f"no_{name}": col(name).isNull() for name in MEASURES},
        "debt_burden": log1p(try_divide("debt", "income")) / 2,
    }


def train_overdue_model(clients: DataFrame) -> LogisticModel:
    """Train on labelled clients outside the holdout set, using only score, income and debt."""
    return learning.fit(
        clients.where(has_label() & ~is_holdout()),
        _build_features(),
        is_overdue(),
        regularisation=1e-3,
    )


def score_clients(model: LogisticModel, clients: DataFrame) -> DataFrame:
    """Add the ``held_out`` flag and the predicted ``probability``, which is never null."""
    return clients.withColumns(
        {"held_out": is_holdout(), "probability": model.probability(_build_features())}
    )


def evaluate_overdue_model(scored_clients: DataFrame) -> DataFrame:
    """Evaluate the model's ranking of holdout clients against a baseline that ranks by low credit score alone."""
    signals = {
        "model": col("probability"),
        "low_score": -_scale_measure("credit_score"),
    }
    return learning.evaluate_signals(
        scored_clients.where(has_label() & col("held_out")), signals, is_overdue()
    )
