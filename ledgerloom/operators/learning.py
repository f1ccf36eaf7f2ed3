"""Training, scoring and evaluation of binary classifiers."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    try_divide,
    zeroifnull,
)

from ledgerloom import filesystem
from ledgerloom.plans.distributions import with_cumulative_counts
from ledgerloom.plans.scratch import materialize, stage
from ledgerloom.plans.workers import map_batches

# Boolean or numeric features by name. Numeric features are scaled to roughly [-1, 1], and nulls are treated as 0.
Features = Mapping[str, Column]

# Fixed-point scales for the per-row gradient and Hessian terms, so that their sums are exact in any order.
_SLOPE_UNIT, _CURVATURE_UNIT = 2.0**-32, 2.0**-28
# Baseline L2 penalty that keeps the weights finite if a class is missing.
_L2_PENALTY = 0.1
# Training stops when a step's expected log-likelihood gain per row falls below this threshold.
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_ITERATIONS = 50


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients, persisted as human-readable JSON for auditing."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Features) -> Column:
        """Return the positive-class probability as a native column expression that is never null."""
        log_odds = sum(
            (
                weight * _to_double_or_zero(features[name])
                for name, weight in self.weights.items()
            ),
            self.intercept,
        )
        return 1 / (1 + exp(-log_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, overwriting any existing file."""
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**json.loads(filesystem.read_text(spark, path)))


def fit(
    df: DataFrame, features: Features, label: Column, regularisation: float
) -> LogisticModel:
    """Fit a logistic regression to all rows by Newton's method, with a ridge penalty on the standardised weights.

    Each of the roughly ten iterations computes the gradient and Hessian in one parallel scan. The sums are exact, so
    the same rows produce a bit-identical model regardless of partitioning, which MLlib does not guarantee.
    """
    columns = [
        _to_double_or_zero(column).alias(f"x{i}")
        for i, column in enumerate([label, lit(1), *features.values()])
    ]
    training_data = stage(df.select(columns))
    weights = np.zeros(len(features) + 1)
    penalty = None
    for _ in range(_MAX_ITERATIONS if training_data.rows else 0):
        gradient, hessian = _compute_gradient_and_hessian(training_data.frame, weights)
        if penalty is None:
            # With all weights at zero, the Hessian is a quarter of the features' second moments.
            penalty = _L2_PENALTY + regularisation * 4 * (
                np.diag(hessian) - hessian[0] ** 2 / hessian[0, 0]
            )
        gradient += penalty * weights
        step = np.linalg.solve(hessian + np.diag(penalty), gradient)
        weights = weights - step
        if gradient @ step < _CONVERGENCE_TOLERANCE * training_data.rows:
            break
    training_data.discard()
    intercept, *coefficients = weights.tolist()
    return LogisticModel(intercept, dict(zip(features, coefficients)))


def _compute_gradient_and_hessian(
    training_data: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the negative log-likelihood."""
    partial_sums = map_batches(
        training_data, partial(_shares, weights), "cell bigint, units bigint"
    )
    totals = sorted(
        partial_sums.groupBy("cell")
        .agg(F.sum(col("units").cast("decimal(28)")))
        .collect()
    )
    matrix = np.array([float(units) for _, units in totals]).reshape(-1, len(weights))
    return matrix[0] * _SLOPE_UNIT, matrix[1:] * _CURVATURE_UNIT


def _shares(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label, *columns = (column.to_numpy() for column in batch.columns)
        features = np.array(columns)
        predicted = (
            1
            + np.tanh(
                sum(weight * column for weight, column in zip(weights, columns)) / 2
            )
        ) / 2
        gradient = np.rint(features * (predicted - label) / _SLOPE_UNIT).sum(axis=1)
        hessian_factor = np.rint(
            features * np.sqrt(predicted * (1 - predicted) / _CURVATURE_UNIT)
        )
        units = (
            np.vstack([gradient, hessian_factor @ hessian_factor.T])
            .astype(np.int64)
            .ravel()
        )
        yield pa.record_batch({"cell": np.arange(len(units)), "units": units})


def evaluate_signals(
    df: DataFrame, signals: Mapping[str, Column], label: Column
) -> DataFrame:
    """Compute the ROC AUC (ties count half), mean value and positive label rate for each ``signal``.

    Nulls are treated as 0. Signals are compared at single precision to limit the number of distinct values to sort.
    """
    signal_columns = [
        zeroifnull(signal.cast("float")).alias(name) for name, signal in signals.items()
    ]
    histogram = (
        df.select(label.alias("label"), *signal_columns)
        .unpivot("label", list(signals), "signal", "value")
        .groupBy("signal", "value")
        .agg(
            count_if("label").alias("positives"),
            count_if(~col("label")).alias("negatives"),
        )
    )
    positives = col("positives")
    negatives = col("negatives")
    sample_size = F.sum(positives + negatives)
    u_statistic = F.sum(positives * (col("negatives_below") + negatives / 2))
    return (
        with_cumulative_counts(
            materialize(histogram), ["signal"], "value", ["negatives"]
        )
        .groupBy("signal")
        .agg(
            sample_size.alias("sample_size"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("area_under_roc"),
            (F.sum(col("value") * (positives + negatives)) / sample_size).alias(
                "mean_value"
            ),
            (F.sum(positives) / sample_size).alias("positive_share"),
        )
    )
