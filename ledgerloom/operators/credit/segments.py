"""Client segmentation using k-means on standardised score, income and debt.

K-means runs from two initialisations, k-means++ and the means of equal-sized score buckets, and keeps the result with
the lower inertia. Inertia never increases, so the segments are never worse than the score-bucket baseline.

Initial centroids are sampled by hash and means are computed from integer sums, so results do not depend on
partitioning, which Spark's built-in k-means does not guarantee. Each iteration is one scan that returns a few rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    pmod,
    stddev_pop,
    xxhash64,
)

from ledgerloom.operators.credit.portfolio import MEASURES
from ledgerloom.plans.ordered import with_rank
from ledgerloom.plans.workers import map_batches

Point = tuple[float, ...]
# Assigns a cluster label to each point in a batch.
Grouping = Callable[[pa.RecordBatch], np.ndarray]

# A run has converged when the relative decrease in inertia (sum of squared distances) falls below this threshold.
_CONVERGENCE_TOLERANCE = 1e-4
_SQUARED_COLUMNS = tuple(f"{name}2" for name in MEASURES)


class SegmentConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of passes."""


@dataclass
class _KMeansState:
    """The best ``centres`` so far, their inertia (``distance``), and the next candidates (``trial``), if any."""

    centres: list[Point]
    trial: list[Point] | None
    distance: float = math.inf

    def advance(self, totals: list[Row], scales: Point) -> None:
        """Update the state from the trial's per-segment totals. Stop on convergence or if a segment is empty."""
        inertia = (
            _compute_inertia(totals, scales)
            if len(totals) == len(self.trial)
            else math.inf
        )
        is_improving = inertia < self.distance * (1 - _CONVERGENCE_TOLERANCE)
        if inertia < self.distance:
            self.centres, self.distance = self.trial, inertia
        self.trial = _compute_centroids(totals) if is_improving else None


def segments(
    clients: DataFrame, num_segments: int = 4, seed: int = 42, max_passes: int = 300
) -> DataFrame:
    """Add a 0-based ``segment`` label, which is null for clients with a missing measure."""
    ranked = with_rank(
        clients.select("client_id", *MEASURES).dropna(), ["credit_score", "client_id"]
    )
    points = ranked.frame
    scales = _compute_scale_factors(ranked.frame)
    initial_centres = _init_centroids(points, scales, num_segments, seed)
    if not initial_centres:
        return clients.withColumn("segment", lit(None).cast("int"))
    score_buckets = points.select(
        *MEASURES,
        floor(col("rank") * len(initial_centres) / ranked.rows).alias("group"),
    )
    (bucket_totals,) = _totals(score_buckets, [lambda batch: batch["group"].to_numpy()])
    runs = [
        _KMeansState(centres, centres)
        for centres in (initial_centres, _compute_centroids(bucket_totals))
    ]
    passes = 0
    while active_runs := [run for run in runs if run.trial]:
        if (passes := passes + 1) > max_passes:
            raise SegmentConvergenceError(
                f"The segments still improve after {max_passes} passes"
            )
        groupings = [
            partial(_nearest_centroid_vectorized, run.trial, scales)
            for run in active_runs
        ]
        for run, totals in zip(
            active_runs, _totals(points.select(*MEASURES), groupings)
        ):
            run.advance(totals, scales)
    ranked.discard()
    return clients.withColumn(
        "segment",
        _nearest_centroid(min(runs, key=lambda run: run.distance).centres, scales),
    )


def summarize_segments(segmented_clients: DataFrame) -> DataFrame:
    """Compute the client count and the mean of each measure per segment."""
    return (
        segmented_clients.where(col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            count("*").alias("sample_size"),
            *(avg(name).alias(f"mean_{name}") for name in MEASURES),
        )
    )


def _compute_scale_factors(points: DataFrame) -> Point:
    """Return 1 / stddev per measure, or 0 if constant. Single precision masks differences due to summation order."""
    stddevs = points.agg(*(stddev_pop(name).cast("float") for name in MEASURES)).first()
    return tuple(1 / stddev if stddev else 0.0 for stddev in stddevs)


def _squared_distances(centres: list[Point], scales: Point) -> Column:
    def squared_distance_to(centre: Point) -> Column:
        deltas = [
            (col(name) - coord) * scale
            for name, coord, scale in zip(MEASURES, centre, scales)
        ]
        return sum(delta * delta for delta in deltas)

    return array(*map(squared_distance_to, centres))


def _nearest_centroid(centres: list[Point], scales: Point) -> Column:
    distances = _squared_distances(centres, scales)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _nearest_centroid_vectorized(
    centres: list[Point], scales: Point, batch: pa.RecordBatch
) -> np.ndarray:
    """Vectorized, bit-identical equivalent of ``_nearest_centroid`` that is much faster for the repeated passes."""
    columns = [batch[name].to_numpy().astype(np.float64) for name in MEASURES]

    def squared_distance_to(centre: Point) -> np.ndarray:
        return sum(
            np.square((column - coord) * scale)
            for column, coord, scale in zip(columns, centre, scales)
        )

    return np.argmin(list(map(squared_distance_to, centres)), axis=0)


def _init_centroids(
    points: DataFrame, scales: Point, num_segments: int, seed: int
) -> list[Point]:
    """Sample centroids with k-means++, weighting each point by its squared distance to the nearest chosen centroid."""
    centres: list[Point] = []
    for index in range(num_segments):
        weight = array_min(_squared_distances(centres, scales)) if centres else lit(1.0)
        uniform = (
            pmod(xxhash64(lit(f"{seed}:{index}"), "client_id"), lit(1 << 50)) + 0.5
        ) / (1 << 50)
        candidates = points.where(weight > 0).withColumn("lot", -log(uniform) / weight)
        sampled_row = candidates.orderBy("lot", "client_id").first()
        if sampled_row is None:
            break
        centres.append(tuple(float(sampled_row[name]) for name in MEASURES))
    return centres


def _totals(points: DataFrame, groupings: Sequence[Grouping]) -> list[list[Row]]:
    """For each grouping, compute every cluster's size and the exact sum and sum of squares of each measure."""
    fields = [f"{name} bigint" for name in ("grouping", "segment", "size", *MEASURES)]
    fields += [f"{name} decimal(38)" for name in _SQUARED_COLUMNS]
    partial_totals = map_batches(
        points, partial(_compute_partial_totals, groupings), ", ".join(fields)
    )
    sums = [F.sum(name).alias(name) for name in ("size", *MEASURES, *_SQUARED_COLUMNS)]
    rows = sorted(partial_totals.groupBy("grouping", "segment").agg(*sums).collect())
    return [
        [row for row in rows if row.grouping == grouping_id]
        for grouping_id in range(len(groupings))
    ]


def _compute_partial_totals(
    groupings: Sequence[Grouping], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    field_types = dict.fromkeys(("grouping", "segment", "size", *MEASURES), pa.int64())
    schema = pa.schema(field_types | dict.fromkeys(_SQUARED_COLUMNS, pa.decimal128(38)))
    for batch in batches:
        values, rows = (
            np.array([batch[name].to_numpy() for name in MEASURES], dtype=np.int64),
            [],
        )
        for grouping_id, grouping in enumerate(groupings):
            labels = grouping(batch)
            for label in np.flatnonzero(np.bincount(labels)):
                members = values.compress(labels == label, axis=1)
                rows.append(
                    (
                        grouping_id,
                        label,
                        members.shape[1],
                        *members.sum(axis=1),
                        *map(_sum_of_squares, members),
                    )
                )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def _sum_of_squares(values: np.ndarray) -> int:
    """Sum the squares using 16-bit halves, since just a few squared 32-bit integers can overflow a 64-bit sum."""
    high, low = values >> 16, values & 0xFFFF
    return (int(high @ high) << 32) + (int(high @ low) << 17) + int(low @ low)


def _compute_centroids(totals: list[Row]) -> list[Point]:
    return [tuple(row[name] / row.size for name in MEASURES) for row in totals]


def _compute_inertia(totals: list[Row], scales: Point) -> float:
    return sum(
        (int(row[f"{name}2"]) * row.size - row[name] ** 2) / row.size * scale**2
        for row in totals
        for name, scale in zip(MEASURES, scales)
    )
