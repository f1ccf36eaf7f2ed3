"""Tests for credit portfolio reporting, synthetic data generation and segmentation."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.jobs import credit as jobs
from ledgerloom.operators.credit import portfolio, segments
from ledgerloom.operators.credit.portfolio import MEASURE_RANGES, MEASURES
from ledgerloom.queries import credit
from ledgerloom.sources import releases
from ledgerloom.sources.tables import read_table
from tests.support.compare import assert_same_rows, check_concurrently, to_tuples
from tests.support.tables import frame, write_tables


def clients(spark, *rows):
    columns = (*MEASURES, "overdue")
    return frame(
        spark,
        "credit_clients",
        [{"client_id": n, **dict(zip(columns, row))} for n, row in enumerate(rows)],
    )


def test_report_interpolates_median_and_breaks_mode_ties_by_lowest_value(
    spark, tmp_path
):
    rows = [(300, 1, 1, "yes"), (500, 1, 1, "no"), (601,), (850,), ()]
    jobs.write_report(clients(spark, *rows), str(tmp_path))
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "status": "success",
        "metrics": {"median_credit_score": 550.5, "mode_overdue": "no"},
        "sample_size": 5,
    }


def test_generated_clients_are_uniform_and_independent(spark, large_dir):
    clients_pdf = credit.generate(spark, large_dir).toArrow().to_pandas()
    size = read_table(spark, large_dir, "credit_clients").count()
    tolerance = 2.5 / np.sqrt(size)
    assert sorted(clients_pdf.client_id) == list(range(1, size + 1))
    assert (clients_pdf.credit_score.min(), clients_pdf.credit_score.max()) == (
        300,
        850,
    )
    for name, (low, high) in MEASURE_RANGES.items():
        empirical_cdf = (
            np.bincount(clients_pdf[name] - low, minlength=high - low + 1).cumsum()
            / size
        )
        assert (
            np.abs(
                empirical_cdf - np.arange(1, high - low + 2) / (high - low + 1)
            ).max()
            < tolerance
        )
    assert set(clients_pdf.overdue) == {"yes", "no"}
    numeric_pdf = clients_pdf.assign(overdue=clients_pdf.overdue == "yes").astype(float)
    assert numeric_pdf.overdue.mean() == pytest.approx(0.3, abs=tolerance)
    assert np.abs(numeric_pdf.corr().to_numpy() - np.eye(5)).max() < 2 * tolerance


def test_generated_clients_depend_on_seed_but_not_partitioning(spark):
    baseline_rows = to_tuples(portfolio.generate(spark, 50))
    assert (
        to_tuples(portfolio.generate(spark, 5000).where("client_id <= 50"))
        == baseline_rows
    )
    assert to_tuples(portfolio.generate(spark, 50, seed=1)) != baseline_rows
    assert portfolio.generate(spark, 0).isEmpty()


def generate_correlated_clients(size=4000):
    """Generate clients with nearly collinear features, so score quartiles are a near-optimal clustering."""
    rng = np.random.default_rng(1)
    rank = rng.uniform(size=size)
    income, debt = (
        base + span * (rank + 0.03 * rng.normal(size=size))
        for base, span in ((6e4, 12e4), (2e4, 6e4))
    )
    rows = (
        np.column_stack([np.arange(size), 300 + 550 * rank, income, debt])
        .astype(int)
        .tolist()
    )
    return [dict(zip(("client_id", *MEASURES), row)) for row in rows]


def test_segments_converge_with_lower_inertia_than_score_quartiles(
    spark, medium_dir, odd_dir, tmp_path
):
    def check(tables):
        segmented_df = read_table(spark, tables, "credit_clients").join(
            credit.segments(spark, tables), "client_id"
        )
        segmented_pdf = (
            segmented_df.toArrow()
            .to_pandas()
            .sort_values(["credit_score", "client_id"])
        )
        assert segmented_pdf.segment.isna().equals(
            segmented_pdf[list(MEASURES)].isna().any(axis=1)
        )
        measures_pdf = segmented_pdf[list(MEASURES)].dropna()
        points = (
            (measures_pdf - measures_pdf.mean()) / measures_pdf.std(ddof=0)
        ).to_numpy()

        def squared_distances(labels):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in range(4)]
            )
            return ((points[:, None] - centroids) ** 2).sum(axis=2)

        assignments = segmented_pdf.segment.dropna().to_numpy(int)
        idx = np.arange(len(points))
        quartile = 4 * idx // len(points)
        assert set(assignments) == {0, 1, 2, 3}
        assert (
            squared_distances(assignments).argmin(axis=1) == assignments
        ).mean() >= 0.97
        assert (
            squared_distances(assignments)[idx, assignments].sum()
            < squared_distances(quartile)[idx, quartile].sum()
        )

    check_concurrently(
        check,
        [
            medium_dir,
            odd_dir,
            write_tables(tmp_path, credit_clients=generate_correlated_clients()),
        ],
    )


def test_segmentation_raises_when_not_converged(spark, small_dir):
    with pytest.raises(segments.SegmentConvergenceError):
        segments.segments(read_table(spark, small_dir, "credit_clients"), max_passes=1)


def test_segments_do_not_depend_on_partitioning(spark, small_dir):
    clients_df = read_table(spark, small_dir, "credit_clients")
    assert_same_rows(
        segments.segments(clients_df), segments.segments(clients_df.repartition(5))
    )


def test_partial_totals_are_exact_per_segment():
    low, high = -(2**31), 2**31 - 1
    batch = pa.record_batch(
        dict.fromkeys(MEASURES, pa.array([low, high, high] * 1000, pa.int32()))
    )
    assign_segments = partial(
        segments._nearest_centroid_vectorized,
        [(-1e9,) * 3, (0.0,) * 3, (1e9,) * 3],
        (1.0,) * 3,
    )
    (totals,) = segments._compute_partial_totals([assign_segments], iter([batch]))
    assert [tuple(row.values()) for row in totals.to_pylist()] == [
        (0, segment, size, *[size * value] * 3, *[size * value**2] * 3)
        for segment, size, value in [(0, 1000, low), (2, 2000, high)]
    ]


def test_vectorized_nearest_centroid_matches_spark_expression_including_ties(spark):
    clients_df = clients(
        spark, *np.random.default_rng(2).integers(0, 7, (500, 3)).tolist()
    )
    centroids = [(1.0, 1.0, 1.0), (5.0, 1.0, 3.0), (1.0, 5.0, 3.0), (3.0, 3.0, 5.0)]
    scales = (0.1, 0.1, 0.1)
    (batch,) = (
        clients_df.withColumn("segment", segments._nearest_centroid(centroids, scales))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    assert (
        segments._nearest_centroid_vectorized(centroids, scales, batch).tolist()
        == batch["segment"].to_pylist()
    )


def test_four_distinct_points_yield_four_segments_despite_skew(spark, tmp_path):
    clients_df = clients(
        spark, *[(500, 7, 0)] * 200, (501, 7, 0), (500, 7, 1), (850, 7, 1), (None, 7, 1)
    )
    jobs.segment_portfolio(clients_df, str(tmp_path))
    profiles_df = releases.find(spark, str(tmp_path)).table("profiles").drop("segment")
    expected = [
        (200, 500.0, 7.0, 0.0),
        (1, 501.0, 7.0, 0.0),
        (1, 500.0, 7.0, 1.0),
        (1, 850.0, 7.0, 1.0),
    ]
    assert_same_rows(profiles_df, expected)


def test_too_few_distinct_points_yield_fewer_segments(spark):
    assert to_tuples(
        segments.segments(clients(spark, (1, 2, 3), (1, 2, 3))).select("segment")
    ) == [(0,), (0,)]
    assert to_tuples(
        segments.segments(clients(spark, (1, None, 3))).select("segment")
    ) == [(None,)]
