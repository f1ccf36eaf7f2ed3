"""Tests for supervised models and anomaly scores, evaluated on labels not used in training."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, when

from ledgerloom.jobs import credit as credit_jobs
from ledgerloom.jobs import payments as payment_jobs
from ledgerloom.operators import learning
from ledgerloom.operators.credit import scoring as credit_scoring
from ledgerloom.operators.payments import anomalies
from ledgerloom.queries import credit, investigations
from ledgerloom.sources.tables import read_table
from tests.support.compare import check_concurrently, to_tuples
from tests.support.tables import payments, read_rows


def area_under_roc(scores, is_positive):
    ranks = pd.Series(scores, dtype=float).rank().to_numpy()
    positives = np.sum(is_positive)
    negatives = np.sum(~is_positive)
    return (ranks[np.asarray(is_positive)].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_auc_by_signal(output_dir):
    lines = [
        line
        for part in (output_dir / "quality").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    return {row["signal"]: row["area_under_roc"] for row in map(json.loads, lines)}


def test_fraud_model_outperforms_baselines_on_out_of_time_holdout(
    spark, large_dir, tmp_path
):
    scored_df = payment_jobs.fraud_model(
        read_table(spark, large_dir, "transactions"), str(tmp_path)
    )
    holdout_pdf = scored_df.where("isfraud IN (0, 1)").toArrow().to_pandas()
    signals = {
        "model": holdout_pdf.score,
        "amount": holdout_pdf.amount.fillna(0),
        "flag": holdout_pdf.isflaggedfraud == 1,
        "drained": (holdout_pdf.newbalanceorig == 0) & (holdout_pdf.amount > 0),
    }
    auc_by_signal = {
        name: area_under_roc(signal, holdout_pdf.isfraud == 1)
        for name, signal in signals.items()
    }
    assert read_auc_by_signal(tmp_path) == pytest.approx(auc_by_signal, abs=1e-5)
    assert auc_by_signal.pop("model") > max(auc_by_signal.values()) + 0.05


def test_fraud_scores_do_not_depend_on_flags_holdout_labels_or_partitioning(
    spark, medium_dir, tmp_path
):
    payments_df = read_table(spark, medium_dir, "transactions")
    label = when(col("step") <= 240, col("isfraud")).otherwise(1)
    relabelled_df = payments_df.withColumns(
        {"isfraud": label, "isflaggedfraud": lit(1)}
    ).repartition(5)
    expected_df = payment_jobs.fraud_model(payments_df, str(tmp_path / "first")).select(
        "score"
    )
    actual_df = payment_jobs.fraud_model(
        relabelled_df, str(tmp_path / "second")
    ).select("score")
    assert sorted(to_tuples(expected_df)) == sorted(to_tuples(actual_df))


def test_overdue_model_meets_credit_score_baseline_and_is_calibrated(
    spark, large_dir, tmp_path
):
    scored_df = credit_jobs.overdue_model(
        read_table(spark, large_dir, "credit_clients"), str(tmp_path)
    )
    holdout_pdf = (
        scored_df.where("held_out AND overdue IN ('yes', 'no')").toArrow().to_pandas()
    )
    assert (holdout_pdf.client_id % 5 == 0).all()
    is_overdue = holdout_pdf.overdue == "yes"
    auc_by_signal = {
        "model": area_under_roc(holdout_pdf.probability, is_overdue),
        "low_score": area_under_roc(-holdout_pdf.credit_score.fillna(575), is_overdue),
    }
    assert read_auc_by_signal(tmp_path) == pytest.approx(auc_by_signal, abs=1e-5)
    assert auc_by_signal["model"] >= auc_by_signal["low_score"]
    assert holdout_pdf.probability.mean() == pytest.approx(is_overdue.mean(), abs=0.01)


def test_holdout_labels_do_not_leak_into_overdue_model(spark, small_dir):
    clients_df = read_table(spark, small_dir, "credit_clients")
    relabelled_df = clients_df.withColumn(
        "overdue", when(col("client_id") % 5 == 0, "yes").otherwise(col("overdue"))
    )
    assert credit_scoring.train_overdue_model(
        clients_df
    ) == credit_scoring.train_overdue_model(relabelled_df.repartition(3))


def test_model_learns_from_small_scale_feature(spark):
    train_df = spark.range(4000, numPartitions=4)
    features = {"fine": (col("id") % 2) / 50}
    model = learning.fit(train_df, features, col("id") % 2 == 1, regularisation=1e-4)
    low, high = sorted(
        to_tuples(train_df.select(model.probability(features)).distinct())
    )
    assert low < (0.4,) and high > (0.6,)


def test_all_rows_are_scored_for_edge_case_and_empty_inputs(spark, odd_dir, empty_dir):
    def check(tables):
        steps = [row["step"] for row in read_rows(tables, "transactions")]
        for query, expected_count, max_score in [
            (investigations.fraud_model, sum((step or 0) > 240 for step in steps), 1),
            (investigations.anomaly_scores, len(steps), 100),
            (credit.overdue_model, len(read_rows(tables, "credit_clients")), 1),
        ]:
            scored_df = query(spark, tables)
            scores = to_tuples(
                scored_df.select(
                    "score" if "score" in scored_df.columns else "probability"
                )
            )
            assert len(scores) == expected_count and all(
                0 <= score <= max_score for (score,) in scores
            )

    check_concurrently(check, [odd_dir, empty_dir])


def test_anomaly_scores_detect_fraud_without_labels(spark, large_dir):
    scored_pdf = (
        investigations.anomaly_scores(spark, large_dir)
        .where("isfraud IN (0, 1)")
        .toArrow()
        .to_pandas()
    )
    assert area_under_roc(scored_pdf.score, scored_pdf.isfraud == 1) > 0.85


def test_typical_amount_is_anomalous_for_low_value_sender(spark):
    typical_rows = [{"nameorig": f"C{i % 20}", "amount": 5000.0} for i in range(200)]
    sender_rows = [
        {"nameorig": "thrifty", "amount": amount} for amount in [5.0] * 30 + [5000.0]
    ]
    top_row = (
        anomalies.score_anomalies(payments(spark, *typical_rows, *sender_rows))
        .orderBy(desc("score"))
        .first()
    )
    assert (top_row.nameorig, top_row.amount, top_row.main_reason) == (
        "thrifty",
        5000.0,
        "sender_habit",
    )


def test_log_ratio_to_account_mean_is_null_without_history(spark):
    stats_df = spark.sql(
        "VALUES (5000, NULL, NULL), (5000, 2, 7000), (2000, 2, 7000) AS habits(size, seen, sizes)"
    )
    assert to_tuples(stats_df.select(anomalies._log_ratio_to_account_mean())) == [
        (None,),
        (3,),
        (0,),
    ]
