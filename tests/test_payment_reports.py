"""Tests for fraud report edge cases, row ordering and physical plans."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgerloom.operators.payments import outliers, reports, trends
from ledgerloom.queries import fraud_reports
from ledgerloom.schemas import PAYMENT
from ledgerloom.sources.tables import read_table
from tests.support.compare import assert_same_rows, get_physical_plan, to_tuples
from tests.support.tables import payments, read_rows


def amounts(spark, **by_type):
    return payments(
        spark,
        *(
            {"type": tx_type, "amount": float(x)}
            for tx_type, values in by_type.items()
            for x in values
        ),
    )


def test_outliers_use_population_stddev(spark):
    outliers_df = outliers.amount_outliers(amounts(spark, DEBIT=[10] * 9 + [20, 100]))
    assert to_tuples(outliers_df.select("type", "amount")) == [("DEBIT", 100.0)]


def test_outlier_detection_is_numerically_stable_for_large_amounts(spark):
    outliers_df = outliers.amount_outliers(
        amounts(spark, DEBIT=[1e14 + amount for amount in [10] * 9 + [20, 100]])
    )
    assert to_tuples(outliers_df.select("amount")) == [(1e14 + 100,)]


def test_outliers_exclude_low_constant_and_borderline_amounts(spark):
    # With nine equal amounts, any different tenth amount is exactly three standard deviations from the mean.
    borderline = {f"edge{high}": [0.1] * 9 + [high / 7] for high in range(1, 40)}
    payments_df = amounts(
        spark, single=[5], equal=[0.1] * 7, low=[100] * 30 + [-5000], **borderline
    )
    assert outliers.amount_outliers(payments_df).isEmpty()


def test_sigma_clipping_removes_masked_outliers_and_stops_at_max_iterations(spark):
    payments_df = amounts(
        spark,
        nested=[1] * 50 + [100, 1e6],
        endless=[1] * 50 + [100.0**power for power in range(1, 14)],
    )
    stats = {
        row.type: row
        for row in outliers.compute_sigma_clipped_stats(payments_df).collect()
    }
    assert tuple(stats["nested"]) == ("nested", 2, 50, 2, 1.0, 0.0, 1.0)
    assert (
        stats["endless"].rounds,
        stats["endless"].removed,
        stats["endless"].max_kept,
    ) == (10, 10, 1e6)


def test_top_recipients_breaks_ties_by_name_and_sorts_null_totals_last(spark):
    rows = [{"namedest": name} for name in ("b", "B", None)] + [
        {"namedest": "A", "amount": None}
    ]
    assert [
        row.namedest for row in reports.top_recipients(payments(spark, *rows)).collect()
    ] == [None, "B", "b", "A"]


def test_mule_cashout_window_spans_0_to_24_hours_inclusive(spark):
    cash_outs = [
        {"type": "CASH_OUT", "nameorig": "B", "step": step} for step in (9, 10, 34, 35)
    ]
    result_df = trends.find_mule_cashouts(payments(spark, {"step": 10}, *cash_outs))
    assert to_tuples(
        result_df.select("cashouts", "cashed_amount", "first_cashout_step")
    ) == [(2, 20.0, 10)]


def test_recipient_velocity_counts_distinct_senders_over_24_hours_at_max_step(spark):
    max_step = 2**31 - 1
    sender_steps = [
        ("X", max_step - 24),
        ("Y", max_step - 23),
        ("Y", max_step),
        (None, max_step),
    ]
    result_df = trends.compute_recipient_velocity(
        payments(
            spark, *({"nameorig": name, "step": step} for name, step in sender_steps)
        )
    )
    expected = [(max_step - 24, 1, 1), (max_step - 23, 2, 2), (max_step, 3, 1)]
    assert_same_rows(result_df.select("step", "tx_24h", "senders_24h"), expected)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (fraud_reports.type_summary, "total_amount", True),
        (fraud_reports.fraud_rate, "fraud_percent", True),
        (fraud_reports.top_recipients, "total_received", True),
        (fraud_reports.frauds_per_step, "step", False),
        (fraud_reports.export_step_totals, "step", False),
    ],
)
def test_reports_are_sorted_with_null_as_lowest_value(
    spark, odd_dir, query, column, descending
):
    values = [
        float("-inf") if row[column] is None else row[column]
        for row in query(spark, odd_dir).collect()
    ]
    assert values == sorted(values, reverse=descending)


def test_load_check_returns_sample_rows_with_total_count(spark, odd_dir, empty_dir):
    stored_rows = [
        tuple(row[name] for name in PAYMENT.names)
        for row in read_rows(odd_dir, "transactions")
    ]
    sample_rows = to_tuples(fraud_reports.load_check(spark, odd_dir))
    assert [row[-1] for row in sample_rows] == [len(stored_rows)] * 10
    assert Counter(row[:-1] for row in sample_rows) <= Counter(stored_rows)
    assert fraud_reports.load_check(spark, empty_dir).isEmpty()


def test_previews_are_subsets_of_full_reports(spark, medium_dir):
    payments_df = read_table(spark, medium_dir, "transactions")
    for preview, full_report, size in [
        (reports.drained_accounts_preview, reports.drained_accounts, 20),
        (outliers.amount_outliers_preview, outliers.amount_outliers, 50),
    ]:
        preview_counts = Counter(to_tuples(preview(payments_df)))
        assert preview_counts.total() == size and preview_counts <= Counter(
            to_tuples(full_report(payments_df))
        )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    drained_plan = get_physical_plan(fraud_reports.drained_accounts(spark, small_dir))
    assert (
        "EqualTo(newbalanceorig,0.0)" in drained_plan and "Exchange" not in drained_plan
    )
    assert "struct<type:string,isfraud:int>" in get_physical_plan(
        fraud_reports.fraud_rate(spark, small_dir)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        fraud_reports.top_recipients(spark, small_dir)
    )
    assert "hashpartitioning" not in get_physical_plan(
        fraud_reports.amount_outliers(spark, small_dir)
    )


def test_preaggregation_preserves_report_results(spark, odd_dir):
    payments_df = read_table(spark, odd_dir, "transactions")
    payments_df = payments_df.union(payments_df.where("step % 2 = 0"))
    preaggregated_df = reports.preaggregate_payments(payments_df)
    assert preaggregated_df.count() < payments_df.count()
    for report in (
        reports.type_summary,
        reports.fraud_rate,
        reports.frauds_per_step,
        reports.flag_confusion,
    ):
        assert_same_rows(report(preaggregated_df, col("copies")), report(payments_df))
    assert_same_rows(
        reports.sum_amount_by_step(preaggregated_df),
        reports.sum_amount_by_step(payments_df),
    )
