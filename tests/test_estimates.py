"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

from pyspark.sql.functions import col, lit

from ledgerloom.operators.credit.portfolio import MEASURES
from ledgerloom.operators.payments import estimates
from ledgerloom.queries import credit, investigations
from tests.support.compare import check_concurrently
from tests.support.tables import read_rows


def assert_quantiles(rows, pairs, levels, level_scale, tolerance):
    """Assert that ``(*group, level, count, estimate)`` rows match ``(group, value)`` pairs within a rank tolerance."""
    values_by_group = defaultdict(list)
    for group, value in sorted(
        (pair for pair in pairs if pair[1] is not None), key=lambda pair: pair[1]
    ):
        values_by_group[group].append(value)
    actual = {tuple(row[:-2]): row[-2:] for row in rows}
    assert len(rows) == len(actual) == len(values_by_group) * len(levels)
    for group, sorted_values in values_by_group.items():
        for level in levels:
            count, estimate = actual[(*group, level)]
            assert (
                count == len(sorted_values)
                and sorted_values[0] <= estimate <= sorted_values[-1]
            )
            assert (
                bisect_left(sorted_values, estimate)
                <= (level / level_scale + tolerance) * count + 1
            )
            assert (
                bisect_right(sorted_values, estimate)
                >= (level / level_scale - tolerance) * count - 1
            )


def test_amount_quantiles(spark, large_dir, odd_dir, empty_dir):
    def check(tables):
        pairs = [
            ((row["type"],), row["amount"]) for row in read_rows(tables, "transactions")
        ]
        actual = investigations.amount_quantiles(spark, tables).collect()
        assert_quantiles(actual, pairs, (500, 900, 990, 999), 1000, 0.0005)

    check_concurrently(check, [large_dir, odd_dir, empty_dir])


def test_quantiles_stay_within_tolerance_when_input_exceeds_sketch_capacity(spark):
    size = 5_000_000
    payments_df = spark.range(size, numPartitions=16).select(
        lit("DEBIT").alias("type"), col("id").alias("amount")
    )
    for row in estimates.estimate_amount_quantiles(payments_df).collect():
        assert abs(row.amount - size * row.permille / 1000) <= 0.0005 * size


def test_credit_quartiles(spark, large_dir, odd_dir, empty_dir):
    def check(tables):
        clients = read_rows(tables, "credit_clients")
        pairs = [
            ((row["overdue"], measure), row[measure])
            for row in clients
            for measure in MEASURES
        ]
        assert_quantiles(
            credit.quartiles(spark, tables).collect(), pairs, (25, 50, 75), 100, 0.001
        )

    check_concurrently(check, [large_dir, odd_dir, empty_dir])


def test_distinct_accounts(spark, large_dir, odd_dir, empty_dir):
    def check(tables):
        payments_by_day = defaultdict(list)
        for row in read_rows(tables, "transactions"):
            if row["step"] is not None:
                payments_by_day[ceil(row["step"] / 24)].append(row)
        actual = sorted(investigations.distinct_accounts(spark, tables).collect())
        assert [row[:2] for row in actual] == [
            (day, len(payments_by_day[day])) for day in sorted(payments_by_day)
        ]
        for role, column in (("senders", "nameorig"), ("recipients", "namedest")):
            accounts_to_date = set()
            for row in actual:
                accounts = {
                    payment[column] for payment in payments_by_day[row.day_no]
                } - {None}
                accounts_to_date |= accounts
                for estimate, exact in (
                    (row[role], len(accounts)),
                    (row[f"{role}_to_date"], len(accounts_to_date)),
                ):
                    assert abs(estimate - exact) <= max(0.05 * exact, 2)

    check_concurrently(check, [large_dir, odd_dir, empty_dir])
