"""Tests for order pagination, listings and frequent itemsets."""

from collections import defaultdict
from math import prod

import pytest
from pyspark.sql.functions import col

from ledgerloom.operators.orders import baskets, legacy, reports
from ledgerloom.queries import order_reports
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    check_concurrently,
    to_tuples,
)
from tests.support.tables import frame, item, make_order, read_rows


def test_pagination_orders_by_id_and_ignores_gaps_at_small_and_large_offsets(spark):
    orders_df = spark.range(12_050).select((3 * col("id")).alias("id")).repartition(4)
    for offset, limit in [
        (0, 100),
        (250, 7),
        (11_000, 100),
        (12_000, 100),
        (20_000, 100),
        (11_000, 0),
    ]:
        expected = [(3 * i,) for i in range(12_050)[offset : offset + limit]]
        assert to_tuples(reports.get_page(orders_df, offset, limit)) == expected
    with pytest.raises(ValueError, match="negative"):
        reports.get_page(orders_df, -1)


def test_labelled_listings_use_display_column_names(spark):
    current_df = reports.display(
        frame(spark, "order_book", [make_order(1, "A")]), labelled=True
    )
    assert current_df.columns == [
        "ID",
        "№ заказа",
        "Товары",
        "Общее кол-во",
        "Сумма ($)",
        "Адрес",
        "Статус",
    ]
    legacy_df = legacy.format_for_display(
        frame(spark, "legacy_orders", [make_order(1, "A", items='["lamp", "зонт"]')]),
        labelled=True,
    )
    assert to_tuples(legacy_df.select("Товары", "Статус")) == [("lamp, зонт", "новый")]


def test_add_status_if_missing_preserves_existing_nulls(spark):
    orders_df = frame(spark, "order_book", [make_order(1, "A", status=None)])
    assert to_tuples(legacy.add_status_if_missing(orders_df).select("status")) == [
        (None,)
    ]


def test_dashboard_sorts_statuses_by_count_descending(spark, odd_dir):
    counts = [
        row.order_count for row in order_reports.dashboard(spark, odd_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_lookups_and_rankings_match_sql_without_broadcast_joins(
    spark, odd_dir, as_if_large
):
    cases = [
        (order_reports.by_id, order_reports.LOOKUPS_BY_ID_SQL),
        (order_reports.by_number, order_reports.LOOKUPS_BY_NUMBER_SQL),
        (order_reports.pages, order_reports.PAGES_SQL),
        (order_reports.item_sales, order_reports.ITEM_SALES_SQL),
    ]
    check_concurrently(
        lambda case: assert_matches_sql(case[0](spark, odd_dir), case[1], odd_dir),
        cases,
    )


def brute_force_itemsets(orders):
    order_ids_by_item = defaultdict(set)
    for row in orders:
        for entry in row["items"]:
            if entry and entry["name"] is not None:
                order_ids_by_item[entry["name"]].add(row["id"])
    num_orders = len(orders)
    min_support_count = max(5, len(orders) / 500)

    def extend_itemset(itemset, order_ids, candidates):
        for i, name in enumerate(candidates):
            if (
                len(common_ids := order_ids & order_ids_by_item[name])
                >= min_support_count
            ):
                yield [*itemset, name], len(common_ids)
                yield from extend_itemset(
                    [*itemset, name], common_ids, candidates[i + 1 :]
                )

    return [
        (
            " | ".join(itemset),
            len(itemset),
            count,
            count
            / num_orders
            / prod(len(order_ids_by_item[name]) / num_orders for name in itemset),
        )
        for itemset, count in extend_itemset(
            [], {row["id"] for row in orders}, sorted(order_ids_by_item)
        )
        if len(itemset) > 1
    ]


def test_frequent_itemsets_match_brute_force(spark, medium_dir, odd_dir, empty_dir):
    def check(tables):
        expected = brute_force_itemsets(read_rows(tables, "order_book"))
        assert_same_rows(order_reports.frequent_itemsets(spark, tables), expected)

    check_concurrently(check, [medium_dir, odd_dir, empty_dir])


@pytest.mark.parametrize(("size", "expected"), [(3000, [("a | b",)]), (3001, [])])
def test_min_support_threshold_is_inclusive(spark, size, expected):
    orders = [
        make_order(i, "N", items=[item("b"), item("a"), item("a")] * (i < 6))
        for i in range(size)
    ]
    assert (
        to_tuples(
            baskets.find_frequent_itemsets(frame(spark, "order_book", orders)).select(
                "item_names"
            )
        )
        == expected
    )


def test_order_containing_every_product_counts_towards_support(spark):
    catalogue = [item(f"p{i}") for i in range(1000)]
    item_lists = (
        [[entry] for entry in catalogue] * 4 + [catalogue[:2]] * 4 + [catalogue]
    )
    orders = [make_order(i, "N", items=items) for i, items in enumerate(item_lists)]
    itemsets_df = baskets.find_frequent_itemsets(
        frame(spark, "order_book", orders), one_in=10_000
    )
    assert to_tuples(itemsets_df.select("item_names", "order_count")) == [
        ("p0 | p1", 5)
    ]
