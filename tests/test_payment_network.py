"""Tests for the graph operators, using reference implementations and synthetic graphs with known structure."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pytest

from ledgerloom.operators.payments import communities, network
from ledgerloom.queries import investigations
from ledgerloom.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    check_concurrently,
)
from tests.support.tables import frame, payments, read_rows


def reference_page_rank(rows, iterations=10):
    edges = [
        (row["nameorig"], row["namedest"], row["amount"])
        for row in rows
        if row["type"] in ("TRANSFER", "CASH_OUT")
        and (row["amount"] or 0) > 0
        and None not in (row["nameorig"], row["namedest"])
    ]
    accounts = {name for edge in edges for name in edge[:2]}
    out_weights = Counter()
    for sender, _, amount in edges:
        out_weights[sender] += amount
    scores = {account: 1 / len(accounts) for account in accounts}
    for _ in range(iterations):
        dangling_mass = sum(
            score for account, score in scores.items() if account not in out_weights
        )
        contributions = {account: dangling_mass / len(accounts) for account in accounts}
        for sender, recipient, amount in edges:
            contributions[recipient] += scores[sender] * amount / out_weights[sender]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * share
            for account, share in contributions.items()
        }
    return scores.items()


def transfer(sender, recipient, **fields):
    return {"nameorig": sender, "namedest": recipient} | fields


def test_pagerank_matches_reference_power_iteration(
    spark, small_dir, odd_dir, empty_dir
):
    def check(data_dir):
        assert_same_rows(
            investigations.account_rank(spark, data_dir),
            reference_page_rank(read_rows(data_dir, "transactions")),
        )

    check_concurrently(check, [small_dir, odd_dir, empty_dir])


def test_pagerank_matches_reference_without_broadcast_joins(
    spark, odd_dir, as_if_large
):
    rows = read_rows(odd_dir, "transactions")
    assert_same_rows(
        network.compute_account_pagerank(
            frame(spark, "transactions", rows), iterations=3
        ),
        reference_page_rank(rows, 3),
    )


def test_fraud_rings_and_money_trace_match_sql_without_broadcast_joins(
    spark, odd_dir, as_if_large
):
    cases = [
        (investigations.fraud_rings, investigations.FRAUD_RINGS_SQL),
        (investigations.money_trace, investigations.MONEY_TRACE_SQL),
    ]
    check_concurrently(
        lambda case: assert_matches_sql(case[0](spark, odd_dir), case[1], odd_dir),
        cases,
    )


def test_trace_finds_earliest_arrival_over_time_ordered_paths(spark):
    payments_df = payments(
        spark,
        transfer("victim", "a", step=5, isfraud=1),
        transfer("victim", "d", step=9, isfraud=1),
        *(
            transfer(sender, recipient, step=5)
            for sender, recipient in pairwise("abcda")
        ),
        transfer("d", "e", step=6),
        transfer("a", "too early", step=4),
    )
    expected = [
        ("a", 5, True),
        ("b", 5, False),
        ("c", 5, False),
        ("d", 5, True),
        ("e", 6, False),
    ]
    assert_same_rows(network.trace_stolen_funds(payments_df), expected)


def test_trace_iterations_scale_with_tasks_not_hops(spark, monkeypatch):
    chain = [
        transfer(f"n{hop}", f"n{hop + 1}", step=hop // 10, isfraud=int(hop == 0))
        for hop in range(2000)
    ]
    monkeypatch.setattr(
        network, "_counted", iteration_spy := Mock(wraps=network._counted)
    )
    traced_df = network.trace_stolen_funds(
        payments(spark, *chain), transfers_per_task=700
    )
    assert_same_rows(
        traced_df, [(f"n{hop + 1}", hop // 10, hop == 0) for hop in range(2000)]
    )
    assert iteration_spy.call_count <= 8


def test_trace_matches_sql_when_transfers_span_many_tasks(spark, odd_dir):
    traced_df = network.trace_stolen_funds(
        read_table(spark, odd_dir, "transactions"), transfers_per_task=15
    )
    assert_matches_sql(traced_df, investigations.MONEY_TRACE_SQL, odd_dir)


@pytest.fixture(scope="module")
def planted():
    """Build communities whose members pay each other and a shared hub, plus a separate pass-through chain."""
    rng = Random(11)
    groups = [
        {f"g{group}-{member}" for member in range(size)}
        for group, size in enumerate([3, 4, 6, 8, 12])
    ]
    rows = [
        transfer(sender, recipient, amount=500.0)
        for sender, recipient in pairwise(["p", "q", "r", "s"])
    ]
    for group in map(sorted, groups):
        for sender in group:
            peers = [member for member in group if member != sender]
            rows += [
                transfer(sender, peer, amount=rng.uniform(50, 500))
                for peer in rng.choices(peers, k=6)
            ]
            rows.append(transfer(sender, "hub", amount=20.0))
    return groups, rows


def test_community_detection_recovers_planted_groups_and_excludes_hubs_and_chains(
    spark, planted
):
    groups, rows = planted
    community_rows = communities.detect_account_communities(
        payments(spark, *rows)
    ).collect()
    members = defaultdict(set)
    for row in community_rows:
        members[row.community_id].add(row.account)
    assert members == {min(group): group for group in groups}
    for row in community_rows:
        internal_amounts = [
            tx["amount"]
            for tx in rows
            if {tx["nameorig"], tx["namedest"]} <= members[row.community_id]
        ]
        size = len(members[row.community_id])
        internal_share = (
            2 * sum(internal_amounts) / (2 * sum(internal_amounts) + 20 * size)
        )
        assert row[2:] == pytest.approx(
            (size, internal_share, len(internal_amounts), sum(internal_amounts), 0)
        )


def test_communities_have_elevated_fraud_rate(spark, medium_dir, empty_dir):
    groups = {
        row.community_id: row
        for row in investigations.account_communities(spark, medium_dir).collect()
    }.values()
    assert sum(group.fraud_tx for group in groups) > 0.2 * sum(
        group.internal_tx for group in groups
    )
    assert investigations.account_communities(spark, empty_dir).isEmpty()
