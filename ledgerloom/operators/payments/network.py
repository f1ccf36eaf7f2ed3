"""Graph algorithms over payments. Each iteration writes its state to shared storage to survive executor loss."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from ledgerloom.functions.payments import (
    is_fraud,
    is_transfer_or_cash_out,
    has_both_accounts,
)
from ledgerloom.plans.components import connected_components
from ledgerloom.plans.joins import RepeatedLookup, lookup
from ledgerloom.plans.scratch import StagedFrame, materialize, stage
from ledgerloom.plans.workers import coalesce_batches, map_batches

# The account columns only serve to split an hour that is too large for one task.
_TIME_ORDER = ("step", "account", "namedest")


def filter_money_flows(payments: DataFrame) -> DataFrame:
    """Return transfers and cash-outs with a positive amount and a known sender and recipient."""
    return payments.where(
        is_transfer_or_cash_out() & (col("amount") > 0) & has_both_accounts()
    )


def find_fraud_rings(payments: DataFrame) -> DataFrame:
    """Return accounts connected by fraudulent payments, each with its ring's ID (lowest account), size and totals."""
    edges = stage(
        payments.where(is_fraud() & has_both_accounts())
        .groupBy(col("nameorig").alias("a"), col("namedest").alias("b"))
        .agg(count("*").alias("cnt"), F.sum("amount").alias("amount"))
    )
    sender_totals = edges.frame.groupBy(col("a").alias("node")).agg(
        F.sum("cnt").alias("cnt"), F.sum("amount").alias("amount")
    )
    members = connected_components(edges).frame
    ring_aggs = {
        "ring_id": F.min("node"),
        "ring_size": count("*"),
        "ring_tx": F.sum("cnt"),
        "ring_amount": zeroifnull(F.sum("amount")),
    }
    by_ring = members.join(sender_totals, "node", "left").groupBy("component")
    rings = by_ring.agg(*(expr.alias(name) for name, expr in ring_aggs.items()))
    return lookup(members, rings, ["component"]).select(
        col("node").alias("account"), *ring_aggs
    )


def trace_stolen_funds(
    payments: DataFrame, transfers_per_task: int = 500_000
) -> DataFrame:
    """Return every account that stolen funds can reach through time-ordered transfers, with the earliest arrival hour.

    ``direct`` flags direct recipients of a fraudulent transfer. In each iteration, a task propagates taint through its
    partition for any number of hops. Partitions are time ranges, so a path needs another iteration only when it leaves
    the task. Transfers that can no longer improve a known arrival time are then pruned.
    """
    transfers = filter_money_flows(payments).where(
        (col("type") == "TRANSFER") & col("step").isNotNull()
    )
    is_seed = coalesce(is_fraud(), lit(False)).alias("tainted")
    remaining = initial = _counted(
        transfers.select(col("nameorig").alias("account"), "namedest", "step", is_seed)
    )
    reached = initial.frame.where("tainted").select("namedest", "step", "tainted")
    while remaining.metrics["tainted"]:
        by_time = remaining.frame.repartitionByRange(
            remaining.rows // transfers_per_task + 1, *_TIME_ORDER
        )
        local_arrivals = map_batches(
            by_time,
            partial(_compute_earliest_arrivals, transfers_per_task),
            "account string, first_step int",
        )
        arrivals = stage(
            local_arrivals.groupBy("account").agg(
                F.min("first_step").alias("first_step")
            )
        )
        reached = reached.union(arrivals.frame.withColumn("direct", lit(False)))

        previous = remaining
        untainted = remaining.frame.where(~col("tainted")).drop("tainted")
        recipient_arrivals = arrivals.select(
            col("account").alias("namedest"), col("first_step").alias("known")
        )
        candidates = lookup(untainted, recipient_arrivals, ["namedest"]).where(
            "known IS NULL OR step < known"
        )
        is_tainted = coalesce(col("step") >= col("first_step"), lit(False)).alias(
            "tainted"
        )
        remaining = _counted(
            lookup(candidates, arrivals, ["account"], keys=untainted).select(
                *untainted.columns, is_tainted
            )
        )
        if previous is not initial:
            previous.discard()
    by_account = reached.groupBy(col("namedest").alias("account"))
    return by_account.agg(
        F.min("step").alias("first_step"), F.max("tainted").alias("direct")
    )


def _counted(transfers: DataFrame) -> StagedFrame:
    return stage(transfers, tainted=count_if("tainted"))


def _compute_earliest_arrivals(
    transfers_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the earliest arrival of tainted funds at each account, within each coalesced batch of transfers."""
    for batch in coalesce_batches(batches, 2 * transfers_per_task):
        endpoints = pa.concat_arrays(
            [batch["account"], batch["namedest"]]
        ).dictionary_encode()
        (sender, recipient), step = (
            endpoints.indices.to_numpy().reshape(2, -1),
            batch["step"].to_numpy(),
        )
        by_sender = np.argsort(sender)
        sender_offsets = np.searchsorted(
            sender[by_sender], np.arange(len(endpoints.dictionary) + 1)
        )
        arrival = np.full(len(endpoints.dictionary), np.inf)
        frontier = np.flatnonzero(batch["tainted"].to_numpy(zero_copy_only=False))
        while len(frontier := frontier[step[frontier] < arrival[recipient[frontier]]]):
            np.minimum.at(arrival, recipient[frontier], step[frontier])
            updated = np.unique(recipient[frontier])
            out_edges = np.concatenate(
                [
                    by_sender[start:end]
                    for start, end in zip(
                        sender_offsets[updated], sender_offsets[updated + 1]
                    )
                ]
            )
            frontier = out_edges[step[out_edges] >= arrival[sender[out_edges]]]
        reached = np.flatnonzero(np.isfinite(arrival))
        yield pa.record_batch(
            {
                "account": endpoints.dictionary.take(reached),
                "first_step": arrival[reached].astype(np.int32),
            }
        )


def compute_account_pagerank(
    payments: DataFrame, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Compute amount-weighted PageRank. A high ``score`` means that money converges on the account through others.

    Each score is a shared base score plus incoming contributions (``passed``). Only the contributions are stored, and
    only for recipients. The base score includes the rank of dangling nodes and makes all scores sum to 1.
    """
    pairs = filter_money_flows(payments).groupBy(
        col("nameorig").alias("account"), "namedest"
    )
    flows = materialize(pairs.agg(F.sum("amount").alias("amount")))
    accounts = stage(
        flows.select("account", "amount")
        .unionByName(
            flows.select(col("namedest").alias("account")), allowMissingColumns=True
        )
        .groupBy("account")
        .agg(F.sum("amount").alias("sent"))
    )
    weight = (damping * col("amount") / col("sent")).alias("share")
    weighted_edges = materialize(
        lookup(flows, accounts, ["account"], "inner").select(
            "account", "namedest", weight
        )
    )

    num_accounts = max(accounts.rows, 1)
    base_score = 1 / num_accounts
    contributions = stage(flows.select("account", lit(0.0).alias("passed")).limit(0))
    with RepeatedLookup(weighted_edges, ["account"]) as out_edges:
        for _ in range(iterations):
            new_contributions = (
                out_edges.join(contributions)
                .groupBy(col("namedest").alias("account"))
                .agg(
                    F.sum(col("share") * (base_score + zeroifnull("passed"))).alias(
                        "passed"
                    )
                )
            )
            previous, contributions = contributions, stage(
                new_contributions, total=F.sum("passed")
            )
            previous.discard()
            base_score = (1 - (contributions.metrics["total"] or 0)) / num_accounts
    score = base_score + zeroifnull("passed")
    return accounts.frame.join(contributions.frame, "account", "left").select(
        "account", score.alias("score")
    )
