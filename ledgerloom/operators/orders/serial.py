"""Compute the outcome each request would have under strictly serial execution.

Only claims on order numbers depend on each other: a rename succeeds if the holder has released the number, which may
depend on the holder's own rename, and so on. Changes are modelled as *moves*: a ``party`` (an order or a create)
acquires a ``number`` at a ``seq``, or releases its number if ``number`` is null. Stored numbers and deletes are
confirmed (``sure``) moves; claims start out pending.

Nearly all claims are uncontested or clearly blocked. The rest form independent connected components, which are
replayed in parallel, with a fixed limit on the claims per component in each iteration.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgerloom.operators.orders.book import MIN_SEQ, MAX_SEQ
from ledgerloom.operators.orders.requests import CHANGE_OPS, is_op, validate_requests
from ledgerloom.plans.components import connected_components
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.ordered import (
    running_count,
    running_max,
    running_min,
    with_running_aggregates,
)
from ledgerloom.plans.scratch import StagedFrame, materialize, stage


def compute_serial_outcomes(
    orders: DataFrame, requests: DataFrame, claims_at_once: int = 50_000
) -> DataFrame:
    """Return each change request's ``outcome`` and, if accepted, the resulting or released ``order_number``.

    A released number can be reused immediately. Patches and deletes apply only to stored orders.
    """
    changes = materialize(_with_early_rejections(orders, requests))
    is_accepted = col("rejection").isNull()
    claims_number = col("order_number").isNotNull()
    granted = _resolve_claims(
        _build_number_changes(orders, changes.where(is_accepted)), claims_at_once
    ).select("seq", "sure")
    rejection = coalesce(
        "rejection", when(claims_number & col("sure").isNull(), "duplicate_number")
    )
    resolved = materialize(
        changes.join(granted, "seq", "left")
        .withColumn("rejection", rejection)
        .drop("sure")
    )

    modifies_stored_order = is_accepted & ~is_op("create")
    last_rename = {
        "renamed": running_max(when(claims_number, struct("seq", "order_number")))
    }
    with_last_rename = with_running_aggregates(
        resolved.where(modifies_stored_order), ["order_id"], ["seq"], last_rename
    )
    success_outcome = (
        when(is_op("create"), "created")
        .when(is_op("patch"), "updated")
        .otherwise("deleted")
    )
    effective_number = when(
        is_accepted, coalesce("order_number", "renamed.order_number", "stored_number")
    )
    return with_last_rename.unionByName(
        resolved.where(~modifies_stored_order), allowMissingColumns=True
    ).select(
        "seq",
        "op",
        coalesce("rejection", success_outcome).alias("outcome"),
        effective_number.alias("order_number"),
    )


def _with_early_rejections(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the rejections that do not depend on claim resolution: ``invalid`` and ``not_found``."""
    validated = validate_requests(requests, *CHANGE_OPS)
    changes = materialize(
        validated.select("seq", "op", "order_id", "order_number", "valid")
    )
    lifetimes = (
        changes.groupBy("order_id")
        .agg(F.min(when(is_op("delete"), col("seq")).otherwise(MAX_SEQ)).alias("died"))
        .join(
            orders.select(
                col("id").alias("order_id"), col("order_number").alias("stored_number")
            ),
            "order_id",
        )
    )
    is_missing = ~is_op("create") & (col("died").isNull() | (col("died") < col("seq")))
    rejection = when(~col("valid"), "invalid").when(is_missing, "not_found")
    return (
        lookup(changes, lifetimes, ["order_id"])
        .withColumn("rejection", rejection)
        .drop("valid", "died")
    )


def _build_number_changes(orders: DataFrame, eligible_requests: DataFrame) -> DataFrame:
    party = when(is_op("create"), concat(lit("create "), "seq")).otherwise(
        col("order_id").cast("string")
    )
    is_delete = is_op("delete")
    requested = eligible_requests.where(
        is_delete | col("order_number").isNotNull()
    ).select(party, "seq", "order_number", is_delete)
    contested = orders.join(
        eligible_requests.select("order_number").distinct(), "order_number", "left_semi"
    )
    stored = contested.select(
        col("id").cast("string"), lit(MIN_SEQ), "order_number", lit(True)
    )
    return requested.union(stored).toDF("party", "seq", "number", "sure")


def _resolve_claims(requested_moves: DataFrame, claims_at_once: int) -> DataFrame:
    """Return the requested moves that succeed, dropping rejected claims and confirming granted ones."""
    moves = _counted(requested_moves)
    resolved = moves.frame.limit(0)
    while moves.metrics["unsure"]:
        releases = moves.frame.where(col("number").isNull())
        acquisitions = _counted(_reject_blocked_claims(_grant_unopposed(moves.frame)))
        claims = _with_dependency_components(acquisitions.frame.where(~col("sure")))
        if acquisitions.metrics["unsure"] > claims_at_once:
            ranked = with_running_aggregates(
                claims, ["component"], ["seq"], {"ahead": running_count()}
            )
            claims = ranked.where(col("ahead") < claims_at_once)
        remaining = (
            acquisitions.frame.join(_play_out(claims), ["party", "seq"], "left")
            .where(~col("won").eqNullSafe(False))
            .select("party", "seq", "number", coalesce("won", "sure").alias("sure"))
        )
        moves = _counted(remaining.unionByName(releases))
        if moves.metrics["unsure"]:
            flagged = materialize(_with_relevance_flag(moves.frame))
            resolved = resolved.unionByName(
                flagged.where(~col("matters")).drop("matters")
            )
            moves = _counted(
                _grant_repeated_claims(flagged.where("matters").drop("matters"))
            )
    return resolved.unionByName(moves.frame).where(col("seq") != MIN_SEQ)


def _counted(moves: DataFrame) -> StagedFrame:
    return stage(moves, unsure=count_if(~col("sure")))


def _with_relevance_flag(moves: DataFrame) -> DataFrame:
    """Add a ``matters`` flag for moves that can still affect a pending claim, so later iterations can skip the rest.

    A move is relevant if its party ever holds or claims a number with pending claims, unless superseded before them all.
    """
    first_pending_by_number = (
        moves.where(~col("sure"))
        .groupBy("number")
        .agg(F.min("seq").alias("claimed_at"))
    )
    first_pending_by_party = (
        lookup(moves, first_pending_by_number, ["number"], "inner")
        .groupBy("party")
        .agg(F.min("claimed_at").alias("horizon"))
    )
    last_prior_seq = F.max(
        when(col("seq") < col("horizon"), col("seq")).otherwise(MIN_SEQ)
    )
    party_cutoffs = (
        lookup(moves, first_pending_by_party, ["party"], "inner")
        .groupBy("party")
        .agg(last_prior_seq.alias("since"))
    )
    is_relevant = coalesce(col("seq") >= col("since"), lit(False)).alias("matters")
    return lookup(moves, party_cutoffs, ["party"]).select(*moves.columns, is_relevant)


def _grant_unopposed(moves: DataFrame) -> DataFrame:
    """Confirm the first claim on an unused number, and all claims on a number that involves only one party."""
    is_single_party = F.min("party") == F.max("party")
    contested = (
        moves.groupBy("number")
        .agg(when(~is_single_party, F.min("seq")).alias("first_seq"))
        .dropna()
    )
    is_unopposed = col("first_seq").isNull() | (col("seq") == col("first_seq"))
    return (
        lookup(moves, contested, ["number"])
        .withColumn("sure", col("sure") | is_unopposed)
        .select(moves.columns)
    )


def _grant_repeated_claims(moves: DataFrame) -> DataFrame:
    """Confirm no-op claims that resend a party's current number. A frequently updated order can have very many."""
    with_previous = with_running_aggregates(
        moves, ["party"], ["seq"], {"previous": running_max(struct("seq", "number"))}
    )
    is_repeat = col("number") == col("previous.number")
    # In a run of moves to the same number, every move after the first confirmed one is also confirmed.
    starts_run = col("sure") | ~is_repeat.eqNullSafe(True)
    runs = with_running_aggregates(
        with_previous,
        ["party"],
        ["seq"],
        {"run": running_max(when(starts_run, struct("seq", "sure")))},
    )
    return runs.withColumn(
        "sure", when(starts_run, col("sure")).otherwise(col("run.sure"))
    ).select(moves.columns)


def _reject_blocked_claims(moves: DataFrame) -> DataFrame:
    """Drop claims on a number whose last confirmed ``holder`` has not attempted another move since acquiring it.

    A party holds a number ``at_least`` until its next move, and ``at_most`` until its next confirmed move.
    """
    release_bounds = {
        "at_least": running_min("seq"),
        "at_most": running_min(when(col("sure"), col("seq"))),
    }
    acquisitions = (
        with_running_aggregates(moves, ["party"], [desc("seq")], release_bounds)
        .withColumns({bound: coalesce(bound, lit(MAX_SEQ)) for bound in release_bounds})
        .where(col("number").isNotNull())
    )
    holder = running_max(
        when(col("sure"), struct("seq", "party", "at_least", "at_most"))
    )
    is_blocked = (col("holder.at_least") > col("seq")).eqNullSafe(True)
    return with_running_aggregates(
        acquisitions, ["number"], ["seq"], {"holder": holder}
    ).where(col("sure") | ~is_blocked)


def _with_dependency_components(claims: DataFrame) -> DataFrame:
    """Add each claim's connected ``component`` in the claim dependency graph.

    A claim is linked to other claims on its number, to its party's claims up to the next confirmed move, and to claims
    by which the last confirmed holder may have released the number. A hash collision only merges two components.
    """
    claims = claims.withColumn("node", xxhash64("number"))
    neighbors = array(
        xxhash64("party", "at_most"),
        when(
            col("holder.at_most") > col("seq"),
            xxhash64("holder.party", "holder.at_most"),
        ),
    )
    edges = stage(
        claims.select(col("node").alias("a"), explode(neighbors).alias("b")).dropna()
    )
    return lookup(claims, connected_components(edges), ["node"])


def _play_out(claims: DataFrame) -> DataFrame:
    """Replay claims in order, flagging granted ones as ``won``. Expects the earliest claims of each component."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, holder_by_number, last_move_seq = None, {}, {}
        for batch in batches:
            results = []
            holders = zip(*(field.to_pylist() for field in batch["holder"].flatten()))
            columns = (
                batch[name].to_numpy(False).tolist()
                for name in ("component", "number", *holder_fields)
            )
            for holder, component, number, party, seq, at_most in zip(
                holders, *columns
            ):
                if component != current_component:
                    current_component, holder_by_number, last_move_seq = (
                        component,
                        {},
                        {},
                    )
                is_granted = not any(
                    holder_party not in (None, party)
                    and end_seq > seq
                    and last_move_seq.get(holder_party, start_seq) <= start_seq
                    for holder_party, start_seq, end_seq in (
                        holder,
                        holder_by_number.get(number, holder),
                    )
                )
                if is_granted:
                    holder_by_number[number], last_move_seq[party] = (
                        party,
                        seq,
                        at_most,
                    ), seq
                results.append(is_granted)
            yield batch.select(["party", "seq"]).append_column(
                "won", pa.array(results, pa.bool_())
            )

    holder_fields = ("party", "seq", "at_most")
    holder = struct(*(f"holder.{name}" for name in holder_fields)).alias("holder")
    projected = claims.select("component", "number", *holder_fields, holder)
    sorted_claims = projected.repartition("component").sortWithinPartitions(
        "component", "seq"
    )
    return sorted_claims.mapInArrow(
        replay_partition, "party string, seq bigint, won boolean"
    )
