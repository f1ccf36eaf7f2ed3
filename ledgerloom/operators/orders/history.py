"""Change data capture for orders: snapshot diffs and status history."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from ledgerloom.functions.times import seconds_between
from ledgerloom.operators.orders.changes import ChangeBatch, has_outcome
from ledgerloom.plans.ordered import running_count, running_max, with_running_aggregates
from ledgerloom.schemas import ORDER, ORDER_FIELDS

# Each order's events are sorted by phase, then by ``seq`` within the patch phase.
_OPENING, _PATCH, _CLOSING = range(3)


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the net inserts, updates and deletes between two snapshots, with the changed fields and new values."""
    old = before.select("id", struct(*ORDER_FIELDS).alias("old"))
    new = after.select("id", struct(*ORDER_FIELDS).alias("new"))
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    changed_fields = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in ORDER_FIELDS
    ]
    return (
        old.join(new, "id", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            "id",
            change_type.alias("change_type"),
            when(change_type == "update", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            "new.*",
        )
    )


def diff_batch(changes: ChangeBatch) -> DataFrame:
    """Run ``diff_snapshots`` across a batch, comparing only the affected orders."""
    edited_ids = (
        changes.outcomes.where(has_outcome("updated", "deleted"))
        .select(col("order_id").alias("id"))
        .distinct()
    )
    affected = replace(
        changes,
        before=changes.before.join(edited_ids, "id", "left_semi"),
        addressed=None,
    )
    return diff_snapshots(affected.before, affected.after().orders)


def apply_diff(before: DataFrame, diff: DataFrame) -> DataFrame:
    """Apply the output of ``diff_snapshots`` to a replica of the older snapshot."""
    upserts = diff.where(col("change_type") != "delete").select(ORDER.names)
    return before.join(diff, "id", "left_anti").unionByName(upserts)


def build_status_history(changes: ChangeBatch) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and contiguous status period, including deleted orders.

    ``valid_from`` is null for the status an order had before the batch; ``valid_to`` is null for its current status.
    """
    deletes = changes.outcomes.where(has_outcome("deleted")).select(
        col("order_id").alias("id"), col("received_at").alias("valid_to")
    )
    lifetimes = (
        changes.before.unionByName(changes.created(), allowMissingColumns=True)
        .select(
            "id",
            lit(1).alias("version"),
            "status",
            col("created_at").alias("valid_from"),
        )
        .join(deletes, "id", "left")
    )
    patches = changes.outcomes.where(
        has_outcome("updated") & col("status").isNotNull()
    ).select(
        col("order_id").alias("id"),
        lit(_PATCH).alias("phase"),
        "seq",
        "status",
        col("received_at").alias("at"),
    )
    # Most orders never change status, so exclude them from the sort.
    patched_ids = patches.select("id").distinct()
    periods = _build_status_periods(
        lifetimes.join(patched_ids, "id", "left_semi"), patches
    )
    return lifetimes.join(patched_ids, "id", "left_anti").unionByName(periods)


def _build_status_periods(lifetimes: DataFrame, patches: DataFrame) -> DataFrame:
    """Split each order's lifetime at its status transitions. Every event after the first closes a period."""
    start_event = struct(
        lit(_OPENING).alias("phase"), "status", col("valid_from").alias("at")
    )
    end_event = struct(
        lit(_CLOSING).alias("phase"),
        lit(None).alias("status"),
        col("valid_to").alias("at"),
    )
    events = lifetimes.select("id", inline(array(start_event, end_event))).unionByName(
        patches, allowMissingColumns=True
    )

    sort_keys = ["phase", "seq"]
    previous_event = {"previous": running_max(struct(*sort_keys, "status", "at"))}
    transitions = (
        with_running_aggregates(events, ["id"], sort_keys, previous_event)
        .where(~col("status").eqNullSafe(col("previous.status")))
        .drop("previous")
    )
    return (
        with_running_aggregates(
            transitions,
            ["id"],
            sort_keys,
            {**previous_event, "version": running_count()},
        )
        .where(col("phase") != _OPENING)
        .select(
            "id",
            col("version").cast("int"),
            "previous.status",
            col("previous.at").alias("valid_from"),
            col("at").alias("valid_to"),
        )
    )


def summarize_status_transitions(history: DataFrame) -> DataFrame:
    """Return the transition count, distinct order count and mean seconds in the prior status per status pair."""
    seconds = seconds_between(col("valid_from"), col("valid_to"))
    from_periods = history.select(
        "id",
        (col("version") + 1).alias("version"),
        col("status").alias("from_status"),
        seconds.alias("seconds"),
    )
    to_periods = history.where(col("version") > 1).select(
        "id", "version", col("status").alias("to_status")
    )
    return (
        from_periods.join(to_periods, ["id", "version"])
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("moves"),
            count_distinct("id").alias("order_count"),
            avg("seconds").alias("avg_seconds"),
        )
    )
