"""Maintain the orders table from a stream of requests.

Each daily batch (``batch_no``) is applied to the order book produced by the preceding batches. Its release stores its
rejected requests and only the changed orders; readers merge those into a periodically refreshed snapshot. If late
requests arrive for a batch, the whole batch is reprocessed, along with all subsequent batches. The result is
therefore independent of file boundaries and arrival order.

Spark rescans the entire micro-batch on every use, regardless of filters. It is therefore written once to ``arrivals``,
from which each daily batch reads its rows. A reprocessed batch stores its previous requests in its own release.

An index lists the committed releases. It is replaced atomically, so readers never see a partially written table.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import filesystem
from ledgerloom.operators.orders import changes, reports
from ledgerloom.operators.orders.book import OrderBook
from ledgerloom.schemas import ORDER_REQUEST
from ledgerloom.sources import order_store, releases
from ledgerloom.sources.releases import Release
from ledgerloom.streaming.sinks import foreach_batch_writer, merge_changes

_STATISTICS_SCHEMA = (
    "batch_no int, status string, order_count bigint, revenue double, items_sold bigint"
)
_REJECTED_SCHEMA = "seq bigint, op string, order_id bigint, order_number string, reason string, errors string"


def read_current_book(spark: SparkSession, initial_path: str, target: str) -> OrderBook:
    """Read the latest order book committed by ``process_request_stream``, falling back to the initial book."""
    return _reconstruct_book(
        spark, initial_path, target, list_applied_batches(spark, target)
    )


def list_applied_batches(spark: SparkSession, target: str) -> list[Release]:
    """Return the release of each applied batch, in ascending ``batch_no`` order."""
    index_path = f"{target}/deliveries.json"
    manifests = (
        json.loads(filesystem.read_text(spark, index_path))
        if filesystem.exists(spark, index_path)
        else []
    )
    return [
        Release(spark, _folder(target, manifest["facts"]["batch_no"]), **manifest)
        for manifest in manifests
    ]


def read_rejected_requests(spark: SparkSession, target: str) -> DataFrame:
    """Read the rejected requests from all applied batches, with their rejection reasons."""
    return releases.read_across_releases_or_empty(
        spark, list_applied_batches(spark, target), "rejected", _REJECTED_SCHEMA
    )


def read_statistics_history(spark: SparkSession, target: str) -> DataFrame:
    """Read the order count, revenue and items sold per status, as of the end of each ``batch_no``."""
    return releases.read_across_releases_or_empty(
        spark, list_applied_batches(spark, target), "statuses", _STATISTICS_SCHEMA
    )


def process_request_stream(
    requests_df: DataFrame,
    initial_path: str,
    target: str,
    with_statistics: bool = False,
    rewrite_every: int = 8,
) -> DataStreamWriter:
    """Apply requests in ``batch_no`` order to the order book at ``initial_path``, optionally recording statistics.

    The book at ``initial_path`` must stay in place. The snapshot is rewritten every ``rewrite_every`` daily batches.
    """

    def process_micro_batch(micro_batch_df: DataFrame, batch_id: int) -> None:
        spark = micro_batch_df.sparkSession
        path = _micro_batch_path(target, batch_id)
        stored_df = (
            releases.find(spark, path)
            or releases.publish(path, {"requests": micro_batch_df})
        ).table("requests")
        existing_batches = {
            release.facts["batch_no"]: release
            for release in list_applied_batches(spark, target)
        }
        incoming_batch_nos = {
            row.batch_no for row in stored_df.select("batch_no").distinct().collect()
        }
        applied = [
            release
            for batch_no, release in existing_batches.items()
            if all(batch_no < other for other in incoming_batch_nos)
        ]
        for batch_no in sorted(incoming_batch_nos | existing_batches.keys())[
            len(applied) :
        ]:
            release = releases.find(spark, _folder(target, batch_no))
            if release is None or release.facts["batch_id"] != batch_id:
                new_df = stored_df.where(col("batch_no") == batch_no)
                previous_df = (
                    _read_batch_requests(existing_batches[batch_no], target)
                    if batch_no in existing_batches
                    else None
                )
                release = apply_and_publish(
                    new_df,
                    previous_df,
                    _reconstruct_book(spark, initial_path, target, applied),
                    batch_no,
                    batch_id,
                )
            applied.append(release)
            if all(batch_no >= other for other in existing_batches):
                index_json = json.dumps([release.manifest() for release in applied])
                filesystem.replace_text(spark, f"{target}/deliveries.json", index_json)
        # Exclude the latest batch from the snapshot because it is the most likely to receive late requests.
        if (
            len(applied)
            - 1
            - _count_batches_in_snapshot(
                releases.find(spark, f"{target}/book"), applied
            )
            >= rewrite_every
        ):
            book = _reconstruct_book(spark, initial_path, target, applied[:-1])
            order_store.publish_book(book, f"{target}/book", through=applied[-2].facts)

    def apply_and_publish(
        new_df: DataFrame,
        previous_df: DataFrame | None,
        book: OrderBook,
        batch_no: int,
        batch_id: int,
    ) -> Release:
        batch_df = new_df if previous_df is None else new_df.unionByName(previous_df)
        result = changes.apply_requests(book, batch_df, read_once=True)
        batch_no_col = lit(batch_no).alias("batch_no")
        tables = {
            "changes": result.delta().select(batch_no_col, "*"),
            "rejected": result.rejected(),
        }
        if previous_df is not None:
            tables["requests"] = previous_df
        if with_statistics:
            tables["statuses"] = reports.summarize_by_status(
                result.after().orders
            ).select(batch_no_col, "*")
        metadata = {
            "batch_no": batch_no,
            "batch_id": batch_id,
            "last_id": result.last_id,
            "outcomes": result.tally,
        }
        return releases.publish(_folder(target, batch_no), tables, **metadata)

    return foreach_batch_writer(requests_df, target, process_micro_batch)


def _folder(target: str, batch_no: int) -> str:
    return f"{target}/deliveries/{batch_no}"


def _micro_batch_path(target: str, batch_id: int) -> str:
    return releases.release_path(f"{target}/arrivals", batch_id)


def _read_batch_requests(batch: Release, target: str) -> DataFrame:
    """Read all requests for a daily batch, from its own release and from the micro-batch that last applied it."""
    micro_batch = releases.find(
        batch.spark, _micro_batch_path(target, batch.facts["batch_id"])
    )
    source_releases = [batch, micro_batch] if micro_batch else [batch]
    requests_df = releases.read_across_releases_or_empty(
        batch.spark, source_releases, "requests", ORDER_REQUEST
    )
    return requests_df.where(col("batch_no") == batch.facts["batch_no"])


def _count_batches_in_snapshot(
    snapshot: Release | None, batches: Sequence[Release]
) -> int:
    """Return the number of batches in the snapshot, or 0 if any of them has since been reprocessed."""
    matching_positions = (
        position
        for position, batch in enumerate(batches, 1)
        if snapshot and batch.facts == snapshot.facts["through"]
    )
    return next(matching_positions, 0)


def _reconstruct_book(
    spark: SparkSession, initial_path: str, target: str, batches: Sequence[Release]
) -> OrderBook:
    if not batches:
        return order_store.read_book(spark, initial_path)
    snapshot = releases.find(spark, f"{target}/book")
    snapshot_batch_count = _count_batches_in_snapshot(snapshot, batches)
    orders_df = (
        snapshot.table("orders")
        if snapshot_batch_count
        else order_store.read_orders(spark, initial_path)
    )
    if later_batches := batches[snapshot_batch_count:]:
        orders_df = merge_changes(
            orders_df,
            releases.read_across_releases(later_batches, "changes"),
            ["id"],
            "batch_no",
            "NOT deleted",
        )
    return OrderBook(orders_df, batches[-1].facts["last_id"])
