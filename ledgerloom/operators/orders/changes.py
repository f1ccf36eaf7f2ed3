"""Apply a batch of requests to the orders table using joins instead of row-by-row processing.

Creates are evaluated first. An order is then visible to a request if it is stored or was created earlier, and was not
deleted earlier. An order number is reserved for the whole batch by its stored or new order, or else by the first order
to request it in a patch. Creates thus take precedence over renames, and a released number is unavailable until the
next batch.

Requests can be heavily skewed, with a third of them targeting one order. They are therefore joined to orders only
through ``lookup`` or after being aggregated per order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.functions.order_rules import NEW_STATUS
from ledgerloom.operators.orders.book import (
    MIN_SEQ,
    MAX_SEQ,
    OrderBook,
    allocate_order_ids,
)
from ledgerloom.operators.orders.requests import (
    CHANGE_OPS,
    is_op,
    validate_legacy_requests,
    validate_requests,
)
from ledgerloom.plans.joins import fits_broadcast_threshold, lookup
from ledgerloom.plans.scratch import StagedFrame, materialize, stage
from ledgerloom.schemas import ORDER, ORDER_FIELDS

ACCEPTED_OUTCOMES = ("created", "updated", "deleted", "found")
REJECTED_OUTCOMES = ("invalid", "not_found", "duplicate_number")
# Metadata columns that ``ChangeBatch.annotated`` adds to each order.
ANNOTATION_COLUMNS = ("created_seq", "patches", "old_status")

# A batch is considered small if the order book has allocated at least this many ids per request.
_ORDERS_PER_REQUEST = 20


class RequestCountMismatchError(RuntimeError):
    """Raised when accepted and rejected counts do not sum to the received count, e.g. due to a duplicate stored id."""


def has_outcome(*outcomes: str) -> Column:
    """Return a predicate matching requests with any of the given outcomes."""
    return col("outcome").isin(*outcomes)


@dataclass(frozen=True)
class ChangeBatch:
    """An evaluated batch: the table ``before`` it, each typed request with its ``outcome``, and the updated id counter.

    ``addressed`` holds the orders in ``before`` that the requests reference by id, if they were materialized.
    """

    before: DataFrame
    outcomes: DataFrame
    tally: Mapping[str, int]
    last_id: int
    addressed: DataFrame | None = None

    def responses(self) -> DataFrame:
        """Return the response to each request. For a create, ``order_id`` is the newly allocated id."""
        return self.outcomes.select("seq", "op", "order_id", "outcome")

    def rejected(self) -> DataFrame:
        """Return the rejected requests with their ``reason`` and, if invalid, the fields that failed validation."""
        rejected = self.outcomes.where(has_outcome(*REJECTED_OUTCOMES))
        return rejected.select(
            "seq",
            "op",
            "order_id",
            "order_number",
            col("outcome").alias("reason"),
            "errors",
        )

    def created(self) -> DataFrame:
        """Return the new orders in their initial state, with ``created_seq`` and ``created_at``."""
        return (
            self.outcomes.where(has_outcome("created"))
            .withColumnsRenamed(
                {"order_id": "id", "seq": "created_seq", "received_at": "created_at"}
            )
            .fillna({"status": NEW_STATUS})
            .select(*ORDER.names, "created_seq", "created_at")
        )

    def annotated(self, whole: bool = True) -> DataFrame:
        """Return the updated table with ``created_seq`` (new orders only), ``patches`` and ``old_status``.

        If ``whole`` is false, stored orders that no request references may be omitted.
        """
        stored = self.before if whole or self.addressed is None else self.addressed
        orders = stored.select(ORDER.names).unionByName(
            self.created(), allowMissingColumns=True
        )
        old_status = col("status").alias("old_status")
        if not self.tally["updated"] and not self.tally["deleted"]:
            return orders.select(
                *ORDER.names,
                "created_seq",
                lit(0).cast("bigint").alias("patches"),
                old_status,
            )
        fields = [
            coalesce(col("sent")[name], name).alias(name) for name in ORDER_FIELDS
        ]
        return (
            orders.join(self._edits, "id", "left")
            .where(~col("deleted").eqNullSafe(True))
            .select(
                "id",
                *fields,
                "created_seq",
                zeroifnull("patches").alias("patches"),
                old_status,
            )
        )

    def delta(self) -> DataFrame:
        """Return upserts for created or patched orders, and id-only tombstones flagged as ``deleted``."""
        is_upsert = col("created_seq").isNotNull() | (col("patches") > 0)
        upserts = self.annotated(whole=False).where(is_upsert).select(ORDER.names)
        tombstones = self.outcomes.where(has_outcome("deleted")).select(
            col("order_id").alias("id")
        )
        flagged = upserts.withColumn("deleted", lit(False)), tombstones.withColumn(
            "deleted", lit(True)
        )
        return DataFrame.unionByName(*flagged, allowMissingColumns=True)

    def after(self) -> OrderBook:
        """Return the order book with the batch applied."""
        orders = self.annotated(whole=False).select(ORDER.names)
        if self.addressed is not None:
            # Unreferenced orders bypass the join with the edits, so only the columns the caller reads are shuffled.
            orders = orders.unionByName(
                self.before.join(self.addressed, "id", "left_anti").select(ORDER.names)
            )
        return OrderBook(orders, self.last_id)

    @cached_property
    def _edits(self) -> DataFrame:
        """The net change per order. Accepted patches have no explicit nulls, so null means the field was omitted."""
        latest = [
            max_by(name, when(col(name).isNotNull(), col("seq"))).alias(name)
            for name in ORDER_FIELDS
        ]
        return materialize(
            self.outcomes.where(has_outcome("updated", "deleted"))
            .groupBy(col("order_id").alias("id"))
            .agg(
                bool_or(has_outcome("deleted")).alias("deleted"),
                count("*").alias("patches"),
                struct(*latest).alias("sent"),
            )
        )


def apply_requests(
    book: OrderBook,
    requests: DataFrame,
    ops: Sequence[str] = CHANGE_OPS,
    read_once: bool = False,
) -> ChangeBatch:
    """Evaluate the raw requests for the given operations as one batch, deduplicated by ``seq``.

    Set ``read_once`` when the order book is expensive to read. A single scan materializes the referenced orders, and
    both the outcomes and the ``delta`` are computed from them.
    """
    return _evaluate_requests(
        book, validate_requests(requests, *ops), lit(True), read_once
    )


def apply_legacy_requests(book: OrderBook, requests: DataFrame) -> ChangeBatch:
    """Evaluate all changes under the legacy service's rules, against its table with a status and JSON-encoded items."""
    return _evaluate_requests(book, validate_legacy_requests(requests), lit(True))


def apply_status_updates(book: OrderBook, requests: DataFrame) -> ChangeBatch:
    """Evaluate status-only patches and ignore other requests. Any status transition is allowed."""
    return _evaluate_requests(
        book, validate_requests(requests, "patch"), col("set_fields") == lit(["status"])
    )


def _is_rename() -> Column:
    return is_op("patch") & col("valid") & col("order_number").isNotNull()


def _evaluate_requests(
    book: OrderBook, validated: DataFrame, predicate: Column, read_once: bool = False
) -> ChangeBatch:
    """Stage the outcome of each request matching ``predicate``, and verify that none was dropped or duplicated."""
    requests = stage(
        validated,
        received=count_if(predicate),
        creates=count_if(predicate & is_op("create")),
        renames=count_if(predicate & _is_rename()),
    ).where(predicate)
    orders, addressed = book.orders, None
    if read_once:
        orders = materialize(_select_referenced_orders(book.orders, requests))
        addressed = orders.where("addressed").select(ORDER.names)
    evaluated = _with_outcomes(
        _prune_order_book(OrderBook(orders, book.last_id), requests), requests
    )
    schema = book.orders.schema.toNullable()
    fields = [
        when(col("valid"), col(name).cast(schema[name].dataType)).alias(name)
        for name in ORDER_FIELDS
    ]
    outcomes = stage(
        evaluated.select(
            "seq", "received_at", "op", "order_id", "outcome", "errors", *fields
        ),
        **{
            outcome: count_if(has_outcome(outcome))
            for outcome in (*ACCEPTED_OUTCOMES, *REJECTED_OUTCOMES)
        },
    )
    received = requests.metrics["received"]
    outcome_counts = outcomes.metrics
    if sum(outcome_counts.values()) != received:
        raise RequestCountMismatchError(
            f"{received} requests were received, but their outcomes are {outcome_counts}"
        )
    return ChangeBatch(
        book.orders,
        outcomes.frame,
        outcome_counts,
        book.last_id + outcome_counts["created"],
        addressed,
    )


def _select_referenced_orders(orders: DataFrame, requests: StagedFrame) -> DataFrame:
    """Return full rows for orders referenced by id (``addressed``), and keys for those referenced only by number."""
    ids = requests.frame.where(~is_op("create")).select(
        col("order_id").alias("id"), lit(True).alias("addressed")
    )
    numbers = requests.frame.where("valid").select(
        "order_number", lit(True).alias("asked_for")
    )
    ids, numbers = ids.distinct(), numbers.distinct()
    if fits_broadcast_threshold(requests):
        ids = broadcast(ids)
        numbers = broadcast(numbers)
    details = [
        when(col("addressed"), col(name)).alias(name)
        for name in ORDER_FIELDS
        if name != "order_number"
    ]
    return (
        orders.join(ids, "id", "left")
        .select("id", "order_number", *details, "addressed")
        .join(numbers, "order_number", "left")
        .where(col("addressed") | col("asked_for"))
        .select(*ORDER.names, "addressed")
    )


def _prune_order_book(book: OrderBook, requests: StagedFrame) -> OrderBook:
    """Select the order keys. For a small batch, filter them by broadcast semi-join to avoid shuffling the table."""
    keys = book.orders.select("id", "order_number")
    if (
        book.last_id < _ORDERS_PER_REQUEST * requests.rows
        or not fits_broadcast_threshold(requests)
    ):
        return OrderBook(keys, book.last_id)
    request_keys = broadcast(
        requests.frame.select(col("order_id").alias("id"), "order_number")
    )
    by_id, by_number = (
        keys.join(request_keys, key, "left_semi") for key in keys.columns
    )
    return OrderBook(materialize(by_id.unionByName(by_number).distinct()), book.last_id)


def _with_outcomes(book: OrderBook, requests: StagedFrame) -> DataFrame:
    """Add the ``outcome`` column, skipping the steps for request types that are absent from the batch."""
    creates = requests.frame.where(is_op("create"))
    id_requests = requests.frame.where(~is_op("create"))
    has_renames = requests.metrics["renames"] > 0
    if not requests.metrics["creates"]:
        return _evaluate_requests_by_id(id_requests, book.orders, None, has_renames)
    new_ids = allocate_order_ids(book, creates.where("valid"), "seq")
    evaluated = _evaluate_creates(creates, new_ids.frame)
    if requests.metrics["creates"] == requests.metrics["received"]:
        return evaluated
    return evaluated.unionByName(
        _evaluate_requests_by_id(id_requests, book.orders, new_ids, has_renames),
        allowMissingColumns=True,
    )


def _evaluate_creates(creates: DataFrame, new_ids: DataFrame) -> DataFrame:
    outcome = (
        when(~col("valid"), "invalid")
        .when(col("id").isNull(), "duplicate_number")
        .otherwise("created")
    )
    creates_with_ids = creates.join(new_ids.select("seq", "id"), "seq", "left")
    return creates_with_ids.withColumns({"outcome": outcome, "order_id": col("id")})


def _evaluate_requests_by_id(
    requests: DataFrame,
    stored: DataFrame,
    new_ids: StagedFrame | None,
    has_renames: bool,
) -> DataFrame:
    """Evaluate requests that reference an order by id, whether ``stored`` or created in this batch (``new_ids``)."""
    known_orders = stored.select(
        col("id").alias("order_id"), "order_number", lit(MIN_SEQ).alias("born")
    )
    deletes = requests.where(is_op("delete")).select(
        "order_id", col("seq").alias("died")
    )
    if new_ids is not None:
        created = new_ids.select(
            col("id").alias("order_id"), "order_number", col("seq").alias("born")
        )
        known_orders = known_orders.unionByName(created.frame)
        deletes = (
            lookup(deletes, created, ["order_id"])
            .where("born IS NULL OR born < died")
            .select(deletes.columns)
        )
    lifetimes = stage(
        requests.select("order_id", lit(MAX_SEQ).alias("died"))
        .unionByName(deletes)
        .groupBy("order_id")
        .agg(F.min("died").alias("died"))
        .join(known_orders.select("order_id", "born"), "order_id")
    )
    order_exists = col("seq").between(col("born"), col("died")).eqNullSafe(True)

    enriched = lookup(requests.where(~_is_rename()), lifetimes, ["order_id"])
    outcome = when(~col("valid"), "invalid").when(~order_exists, "not_found")
    if has_renames:
        renames = lookup(requests.where(_is_rename()), lifetimes, ["order_id"])
        with_owners = lookup(
            renames,
            _resolve_number_owners(renames.where(order_exists), known_orders),
            ["order_number"],
        )
        enriched = enriched.unionByName(with_owners, allowMissingColumns=True)
        outcome = outcome.when(col("owner") != col("order_id"), "duplicate_number")
    outcome = (
        outcome.when(is_op("patch"), "updated")
        .when(is_op("delete"), "deleted")
        .otherwise("found")
    )
    return enriched.withColumn("outcome", outcome)


def _resolve_number_owners(renames: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Return the ``owner`` of each order number requested by a patch."""
    return (
        renames.groupBy("order_number")
        .agg(min_by("order_id", "seq").alias("first_to_ask"))
        .join(known_orders, "order_number", "left")
        .select("order_number", coalesce("order_id", "first_to_ask").alias("owner"))
    )
