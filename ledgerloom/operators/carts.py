"""Rebuild shopping carts by replaying each session's actions.

An action's effect depends on the current cart state, so actions are replayed in order. State-independent logic is
evaluated first and encoded as one ``move`` per action. A typical session is then folded into one row with
``aggregate``; sessions with more than ``piece_size`` actions are handled by ``long_sessions``. Carts from an earlier
batch are restored by replaying their items as add actions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    forall,
    inline_outer,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from ledgerloom.functions import items, order_rules
from ledgerloom.functions.text import is_filled
from ledgerloom.operators.long_sessions import (
    ADD,
    ADD_FAULTY,
    SUBMIT,
    SUBMIT_FAULTY,
    compute_cart_contents,
)
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.ordered import running_count, with_rank, with_running_aggregates
from ledgerloom.plans.scratch import StagedFrame, materialize, stage
from ledgerloom.schemas import ORDER_FIELDS

CART_ITEM_SCHEMA = "session_id bigint, name string, quantity int, added_seq bigint"
CART_ITEM_KEY = ["session_id", "added_seq"]
CHUNK_SIZE = 1 << 12

_CART_SCHEMA = "array<struct<name: string, quantity: int, added_seq: bigint>>"
_FORM_FIELDS = tuple(field for field in ORDER_FIELDS if field != "items")


def build_checkouts(events: DataFrame, piece_size: int = CHUNK_SIZE) -> DataFrame:
    """Return one row per submit: its form, cart ``items`` and outcome (``incomplete``, ``invalid`` or ``placed``)."""
    short_sessions, long_sessions = _split_by_session_length(
        _extract_actions(events), events, piece_size
    )
    carts = (
        _fold_sessions(short_sessions)
        .select("session_id", inline_outer("state.submits"))
        .where(col("seq").isNotNull())
    )
    if long_sessions:
        sorted_items = sort_array(collect_list(struct("item_rank", "item")))[
            "item"
        ].alias("cart")
        long_carts = (
            _build_long_session_carts(long_sessions, piece_size, at_submits=True)
            .groupBy("rank")
            .agg(sorted_items)
        )
        long_submits = long_sessions.frame.where(col("form").isNotNull()).join(
            long_carts, "rank", "left"
        )
        carts = carts.union(
            long_submits.select("session_id", "seq", "form", coalesce("cart", array()))
        )
    order_items = transform("cart", lambda item: item.dropFields("added_seq")).alias(
        "items"
    )
    submits = carts.select("seq", "session_id", "form.*", order_items)
    rejection_reason = order_rules.refusal(
        order_rules.intake_rules(submits), order_rules.create_rules(submits)
    )
    return submits.select(
        "seq",
        "session_id",
        coalesce(rejection_reason, lit("placed")).alias("outcome"),
        *ORDER_FIELDS,
    )


def create_requests(checkouts: DataFrame) -> DataFrame:
    """Serialize each placed checkout as the JSON ``body`` of a create-order request."""
    placed = checkouts.where(col("outcome") == "placed")
    return placed.select(
        "seq", "session_id", to_json(struct(*ORDER_FIELDS)).alias("body")
    )


def apply_cart_events(
    events: DataFrame, cart_items: DataFrame | None = None, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Apply ``events`` to any existing ``cart_items`` and return one row per item in the resulting carts."""
    actions = _extract_actions(events)
    session_rows = events.select("session_id")
    if cart_items is not None:
        item = struct("name", "quantity", "added_seq")
        replayed_adds = cart_items.select(
            "session_id", "added_seq", _classify_add(item), item, lit(None)
        )
        actions = actions.union(replayed_adds)
        session_rows = session_rows.union(cart_items.select("session_id"))
    short_sessions, long_sessions = _split_by_session_length(
        actions, session_rows, piece_size
    )
    remaining_items = (
        _fold_sessions(short_sessions)
        .select("session_id", inline_outer("state.cart"))
        .where(col("added_seq").isNotNull())
    )
    return (
        remaining_items.union(
            _build_long_session_carts(
                long_sessions, piece_size, at_submits=False
            ).select("session_id", "item.*")
        )
        if long_sessions
        else remaining_items
    )


def compute_cart_changes(events: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Return the inserts and deletes that ``events`` make to ``cart_items``. Deletes have a null name and quantity."""
    previous_items = materialize(
        lookup(
            cart_items,
            events.select("session_id").distinct(),
            ["session_id"],
            "left_semi",
        )
    )
    previous_keys = previous_items.select(*CART_ITEM_KEY, lit(True).alias("was_held"))
    joined = apply_cart_events(events, previous_items).join(
        previous_keys, CART_ITEM_KEY, "full"
    )
    return joined.where(col("was_held").isNull() | col("name").isNull()).select(
        cart_items.columns
    )


def with_item_positions(cart_items: DataFrame) -> DataFrame:
    """Add ``item_no``, each item's 0-based position in its cart."""
    numbered = with_running_aggregates(
        materialize(cart_items),
        ["session_id"],
        ["added_seq"],
        {"item_no": running_count()},
    )
    return numbered.select(
        "session_id", col("item_no").cast("int"), "name", "quantity", "added_seq"
    )


def _is_valid_item(item: Column) -> Column:
    return order_rules.passes(order_rules.item_rules(item))


def _classify_add(item: Column) -> Column:
    return when(_is_valid_item(item), ADD).otherwise(ADD_FAULTY)


def _classify_submit(form: Column) -> Column:
    order = {field: form[field] for field in _FORM_FIELDS} | {
        "items": lit(None).cast(_CART_SCHEMA)
    }
    passes_intake, passes_create = (
        order_rules.passes({field: rules[field] for field in _FORM_FIELDS})
        for rules in (order_rules.intake_rules(order), order_rules.create_rules(order))
    )
    return when(passes_intake & passes_create, SUBMIT).otherwise(SUBMIT_FAULTY)


def _extract_actions(events: DataFrame) -> DataFrame:
    """Return the actions that can have an effect, each with its ``move`` code and its ``item`` or ``form``."""
    is_add, is_remove, is_submit = (
        col("op") == op for op in ("add", "remove", "submit")
    )
    item = items.build_item(col("item_name"), col("quantity")).withField(
        "added_seq", col("seq")
    )
    index = col("item_index")
    action_code = (
        when(is_add, _classify_add(col("item")))
        .when(is_submit, _classify_submit(col("form")))
        .otherwise(index)
    )
    return (
        events.where(
            (is_add & is_filled(item["name"])) | (is_remove & (index >= 0)) | is_submit
        )
        .withColumns(
            {"item": when(is_add, item), "form": when(is_submit, struct(*_FORM_FIELDS))}
        )
        .select("session_id", "seq", action_code.alias("move"), "item", "form")
    )


def _split_by_session_length(
    actions: DataFrame, session_rows: DataFrame, piece_size: int
) -> tuple[DataFrame, StagedFrame | None]:
    """Split actions into short sessions (at most ``piece_size`` rows) and deduplicated, ranked long ones, if any."""
    long_session_ids = stage(
        session_rows.groupBy("session_id")
        .count()
        .where(col("count") > piece_size)
        .select("session_id")
    )
    if not long_session_ids.rows:
        return actions, None
    short_sessions, long_sessions = (
        lookup(actions, long_session_ids, ["session_id"], how, session_rows)
        for how in ("left_anti", "left_semi")
    )
    return short_sessions, with_rank(long_sessions.distinct(), ["session_id", "seq"])


def _fold_sessions(actions: DataFrame) -> DataFrame:
    """Compute each session's final ``state``: its ``cart``, and its ``submits`` with a cart snapshot before each.

    Explode these with an outer generator: with an inner one, Spark adds a filter that folds every session again.
    """

    def apply_action(state: Column, action: Column) -> Column:
        cart = state["cart"]
        submits = state["submits"]
        action_code = action["move"]
        updated_cart = (
            when(action_code >= 0, items.remove_item_at(cart, action_code))
            .when((action_code == SUBMIT) & forall(cart, _is_valid_item), array())
            .otherwise(items.append_item(cart, action["item"]))
        )
        submit = struct(
            action["seq"].alias("seq"), action["form"].alias("form"), cart.alias("cart")
        )
        updated_submits = when(action["form"].isNull(), submits).otherwise(
            concat(submits, array(submit))
        )
        return struct(updated_cart.alias("cart"), updated_submits.alias("submits"))

    form_schema = actions.schema["form"].dataType.simpleString()
    initial_state = struct(array(), array()).cast(
        f"struct<cart: {_CART_SCHEMA}, submits: array<struct<seq: bigint, form: {form_schema}, cart: {_CART_SCHEMA}>>>"
    )
    sorted_actions = sort_array(collect_set(struct("seq", "move", "item", "form")))
    return actions.groupBy("session_id").agg(
        aggregate(sorted_actions, initial_state, apply_action).alias("state")
    )


def _build_long_session_carts(
    ranked_actions: StagedFrame, piece_size: int, at_submits: bool
) -> DataFrame:
    added_items = ranked_actions.where(col("item").isNotNull()).select(
        col("rank").alias("item_rank"), "session_id", "item"
    )
    return lookup(
        materialize(
            compute_cart_contents(ranked_actions.frame, piece_size, at_submits)
        ),
        added_items,
        ["item_rank"],
        "inner",
    )
