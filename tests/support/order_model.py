"""Pure-Python reference model of the order service and its entry form. Requests are processed sequentially."""

import json
import re
from collections import defaultdict

from ledgerloom.functions.order_rules import STATUSES

FIELDS = ("order_number", "items", "amount", "delivery_address", "status")


def in_turn(rows):
    return sorted(
        {row["seq"]: row for row in rows}.values(), key=lambda row: row["seq"]
    )


def items_text(items):
    return ", ".join(
        f"{item['name']} ({item['quantity']})"
        for item in items
        if item and None not in item.values()
    )


def listed(orders):
    """Convert a dict of orders keyed by ID to order listing rows."""
    return [
        (
            order_id,
            *(
                items_text(order[field]) if field == "items" else order[field]
                for field in FIELDS
            ),
        )
        for order_id, order in orders.items()
    ]


def _require(condition):
    if not condition:
        raise ValueError("invalid")


def _parse_number(value):
    _require(
        type(value) in (int, float)
        or (isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value))
    )
    return float(value)


def _parse_item(element):
    _require(
        isinstance(element, dict)
        and isinstance(element.get("name"), str)
        and 1 <= len(element["name"]) <= 100
    )
    quantity = _parse_number(element.get("quantity"))
    _require(quantity.is_integer() and 1 <= quantity <= 10_000)
    return {"name": element["name"], "quantity": int(quantity)}


def parse_request_fields(op, body):
    """Parse a request body into typed fields, or return None if it is invalid."""
    if op not in ("create", "patch"):
        return {}
    try:
        payload = json.loads(body or "")
        _require(isinstance(payload, dict))
        fields = {name: payload[name] for name in FIELDS if name in payload}
        if op == "create" and fields.get("status") is None:
            fields["status"] = "новый"
        _require(
            all(
                isinstance(fields.get(name, ""), str)
                for name in ("order_number", "delivery_address", "status")
            )
        )
        _require(len(fields.get("status", "")) <= 50)
        if "amount" in fields:
            fields["amount"] = _parse_number(fields["amount"])
            _require(fields["amount"] > 0)
        if "items" in fields:
            _require(isinstance(fields["items"], list))
            fields["items"] = [_parse_item(element) for element in fields["items"]]
        if op == "create":
            _require(
                len(fields) == len(FIELDS) and len(fields["delivery_address"]) >= 5
            )
            _require(
                len(fields["order_number"]) <= 50
                and re.sub("[-_]", "", fields["order_number"]).isalnum()
            )
        return fields
    except ValueError:
        return None


def apply_batch(stored_orders, last_id, requests):
    """Apply a batch of requests and return the orders by ID, the last assigned ID and one response per request."""
    orders = {order_id: dict(order) for order_id, order in stored_orders.items()}
    id_by_number = {
        order["order_number"]: order_id for order_id, order in orders.items()
    }
    parsed_requests = [
        (row, parse_request_fields(row["op"], row["body"])) for row in in_turn(requests)
    ]
    new_ids = {}
    for row, fields in parsed_requests:
        if (
            row["op"] == "create"
            and fields
            and fields["order_number"] not in id_by_number
        ):
            last_id += 1
            new_ids[row["seq"]] = id_by_number[fields["order_number"]] = last_id

    def handle_request(op, order_id, fields):
        if fields is None:
            return "invalid"
        if op == "create":
            if order_id is None:
                return "duplicate_number"
            orders[order_id] = fields
            return "created"
        if order_id not in orders:
            return "not_found"
        if (
            "order_number" in fields
            and id_by_number.setdefault(fields["order_number"], order_id) != order_id
        ):
            return "duplicate_number"
        orders[order_id].update(fields)
        if op == "delete":
            del orders[order_id]
        return {"patch": "updated", "delete": "deleted", "get": "found"}[op]

    responses = []
    for row, fields in parsed_requests:
        if row["op"] in ("create", "patch", "delete", "get"):
            order_id = (
                new_ids.get(row["seq"]) if row["op"] == "create" else row["order_id"]
            )
            responses.append(
                (
                    row["seq"],
                    row["op"],
                    order_id,
                    handle_request(row["op"], order_id, fields),
                )
            )
    return orders, last_id, responses


def books_by_batch(stored_orders, requests):
    """Return a snapshot of the orders, keyed by ID, after each ``batch_no``."""
    orders = {order["id"]: order for order in stored_orders}
    snapshots = {}
    last_id = max(orders, default=0)
    for batch_no in sorted({row["batch_no"] for row in requests}):
        orders, last_id, _ = apply_batch(
            orders, last_id, [row for row in requests if row["batch_no"] == batch_no]
        )
        snapshots[batch_no] = orders
    return snapshots


def serial_outcomes(stored_orders, requests):
    number_by_id = {order["id"]: order["order_number"] for order in stored_orders}
    used_numbers = set(number_by_id.values())

    def handle_request(op, order_id, fields):
        if fields is None:
            return "invalid", None
        if op != "create" and order_id not in number_by_id:
            return "not_found", None
        if op == "delete":
            used_numbers.remove(number_by_id[order_id])
            return "deleted", number_by_id.pop(order_id)
        current_number = number_by_id[order_id] if op == "patch" else None
        requested_number = fields.get("order_number", current_number)
        if requested_number != current_number and requested_number in used_numbers:
            return "duplicate_number", None
        used_numbers.discard(current_number)
        used_numbers.add(requested_number)
        if op == "create":
            return "created", requested_number
        number_by_id[order_id] = requested_number
        return "updated", requested_number

    return [
        (
            row["seq"],
            row["op"],
            *handle_request(
                row["op"], row["order_id"], parse_request_fields(row["op"], row["body"])
            ),
        )
        for row in in_turn(requests)
        if row["op"] in ("create", "patch", "delete")
    ]


def _checkout_outcome(event, cart):
    is_complete = (
        event["order_number"]
        and event["delivery_address"]
        and cart
        and (event["amount"] or 0) >= 0.01
    )
    if not is_complete or event["status"] not in (None, *STATUSES):
        return "incomplete"
    body = {name: event.get(name) for name in FIELDS} | {"items": cart}
    return "placed" if parse_request_fields("create", json.dumps(body)) else "invalid"


def replay_carts(events):
    """Replay cart events and return one row per submit event and one row per item remaining in a cart."""
    carts, checkouts = defaultdict(list), []
    for event in in_turn(events):
        cart = carts[event["session_id"]]
        if event["op"] == "add" and (name := (event["item_name"] or "").strip()):
            quantity = 1 if event["quantity"] is None else event["quantity"]
            cart.append({"name": name, "quantity": quantity, "added_seq": event["seq"]})
        elif event["op"] == "remove" and event["item_index"] in range(len(cart)):
            del cart[event["item_index"]]
        elif event["op"] == "submit":
            outcome = _checkout_outcome(event, cart)
            total_quantity = sum(item["quantity"] for item in cart)
            checkouts.append(
                (
                    event["seq"],
                    event["session_id"],
                    outcome,
                    items_text(cart),
                    total_quantity,
                )
            )
            if outcome == "placed":
                cart.clear()
    open_items = [
        (session_id, position, *item.values())
        for session_id, cart in carts.items()
        for position, item in enumerate(cart)
    ]
    return checkouts, open_items
