"""Generate random rows for all tables, with many nulls, duplicates, ties, hot keys and edge-case strings.

All data is synthetic, including the addresses and the deliberately malformed lines and JSON bodies.
"""

import json
from datetime import timedelta
from random import Random

from ledgerloom.functions.order_rules import STATUSES
from ledgerloom.schemas import PAYMENT
from tests.support.tables import HEADER, START, action, item, make_order, make_request

NAMES = ["kettle", "зонт", "lamp 🎁", 'tv 15"', "a, b", "back\\slash", " "]
EDGE_CASE_PAYMENT_TYPES = [None, "", "007", "transfer", "A/B "]
INVALID_ORDER_NUMBERS = ["", "-_-", "A 1", "A1\n", "N" * 51]
QUEUES = [
    "order-events",
    "billing",
    "Billing",
    "audit/zone 2",
    "0042",
    "склад:1",
    "idle",
]


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_payment(rng, steps):
    def generate_account():
        account = rng.choice(["hub", f"C{rng.randrange(40)}", f"C{rng.randrange(200)}"])
        return _maybe_edge_case(rng, account, None, "", "c1")

    def generate_amount():
        return _maybe_edge_case(
            rng, round(rng.lognormvariate(4, 1.5) * 4) / 4, None, 0.0, -8.5, 100.0
        )

    amount = generate_amount()
    balance = generate_amount()
    return {
        "step": _maybe_edge_case(rng, rng.choice(steps), None),
        "type": _maybe_edge_case(
            rng,
            rng.choice(["TRANSFER", "CASH_OUT", "CASH_IN"]),
            *EDGE_CASE_PAYMENT_TYPES,
        ),
        "amount": amount,
        "nameorig": generate_account(),
        "oldbalanceorg": balance,
        "newbalanceorig": rng.choice(
            [0.0, generate_amount(), (balance or 0.0) - (amount or 0.0)]
        ),
        "namedest": generate_account(),
        "oldbalancedest": rng.choice([0.0, generate_amount()]),
        "newbalancedest": rng.choice([0.0, amount]),
        "isfraud": _maybe_edge_case(rng, int(rng.random() < 0.1), None, 2),
        "isflaggedfraud": _maybe_edge_case(rng, int(rng.random() < 0.2), None, 2),
        "load_day": rng.choice([1, 2, 3, 7]),
    }


def transactions(rng, size=600):
    return _with_duplicates(
        rng,
        [
            _generate_payment(rng, [-1, 0, 1, 2, 24, 25, 26, 49, 50, 241])
            for _ in range(size)
        ],
    )


def generate_landing_lines(rng):
    def generate_line(delimiter):
        row = _generate_payment(rng, [49, 50, 51])
        fields = [
            rng.choice(["", "\\N"]) if row[name] is None else str(row[name])
            for name in PAYMENT.names
        ]
        if rng.random() < 0.3:
            edge_cases = [
                "zz",
                '"5"',
                " 5",
                "1e3",
                "+7",
                ".5",
                "5.",
                "1e999",
                "NaN",
                "1d",
                "0x1F",
                "٣",
                "2147483648",
                "-",
            ]
            fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
        line = delimiter.join(fields)
        truncated_line = delimiter.join(fields[:4])
        wrong_delimiter_line = ("," if delimiter == "\t" else "\t").join(fields)
        return _maybe_edge_case(
            rng,
            line,
            "",
            " ",
            delimiter * 10,
            truncated_line,
            line + delimiter + "x",
            wrong_delimiter_line,
            HEADER,
        )

    files = {
        1: [HEADER, *(generate_line("\t") for _ in range(150))],
        2: [HEADER.replace("\t", ","), *(generate_line(",") for _ in range(80))],
        5: [HEADER],
        6: ["", generate_line("\t"), generate_line(",")],
        8: ["1,PAYMENT,2.5", "1,PAYMENT,2.5", generate_line(",")],
        9: ["a,b\tc", generate_line("\t")],
    }
    rows = [
        {"file_id": file_id, "line_no": 3 * i + 2, "line_text": text}
        for file_id, lines in files.items()
        for i, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def clients(rng, size=300):
    return [
        {
            "client_id": 3 * i,
            "credit_score": _maybe_edge_case(
                rng, rng.randint(300, 850), None, 600, -10
            ),
            "income": _maybe_edge_case(
                rng, rng.randrange(20_000, 60_000, 5000), None, 0, -5
            ),
            "debt": _maybe_edge_case(
                rng, rng.choice([0, rng.randint(0, 100_000)]), None, 2**31 - 1
            ),
            "overdue": _maybe_edge_case(
                rng, rng.choice(["yes", "no"]), None, "Yes", ""
            ),
        }
        for i in range(size)
    ]


def _items(rng):
    return [item(rng.choice(NAMES), rng.randint(1, 5)) for _ in range(rng.randrange(5))]


def _generate_form(rng, order_number_count):
    return {
        "order_number": _maybe_edge_case(
            rng,
            f"N-{rng.randrange(order_number_count)}",
            None,
            "n-1",
            "Заказ_7",
            *INVALID_ORDER_NUMBERS,
        ),
        "amount": _maybe_edge_case(
            rng, rng.randint(1, 400) / 4, None, 0.0, 0.004, 0.01, -1.0
        ),
        "delivery_address": _maybe_edge_case(
            rng, "1 Test Lane", None, "", "four", "🏠🏠🏠", 'two\n"lines"'
        ),
        "status": _maybe_edge_case(
            rng, rng.choice(STATUSES[:3]), None, "", "Новый", "s" * 50, "s" * 51
        ),
    }


def generate_stored_orders(rng, size=40):
    order_numbers = [f"N-{i}" for i in range(size)] + [*INVALID_ORDER_NUMBERS, "N-1 "]
    return [
        make_order(
            2 * i + 1,
            order_number,
            items=_maybe_edge_case(
                rng, _items(rng), [item(None, 2), item("x", None), None], [item("", 0)]
            ),
            amount=_maybe_edge_case(rng, rng.randint(1, 400) / 4, 0.0, 1e-5),
            delivery_address=_maybe_edge_case(
                rng, "1 Test Lane", "", 'two\n"lines" ', "x" * 40_000
            ),
            status=_maybe_edge_case(rng, rng.choice(STATUSES), "", "новый ", "s" * 51),
        )
        for i, order_number in enumerate(order_numbers)
    ]


def requests(rng, size=500, order_number_count=90, order_id_count=110):
    def generate_body(op):
        edge_case_items = [
            None,
            "kettle",
            ["kettle"],
            [item(quantity="3")],
            [item(quantity=2.5)],
            [item(7), None],
        ]
        fields = _generate_form(rng, order_number_count) | {
            "items": _maybe_edge_case(rng, _items(rng), *edge_case_items)
        }
        fields |= _maybe_edge_case(
            rng,
            {},
            {"amount": "1.5"},
            {"status": 7},
            {"order_number": 7},
            {"Status": "x"},
        )
        if op == "patch":
            patch_fields = rng.choice(
                [
                    ["status"],
                    ["order_number"],
                    rng.sample(sorted(fields), rng.randrange(4)),
                ]
            )
            fields = {name: fields[name] for name in patch_fields}
        text = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        return (
            text
            if rng.random() < 0.95
            else rng.choice([None, "", "null", f"[{text}]", text[:-1]])
        )

    rows = []
    for i in range(size):
        op = rng.choices(
            ["create", "patch", "delete", "get", "PATCH"], [25, 55, 7, 11, 2]
        )[0]
        order_id = (
            None
            if op == "create"
            else _maybe_edge_case(
                rng, rng.choice([1, *rng.sample(range(order_id_count), 3)]), None
            )
        )
        batch_no = _maybe_edge_case(rng, 1 + 3 * i // size, 3)
        rows.append(
            make_request(
                7 * i,
                "get" if (op, order_id) == ("delete", 1) else op,
                order_id,
                generate_body(op),
                batch_no,
            )
        )
    return _with_duplicates(rng, rows)


def legacy_orders(rng, size=30):
    edge_cases = [
        "not json",
        '{"name": "x"}',
        '["a", 7, null, {"name": "b"}, {"name": "c", "quantity": 4294967297}, ""]',
    ]

    def generate_items_json():
        items = _items(rng)
        payload = rng.choice([items, [entry["name"] for entry in items]])
        return json.dumps(payload, ensure_ascii=rng.random() < 0.5)

    order_numbers = [f"N-{3 * i}" for i in range(size)] + ["L" * 50 + " "]
    texts = edge_cases + [generate_items_json() for _ in order_numbers]
    return [
        make_order(100 - i, order_number, items=text)
        for i, (order_number, text) in enumerate(zip(order_numbers, texts))
    ]


def generate_forms(rng, size=120):
    def generate_items_text():
        lines = [
            rng.choice(["", "\u3000", "\t"]) + name + rng.choice(["", "\r", "\xa0\x1c"])
            for name in NAMES
        ]
        return _maybe_edge_case(
            rng,
            "\n".join(rng.choices(lines, k=3)),
            None,
            "",
            " \n\r\n",
            "a\u2028b\u200b",
        )

    form_ids = range(0, 5 * size, 5)
    return [
        {"form_id": form_id, "submitted_at": START, "items_text": generate_items_text()}
        | _generate_form(rng, 60)
        for form_id in form_ids
    ]


def cart_events(rng, size=600, sessions=40, faulty_share=0.03):
    rows = []
    for seq in range(size):
        op = rng.choices(["add", "remove", "submit", "view"], [55, 20, 23, 2])[0]
        has_invalid_quantity = rng.random() < faulty_share
        fields = {
            "item_name": _maybe_edge_case(rng, rng.choice(NAMES), None, "\u3000зонт\n"),
            "quantity": (
                rng.choice([0, 10_001])
                if has_invalid_quantity
                else _maybe_edge_case(rng, rng.randint(1, 9), None)
            ),
            "item_index": _maybe_edge_case(rng, rng.randrange(3), None, -1, 99),
        }
        session_id = rng.choice([0, rng.randrange(sessions), rng.randrange(sessions)])
        rows.append(
            action(3 * seq, session_id, op, **fields, **_generate_form(rng, 60))
        )
    return _with_duplicates(rng, rows)


def messages(rng, size=200):
    rows = [
        {
            "seq": seq,
            "published_at": _maybe_edge_case(
                rng, START + timedelta(minutes=rng.randrange(200)), None
            ),
            "routing_key": _maybe_edge_case(
                rng, rng.choice(QUEUES[:-1]), None, "", "billing ", "42"
            ),
            "payload": _maybe_edge_case(rng, rng.choice(NAMES), None, "", "two\nlines"),
        }
        for seq in range(size)
    ]
    return _with_duplicates(rng, rows)


def generate_all_tables(seed):
    rng = Random(seed)
    return {
        "transactions": transactions(rng),
        "tx_landing": generate_landing_lines(rng),
        "credit_clients": clients(rng),
        "order_book": generate_stored_orders(rng),
        "legacy_orders": legacy_orders(rng),
        "order_requests": requests(rng),
        "order_forms": generate_forms(rng),
        "cart_events": cart_events(rng),
        "queue_messages": messages(rng),
        "declared_queues": [
            {"queue_name": name, "durable": name != "Billing"} for name in QUEUES
        ],
        "tx_redelivery": generate_landing_lines(rng),
    }
