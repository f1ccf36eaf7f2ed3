"""Tests for request body parsing and validation. The bodies are synthetic and many are deliberately malformed."""

import json

import pytest

from ledgerloom.jobs import orders as jobs
from ledgerloom.operators.orders import requests
from ledgerloom.sources import releases
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import make_order_fields, frame, item, make_request


def log(spark, op, bodies):
    return frame(
        spark,
        "order_requests",
        [make_request(seq, op, body=body) for seq, body in enumerate(bodies)],
    )


def assert_column(spark, transform, op, column, cases):
    actual = (
        transform(log(spark, op, [body for body, _ in cases]))
        .orderBy("seq")
        .select(column)
        .collect()
    )
    assert [
        (body, row[0]) for (body, _), row in zip(cases, actual, strict=True)
    ] == cases


def test_parse_bodies_requires_single_valid_json_object(spark):
    valid = [
        "{}",
        ' \r\n{"status":\n"a"}\t',
        '{"status": "a", "status": "b"}',
        '{"items": [{"name": 1, "name": 2}]}',
    ]
    valid += ['{"error": 1, "sealed": {"deep": [[{}]]}}', '{"amount": 1e999}']
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1,}',
    ]
    invalid += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"amount": 01}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
        "{} // note",
    ]
    invalid += ['{"status": "a" "amount": 1}', '{"items": [1 2], "status": "a"}']
    invalid += ['{},0],"rest":[0', '{}],"sealed":[0,{}']
    cases = [(body, True) for body in valid] + [(body, False) for body in invalid]
    assert_column(spark, requests.parse_bodies, "patch", "parsed", cases)


def test_amount_must_be_finite_number_or_numeric_string(spark):
    valid = {
        "7": 7.0,
        '"1.5"': 1.5,
        "1e-5": 1e-5,
        '"-2E3"': -2000.0,
        "0.30000000000000004": 0.1 + 0.2,
    }
    valid["1" * 40] = float("1" * 40)
    invalid = [
        "true",
        "null",
        "[1]",
        "1e999",
        '"1e999"',
        '"NaN"',
        '"12,50"',
        '""',
        '"1d"',
        '"1 2"',
    ]
    cases = [
        (f'{{"amount": {text}}}', value)
        for text, value in (valid | dict.fromkeys(invalid)).items()
    ]
    assert_column(spark, requests.parse_bodies, "patch", "amount", cases)


def test_quantity_must_be_64_bit_integer(spark):
    valid = {"4.0": 4, '"3"': 3, '"4.0"': 4, "1e2": 100, "-0": 0}
    valid |= {str(2**63 - 1): 2**63 - 1, f'"{2**53 + 1}"': 2**53 + 1}
    invalid = [
        "2.5",
        "true",
        "null",
        '"два"',
        str(2**63),
        "1e30",
        "1e-30",
        "1.0000000000000000001",
    ]
    cases = [
        (f'{{"items": [{{"quantity": {text}}}]}}', n)
        for text, n in (valid | dict.fromkeys(invalid)).items()
    ]
    assert_column(spark, requests.validate_items, "create", "quantity", cases)


def test_items_are_validated_independently(spark):
    elements = [
        item(" ", 10_000),
        "kettle",
        None,
        item("🎁" * 100, 0),
        item("n" * 101),
        item(7, 10_001),
        item(""),
    ]
    validated_df = requests.validate_items(
        log(spark, "create", [{"items": elements}])
    ).orderBy("item_no")
    both_errors = "name,quantity"
    assert [row.errors for row in validated_df.collect()] == [
        "",
        both_errors,
        both_errors,
        "quantity",
        "name",
        both_errors,
        "name",
    ]


def test_create_validation_boundary_values(spark):
    valid = {
        "order_number": ["N" * 50],
        "items": [[]],
        "amount": [0.001],
        "delivery_address": ["🏠" * 5, " " * 5],
    }
    valid["status"] = [None, "", "🎁" * 50]
    invalid = {
        "order_number": ["N" * 51, "", "A1\n", 7, None],
        "items": [None, "kettle", {}, [item(quantity=0)]],
        "amount": [0, -1, None, "free"],
        "delivery_address": ["🏠" * 4, 12345, None],
        "status": ["s" * 51, 7, False],
    }
    cases = [
        (make_order_fields("N", **{name: value}), "")
        for name, values in valid.items()
        for value in values
    ]
    cases += [
        (make_order_fields("N", **{name: value}), name)
        for name, values in invalid.items()
        for value in values
    ]
    cases += [({}, "order_number,items,amount,delivery_address"), ("[]", "body")]
    assert_column(spark, requests.validate_creates, "create", "errors", cases)


def test_patch_validation_distinguishes_missing_from_null_fields(spark):
    cases = [
        ({}, ""),
        ({"Status": None, "order_number": "", "delivery_address": "", "items": []}, ""),
        ({"status": None, "amount": 5}, "status"),
        (
            {"status": 1, "delivery_address": None, "order_number": 7},
            "order_number,delivery_address,status",
        ),
        ({"items": [item(quantity=2.5)], "amount": 0}, "items,amount"),
    ]
    assert_column(spark, requests.validate_patches, "patch", "errors", cases)


def test_intake_validation_applies_form_specific_rules(spark):
    cases = [
        (
            make_order_fields("N", amount=0.001, items=[], status="other"),
            "items,amount,status",
        ),
        (
            make_order_fields(
                "not valid!", amount=0.01, items=[None], delivery_address=" ", status=7
            ),
            "",
        ),
    ]
    assert_column(spark, requests.validate_intake, "create", "errors", cases)


def test_legacy_validation_requires_non_empty_list_of_item_names(spark):
    bodies = [
        make_order_fields("N", items=items) for items in (["kettle", ""], [item()], [])
    ]
    comparison_df = requests.compare_versions(log(spark, "create", bodies)).orderBy(
        "seq"
    )
    assert to_tuples(comparison_df.select("errors", "legacy_errors")) == [
        ("items", ""),
        ("", "items"),
        ("", "items"),
    ]


def test_validate_requests_rejects_unknown_operation(spark):
    with pytest.raises(ValueError, match="crate"):
        requests.validate_requests(log(spark, "create", []), "crate", "patch")


def test_writes_typed_requests_and_quarantines_malformed_bodies(spark, tmp_path):
    typed_df = jobs.write_typed_requests(
        log(spark, "create", [json.dumps({"items": [item()]}), "{oops", None]),
        str(tmp_path),
    )
    assert to_tuples(
        typed_df.where("parsed").select("items.name", "items.quantity")
    ) == [(["kettle"], [1])]
    assert_same_rows(
        releases.find(spark, str(tmp_path)).table("quarantine"),
        [(1, "{oops"), (2, None)],
    )
