"""Tests for column expressions, using Python's behaviour as the reference where they must match it."""

import sys
from datetime import datetime
from random import Random

from pyspark.sql import Row
from pyspark.sql.functions import array, col, lit

from ledgerloom.functions import items, json_values, numbers, order_rules, text, times
from tests.support.tables import settings

ITEMS_TYPE = "array<struct<name:string,quantity:int>>"


def apply_to_values(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, data_type, expected):
    assert (
        dict(zip(expected, apply_to_values(spark, column_fn, data_type, expected)))
        == expected
    )


def test_strip_matches_python_strip(spark):
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    samples = [
        f"{space}a{space}b{space}{space}"
        for space in text.WHITESPACE + "\u200b\ufeff\x00"
    ] + ["", " \t"]
    assert_maps(
        spark, text.strip, "string", {sample: sample.strip() for sample in samples}
    )


def test_names_are_split_at_line_feeds_only(spark):
    expected = {
        " a \r\n\n\tb\na": ["a", "b", "a"],
        "a\rb\u2028c": ["a\rb\u2028c"],
        "\u3000\n": [],
        "": [],
        None: [],
    }
    assert_maps(spark, items.names_from_text, "string", expected)


def test_to_int_parses_strictly(spark):
    invalid = ["2147483648", " 7", "7 ", "7.0", "1e2", "٣", "-", "", "7\n", None]
    expected = {"+7": 7, "007": 7, "-2147483648": -(2**31)} | dict.fromkeys(invalid)
    assert_maps(spark, numbers.to_int, "string", expected)


def test_to_double_parses_strictly(spark):
    invalid = [
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        '"1"',
        " 1",
        "1e",
        ".",
        "",
        None,
    ]
    expected = {
        "1.5": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "+1E-2": 0.01,
        "1e-999": 0.0,
    } | dict.fromkeys(invalid)
    assert_maps(spark, numbers.to_double, "string", expected)


def test_percent_rounds_exact_quotient_half_up(spark):
    expected = {
        (201, 20_000): 1.01,
        (1, 800): 0.13,
        (1, 3): 33.33,
        (-1, 800): -0.13,
        (0, 5): 0.0,
        (None, 5): None,
    }
    data_type = "struct<part:bigint,whole:bigint>"
    assert_maps(
        spark,
        lambda pair: numbers.percent(pair["part"], pair["whole"]),
        data_type,
        expected,
    )


def test_money_text_matches_python_formatting(spark):
    rng = Random(1)
    amounts = [
        0.0,
        0.005,
        0.015,
        0.125,
        0.375,
        2.675,
        0.995,
        999.999,
        1700.0,
        1234567.891,
        -12.5,
        2.0**60,
    ]
    amounts += [
        round(rng.uniform(0, 10**digits), 3)
        for digits in range(1, 17)
        for _ in range(200)
    ]
    assert_maps(
        spark,
        numbers.money_text,
        "double",
        {amount: f"${amount:,.2f}" for amount in amounts},
    )


def test_order_number_validation(spark):
    valid = ["ORD-001", "Заказ_7", "_x", "²", "𝒜" * 50]
    invalid = ["", "-_-", "A 1", "A1\n", "e\u0301", "#1", "N" * 51]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, order_rules.is_valid_number, "string", expected)


def test_incomplete_items_are_excluded_from_text_and_totals(spark):
    complete = [("зонт", 10), ("kettle", 2), ("зонт", 1)]
    incomplete = [(None, 5), ("a", None), None]
    item_lists = [complete, incomplete, [("a", 2**31 - 1)] * 2, [], None]
    expected_text = [
        "зонт (10), kettle (2), зонт (1)",
        "",
        "a (2147483647), a (2147483647)",
        "",
        None,
    ]
    assert (
        apply_to_values(spark, items.items_text, ITEMS_TYPE, item_lists)
        == expected_text
    )
    assert apply_to_values(spark, items.total_quantity, ITEMS_TYPE, item_lists) == [
        13,
        0,
        2**32 - 2,
        0,
        0,
    ]


def test_append_item_strips_name_and_ignores_blanks(spark):
    def append_and_format(name):
        cart = array(items.build_item(lit("a"), lit(2)))
        return items.items_text(
            items.append_item(cart, items.build_item(name, lit(None)))
        )

    assert_maps(
        spark,
        append_and_format,
        "string",
        {"\xa0a\t": "a (2), a (1)", " ": "a (2)", None: "a (2)"},
    )


def test_remove_item_at_ignores_out_of_range_index(spark):
    expected = {0: ["b", "c"], 2: ["a", "b"]} | dict.fromkeys(
        [3, -1, None, 2**31 - 1], ["a", "b", "c"]
    )
    assert_maps(
        spark,
        lambda index: items.remove_item_at(lit(["a", "b", "c"]), index),
        "int",
        expected,
    )


def test_legacy_and_current_item_formats_decode_and_round_trip(spark):
    json_values.allow_duplicate_keys(spark)
    expected = {
        '["\\u0437онт", "\\ud83c\\udf81", ""]': [
            Row("зонт", 1),
            Row("🎁", 1),
            Row("", 1),
        ],
        '[{"name": "a", "quantity": -2, "colour": "red"}, "b"]': [
            Row("a", -2),
            Row("b", 1),
        ],
        '["{\\"name\\": \\"a\\", \\"quantity\\": 2}"]': [
            Row('{"name": "a", "quantity": 2}', 1)
        ],
        '[7, null, ["a"], {"name": 7, "quantity": 1}, {"name": "a", "quantity": "2"}, {"name": "a"}]': [],
        '[{"name": "a", "quantity": 2.5}, {"name": "a", "quantity": 2147483648}]': [],
    } | dict.fromkeys(
        [
            '"a"',
            '{"name": "a", "quantity": 1}',
            '["a"] ["b"]',
            '["a"],["b"]',
            '["a"',
            "",
            None,
        ],
        [],
    )
    assert_maps(spark, items.decode_items, "string", expected)
    assert_maps(
        spark,
        lambda raw: items.decode_items(items.encode_items(items.decode_items(raw))),
        "string",
        expected,
    )


def test_time_functions_ignore_session_timezone_dst(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        midnight = lit("2025-03-09 00:00:00").cast("timestamp_ntz")
        assert_maps(
            spark,
            times.hour_start,
            "timestamp_ntz",
            {dst_gap_time: datetime(2025, 3, 9, 2), None: None},
        )
        assert_maps(
            spark,
            lambda end: times.seconds_between(midnight, end),
            "timestamp_ntz",
            {dst_gap_time: 9000.25},
        )
