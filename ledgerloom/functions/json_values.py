"""Type-safe parsing of untrusted JSON using Spark's variant type.

A schema of concrete types would coerce the number 7 to a string, conflate missing keys with nulls, and discard a whole
array over one mismatched element. Here a type mismatch yields null for that value only.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerloom.functions.numbers import finite

_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, as JSON does, keeping the last value. Spark exposes this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def _build_object_schema(keys: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def parse(text: Column) -> Column:
    """Parse text into a variant, or return null unless it contains exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    between two sentinels and accepted only if both are parsed in the expected positions. The sentinel is the text's
    own hash, so the input cannot forge it.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit('{"sealed":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def unwrap_value(record: Column) -> Column:
        prefix, value, suffix = (get(record["sealed"], index) for index in range(3))
        sentinels_match = (prefix.try_cast("bigint") == sentinel) & (
            suffix.try_cast("bigint") == sentinel
        )
        return when(record["error"].isNull() & sentinels_match, value)

    return _evaluate_once(
        from_json(
            wrapped_json, "sealed array<variant>, error string", _STRICT_JSON_OPTIONS
        ),
        unwrap_value,
    )


def as_object(value: Column, keys: Iterable[str]) -> Column:
    """Cast a JSON object to a struct with the given keys. Missing keys are null."""
    return value.try_cast(_build_object_schema(keys))


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_objects(value: Column, keys: Iterable[str]) -> Column:
    """Cast a JSON array to an array of structs with the given keys. Non-object elements are null."""
    return value.try_cast(f"array<{_build_object_schema(keys)}>")


def get_field(value: Column, key: str) -> Column:
    """Extract a field from a JSON object as a variant."""
    return try_variant_get(value, f"$.{key}", "variant")


def has_value(value: Column) -> Column:
    """Check whether the value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number to bigint, or return null if it has a fraction or exponent or exceeds 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _extract_number_text(value: Column) -> Column:
    return regexp_extract(value.try_cast("string"), _JSON_NUMBER_PATTERN, 0)


def as_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to a finite double, or return null."""
    return _evaluate_once(_extract_number_text(value).try_cast("double"), finite)


def as_whole_number(value: Column) -> Column:
    """Cast a whole JSON number or numeric string to bigint if it fits. Accepts ``4.0`` and ``"3"``, but not ``2.5``."""

    def parse_whole_number(text: Column) -> Column:
        decimal_value = text.try_cast("decimal(38,19)")
        # The decimal preserves every digit of large numbers; the double detects fractions below the decimal's scale.
        return when(
            (text.try_cast("double") % 1 == 0) & (decimal_value % 1 == 0),
            decimal_value.try_cast("bigint"),
        )

    return coalesce(
        as_integer(value),
        _evaluate_once(_extract_number_text(value), parse_whole_number),
    )
