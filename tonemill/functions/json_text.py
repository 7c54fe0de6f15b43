"""Strict, type-aware JSON parsing.

``from_json`` and ``get_json_object`` conflate ``7`` and ``"7"``, and Spark ignores anything after
the first value. These expressions preserve types and reject trailing content.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tonemill.functions.binding import computed_once
from tonemill.functions.scores import finite_or_null

DOCUMENT_PATH = "$[0]"
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

_SPACE = r"[ \t\r\n]*+"
_STRING = (
    rf'{_SPACE}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_SPACE}'
)
_ONE_STRING = rf"\A{_STRING}\z"
_LIST_OF_STRINGS = rf"\A{_SPACE}\[{_STRING}(?:,{_STRING})*+\]{_SPACE}\z"


def parse_json_strings(text: Column) -> Column:
    """Parse a JSON string or non-empty array of strings into an array. Other input yields null."""
    json_array = when(text.rlike(_LIST_OF_STRINGS), text).when(
        text.rlike(_ONE_STRING), concat(lit("["), text, lit("]"))
    )
    return from_json(json_array, "array<string>", {"maxStringLen": str(2**31 - 1)})


def parse_json_document(text: Column, allow_nan: bool = False) -> Column:
    """Parse exactly one JSON value into a variant at ``DOCUMENT_PATH``. Other input yields null.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel parses
    as the second element only if the value has no trailing content.

    Duplicate keys resolve to the last value. Spark supports this only through a session config
    that is read at execution time, so this function enables the config and does not restore it.
    """
    SparkSession.active().conf.set(ALLOW_DUPLICATE_KEYS, "true")
    sentinel = xxhash64(text)
    value = replace(text, lit("NaN"), lit(" null")) if allow_nan else text
    wrapped = concat(lit("["), value, lit(","), sentinel.cast("string"), lit("]"))
    return computed_once(
        try_parse_json(wrapped),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == sentinel, parsed
        ),
    )


def is_object(value: Column, path: str) -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return try_variant_get(value, path, "map<string, variant>").isNotNull()


def string_at(value: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other value."""
    return _typed_value_at(value, path, "STRING", lambda leaf: leaf.try_cast("string"))


def integer_at(value: Column, path: str) -> Column:
    """Return the JSON integer at ``path``, or null for any other value."""
    return _typed_value_at(value, path, "BIGINT", lambda leaf: leaf.try_cast("bigint"))


def number_at(value: Column, path: str) -> Column:
    """Return the finite JSON number at ``path``, otherwise null. Quoted numbers also yield null."""
    numeric_types = "BIGINT|DECIMAL|DOUBLE"
    return _typed_value_at(
        value, path, numeric_types, lambda leaf: finite_or_null(leaf.try_cast("double"))
    )


def _typed_value_at(
    value: Column, path: str, type_pattern: str, convert: Callable[[Column], Column]
) -> Column:
    return computed_once(
        try_variant_get(value, path, "variant"),
        lambda leaf: when(
            schema_of_variant(leaf).rlike(f"^(?:{type_pattern})"), convert(leaf)
        ),
    )
