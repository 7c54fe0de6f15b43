"""Decode object keys and map between input keys and result keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from tonemill.functions.text import decode_utf8_lossy

INPUT_PREFIX = "batch/input/"
OUTPUT_PREFIX = "batch/output/"
RESULT_SUFFIX = ".out"

_ESCAPE_OR_RUN = r"%[0-9A-Fa-f]{2}|[^%]+|%"


def decoded_key(key: Column) -> Column:
    """Decode a form-encoded key once. Unlike ``url_decode``, keep invalid ``%`` escapes as is."""

    def to_hex(part: Column) -> Column:
        is_escape = part.startswith("%") & (part != "%")
        return when(is_escape, substr(part, lit(2))).otherwise(F.hex(part))

    key_with_spaces = replace(key, lit("+"), lit(" "))
    parts = regexp_extract_all(key_with_spaces, lit(_ESCAPE_OR_RUN), 0)
    unescaped = decode_utf8_lossy(unhex(array_join(transform(parts, to_hex), "")))
    return when(key.contains("%"), unescaped).otherwise(key_with_spaces)


def result_key(input_key: Column, prefix: str = INPUT_PREFIX) -> Column:
    """Where the result of an input under ``prefix`` goes: ``batch/output/NAME.out``."""
    relative_key = substr(input_key, lit(len(prefix) + 1))
    return concat(lit(OUTPUT_PREFIX), relative_key, lit(RESULT_SUFFIX))


def is_result_key(key: Column) -> Column:
    """Check whether a key refers to a scoring result file."""
    return key.startswith(OUTPUT_PREFIX) & key.endswith(RESULT_SUFFIX)


def input_key_for_result(key: Column) -> Column:
    """Return a result's input key: the input prefix plus its file name without the last ``.out``."""
    file_name = substring_index(key, "/", -1)
    return concat(
        lit(INPUT_PREFIX), left(file_name, length(file_name) - len(RESULT_SUFFIX))
    )
