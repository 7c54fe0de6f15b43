"""Parse two-column CSV from a string column, such as a request body or an uploaded file.

Spark's CSV reader validates records independently and loses their order. Here the input is accepted
or rejected as a whole, and order is preserved, because output line *n* corresponds to record *n*.

Records end with LF or CRLF, and empty lines are skipped. A field that starts with a double quote
runs to its closing quote and may contain commas, line breaks and doubled quotes. Nothing is trimmed.
All repetitions below are possessive, so matching is linear and needs no stack on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    try_element_at,
    when,
)

from tonemill.functions.binding import computed_once

FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
SYNTAX_ERROR = "bad_quote_or_line_end"
WRONG_FIELD_COUNT = "wrong_field_count"

_RECORD_OR_REST = rf"\G(?:\r?\n)*+({FIELD},{FIELD}(?=\r?\n|\z)|(?s:.++))"
_RECORD = rf"\A{FIELD},{FIELD}\z"
_ANY_FIELDS = rf"\A(?:{FIELD}(?:,|\r?\n))*+{FIELD}\z"
_FIRST_FIELD = rf"\A({FIELD}),"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({FIELD}(?:,{FIELD})*+)"
_NEXT_FIELD = rf"\G({FIELD}),"


def split_csv_records(text: Column) -> Column:
    """Split text into raw records. The first malformed record and all later text form one entry."""
    return regexp_extract_all(text, lit(_RECORD_OR_REST), 1)


def detect_csv_error(records: Column) -> Column:
    """Return the error code for ``split_csv_records`` output, or null for valid two-column CSV."""
    last_record = try_element_at(records, lit(-1))
    error_code = when(last_record.rlike(_ANY_FIELDS), WRONG_FIELD_COUNT).otherwise(
        SYNTAX_ERROR
    )
    return when(~last_record.rlike(_RECORD), error_code)


def has_header(
    records: Column, first_name: str = "label", second_name: str = "text"
) -> Column:
    """Check whether the first record consists of exactly the two given column names."""
    headers = [
        f"{a},{b}"
        for a in (first_name, f'"{first_name}"')
        for b in (second_name, f'"{second_name}"')
    ]
    return coalesce(get(records, 0).isin(headers), lit(False))


def first_field(record: Column) -> Column:
    """Return the unquoted value of a record's first field."""
    return computed_once(regexp_extract(record, _FIRST_FIELD, 1), _unquote)


def second_field(record: Column) -> Column:
    """Return the unquoted value of a record's second field."""
    return computed_once(regexp_replace(record, _FIRST_FIELD, ""), _unquote)


def split_well_formed_records(text: Column) -> Column:
    """Split CSV with any number of columns into raw records. The input must be well-formed."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)


def parse_field(field: Column) -> Column:
    """Return the value of a raw field, or null if the field is empty and unquoted."""
    return when(field != "", _unquote(field))


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
