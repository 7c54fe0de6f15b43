"""Validate and decode scoring requests in batch and streaming DataFrames."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    posexplode_outer,
    size,
    transform,
    when,
)

from tonemill.functions import csv_text
from tonemill.functions.binding import computed_once
from tonemill.functions.json_text import parse_json_strings
from tonemill.operators.repeats import drop_repeats

JSON = "application/json"
CSV = "text/csv"
ACCEPTED = "accepted"

# Maps a request body and content type to texts. Raising ValueError rejects the request.
Decoder = Callable[[str | None, str | None], Sequence[str]]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``."""
    return drop_repeats(requests, "request_id")


def route_requests(requests: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Add each request's ``outcome`` and, if it is accepted, its ``texts``.

    The default formats are JSON containing a string or an array of strings, and headerless
    two-column CSV with the text in the second column. Content types must match exactly.
    """
    if decoder:
        decoded = requests.withColumn("_decoded", _apply_decoder(decoder))
        return decoded.select(*requests.columns, "_decoded.*")
    body = col("body")
    content_type = col("content_type")
    texts = when(content_type == JSON, parse_json_strings(body)).when(
        content_type == CSV,
        computed_once(csv_text.split_csv_records(body), _second_fields),
    )
    outcome = (
        when(size("texts") > 0, ACCEPTED)
        .when(content_type == JSON, "bad_json")
        .when(content_type == CSV, "bad_csv")
        .otherwise("unsupported_type")
    )
    return requests.withColumn("texts", texts).withColumn("outcome", outcome)


def explode_request_texts(routed: DataFrame) -> DataFrame:
    """Explode accepted requests into one ``pos, text`` row per text, dropping the body."""
    metadata_cols = [
        name for name in routed.columns if name not in ("body", "texts", "outcome")
    ]
    # A non-outer explode would add a filter on the array, causing each body to be decoded twice.
    texts = routed.select(*metadata_cols, posexplode_outer("texts")).dropna(
        subset=["pos"]
    )
    return texts.select(
        *metadata_cols, col("pos").cast("bigint"), col("col").alias("text")
    )


def decode_requests(
    requests: DataFrame, content_types: Sequence[str] = (JSON, CSV)
) -> DataFrame:
    """Decode distinct valid requests of the given types into ``request_id, pos, text`` rows."""
    deduplicated = deduplicate_requests(
        requests.filter(col("content_type").isin(*content_types))
    )
    return explode_request_texts(route_requests(deduplicated)).select(
        "request_id", "pos", "text"
    )


def rejected_requests(routed: DataFrame) -> DataFrame:
    """Return rejected requests with their original columns and the rejection ``reason``."""
    rejected = routed.filter(col("outcome") != ACCEPTED)
    return rejected.drop("texts").withColumnRenamed("outcome", "reason")


def _second_fields(records: Column) -> Column:
    is_valid = csv_text.detect_csv_error(records).isNull()
    return when(is_valid, transform(records, csv_text.second_field))


def _apply_decoder(decoder: Decoder) -> Column:
    result_type = pa.struct({"texts": pa.list_(pa.string()), "outcome": pa.string()})

    def try_decode(body: str | None, content_type: str | None) -> dict:
        try:
            texts = list(decoder(body, content_type))
        except ValueError as error:
            return {"outcome": f"rejected: {error}"}
        return {"texts": texts, "outcome": ACCEPTED if texts else "rejected: no texts"}

    @arrow_udf("struct<texts: array<string>, outcome: string>")
    def user_decode(bodies: pa.Array, content_types: pa.Array) -> pa.Array:
        return pa.array(
            map(try_decode, bodies.to_pylist(), content_types.to_pylist()), result_type
        )

    return user_decode.asNondeterministic()("body", "content_type")
