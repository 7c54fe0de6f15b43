"""Parse S3 object-created event notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
)

from tonemill.functions import keys
from tonemill.functions.binding import computed_once
from tonemill.functions.json_text import DOCUMENT_PATH, parse_json_document, string_at


def explode_message_entries(events: DataFrame) -> DataFrame:
    """Explode messages into one row per record, with its ``bucket`` and decoded ``object_key``.

    No message is dropped: one without records still yields a row, and ``problem`` explains why a
    row is not a valid notification. Supports batch and streaming DataFrames.
    """
    message = col("_message")
    record = col("_entry")
    records = try_variant_get(message, f"{DOCUMENT_PATH}.Records", "array<variant>")
    error_reason = (
        when(message.isNull(), "unreadable_message")
        .when(col("pos").isNull(), "no_records")
        .when(col("bucket").isNull() | col("object_key").isNull(), "incomplete_notice")
    )
    object_location = struct(
        string_at(record, "$.s3.bucket.name").alias("bucket"),
        computed_once(string_at(record, "$.s3.object.key"), keys.decoded_key).alias(
            "object_key"
        ),
    )
    # Generator outputs are evaluated once, whereas projections are inlined into every later filter.
    return (
        events.select(
            "event_id", "sent_at", parse_json_document(col("payload")).alias("_message")
        )
        .select("*", posexplode_outer(records).alias("pos", "_entry"))
        .select("*", inline(array(object_location)))
        .withColumn("problem", error_reason)
        .drop("_message", "_entry")
    )


def extract_notifications(events: DataFrame) -> DataFrame:
    """Return the records that have both a bucket and an object key."""
    return (
        explode_message_entries(events)
        .dropna(subset=["bucket", "object_key"])
        .drop("problem")
    )


def decode_file_events(events: DataFrame) -> DataFrame:
    """Deduplicate messages and return their notifications with input and output S3 URIs."""

    def build_s3_uri(key: Column) -> Column:
        return concat(lit("s3://"), "bucket", lit("/"), key)

    return extract_notifications(events.dropDuplicates(["event_id"])).select(
        "event_id",
        "pos",
        "bucket",
        "object_key",
        build_s3_uri(col("object_key")).alias("input_location"),
        build_s3_uri(lit(keys.OUTPUT_PREFIX)).alias("output_location"),
    )


def pending_inputs(inputs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the input files with no notification for their ``output_key`` in the same bucket."""
    created_objects = extract_notifications(events).select(
        "bucket", col("object_key").alias("output_key")
    )
    return inputs.join(
        created_objects.distinct(), ["bucket", "output_key"], "left_anti"
    )


def processed_inputs(events: DataFrame) -> DataFrame:
    """Return each input that has a result notification, with the earliest time as ``announced_at``."""
    key = col("object_key")
    return (
        extract_notifications(events)
        .filter(keys.is_result_key(key))
        .groupBy("bucket", keys.input_key_for_result(key).alias("object_key"))
        .agg(F.min("sent_at").alias("announced_at"))
    )
