"""Score a stream of requests, each with the approved model of its model group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, posexplode_outer, when
from pyspark.sql.streaming import StreamingQuery

from tonemill.models.encoders import Encoder, MeanEncoder
from tonemill.operators.joins import salted_join
from tonemill.operators.registry import Registry, latest_approved
from tonemill.operators.requests import ACCEPTED, deduplicate_requests, route_requests
from tonemill.operators.scoring import score_with_assigned_model, missing_model_reason
from tonemill.sources.ledger import Ledger
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import read_with_schema
from tonemill.streaming.runner import (
    TriggerConfig,
    bind_output_to_checkpoint,
    read_stream,
    start,
)

_RESPONSES_SCHEMA = (
    "request_id bigint, pos bigint, version bigint, score_0 double, score_1 double, "
    "reason string, model_group string, content_type string, body string"
)


def stream_score_requests(
    spark: SparkSession,
    registry: Registry,
    wordpieces: str,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score each request once, using its group's latest approved version at processing time.

    A batch's responses and unanswered requests are appended in one commit numbered by batch ID,
    so a batch replayed after a failure is not appended twice. Raises ``ValueError`` if the output
    was written with a different checkpoint.
    """
    bind_output_to_checkpoint(spark, output, checkpoint)
    encoder = MeanEncoder.from_table(read_with_schema(spark, wordpieces, "wordpieces"))
    responses_table = Ledger(spark, output, _RESPONSES_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Always materialize the batch: evaluating it is what updates the deduplication state.
        materialized_df = materialize(batch_df)
        if responses_table.next_number() != batch_id + 1:
            responses_table.commit(
                _build_responses(materialized_df, registry, encoder), batch_id
            )

    requests = deduplicate_requests(
        read_stream(spark, source, "endpoint_requests", pace)
    )
    return start(requests, score_batch, checkpoint, pace)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Return one row of ``request_id, pos, version, score_0, score_1`` per scored text."""
    scored_df = (
        Ledger(spark, output, _RESPONSES_SCHEMA).read().filter(col("reason").isNull())
    )
    return scored_df.select("request_id", "pos", "version", "score_0", "score_1")


def read_unanswered_requests(spark: SparkSession, output: str) -> DataFrame:
    """Return the requests that were rejected or had no model, each with its ``reason``."""
    unanswered_df = (
        Ledger(spark, output, _RESPONSES_SCHEMA)
        .read()
        .filter(col("reason").isNotNull())
    )
    return unanswered_df.select(
        "request_id", "reason", "model_group", "content_type", "body"
    )


def _build_responses(
    requests: DataFrame, registry: Registry, encoder: Encoder
) -> DataFrame:
    """Return one row per scored text and one row per request that could not be scored."""
    latest_versions = latest_approved(registry.versions().drop("report"))
    join_keys = ["model_group", "version"]
    serving_models = latest_versions.select(*join_keys).join(
        registry.models_of(latest_versions), join_keys, "left"
    )
    reason = coalesce(nullif("outcome", lit(ACCEPTED)), missing_model_reason())
    can_score = col("reason").isNull()
    texts = (
        route_requests(
            salted_join(requests, serving_models, "model_group", "request_id")
        )
        .withColumn("reason", reason)
        .withColumn("body", when(~can_score, col("body")))
        .select(
            "*", posexplode_outer(when(can_score, col("texts"))).alias("pos", "text")
        )
    )
    return score_with_assigned_model(texts, encoder).select(
        "request_id",
        col("pos").cast("bigint"),
        *(
            "version",
            "score_0",
            "score_1",
            "reason",
            "model_group",
            "content_type",
            "body",
        ),
    )
