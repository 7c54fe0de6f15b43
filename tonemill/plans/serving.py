"""Batch inference over captured endpoint requests."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, arrow_udf, coalesce, col, lit, when

from tonemill.functions.arrays import from_matrix
from tonemill.models.model import Model, load_model
from tonemill.operators import scoring
from tonemill.operators.encoding import repartition_for_encoder
from tonemill.operators.requests import (
    ACCEPTED,
    Decoder,
    deduplicate_requests,
    rejected_requests,
    explode_request_texts,
    route_requests,
)
from tonemill.session import run_concurrently
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import (
    read_with_schema,
    overwrite_table,
    repartition_small_scan,
)

RESPONSES_SCHEMA = "request_id bigint, pos bigint, scores array<double>"

# Takes a model directory and returns the object passed to the predictor.
Loader = Callable[[str], Any]
# Takes a batch of texts and the loaded model, and returns one row of scores per text.
Predictor = Callable[[list[str], Any], Any]


def validate_requests(
    spark: SparkSession,
    requests: str,
    quarantine: str,
    strict: bool = False,
    outcomes: str | None = None,
) -> int:
    """Write each rejected request, with its body and rejection reason, to a quarantine table.

    Returns the number of rejected requests. With ``strict``, raises ``ValueError`` after writing
    if any were rejected. If OUTCOMES is given, writes each request's outcome and text count there.
    """
    n_texts = coalesce(array_size("texts"), lit(0)).cast("bigint")
    routed = materialize(
        _route_requests(spark, requests).withColumn("n_texts", n_texts).drop("texts")
    )
    if outcomes:
        overwrite_table(routed.select("request_id", "outcome", "n_texts"), outcomes)
    overwrite_table(rejected_requests(routed.drop("n_texts")), quarantine)
    n_rejected = read_with_schema(spark, quarantine, "endpoint_requests").count()
    if strict and n_rejected:
        raise ValueError(f"{n_rejected} requests were rejected; see {quarantine}")
    return n_rejected


def score_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    responses: str,
    quarantine: str,
    load: Loader | None = None,
    decode: Decoder | None = None,
    predict: Predictor | None = None,
) -> None:
    """Deduplicate requests, score their texts, and quarantine rejected requests with a reason.

    Each step can be overridden with a custom function that runs on the executors: ``load``
    once per task, ``decode`` once per request and ``predict`` once per batch of texts.
    """
    routed = materialize(_route_requests(spark, requests, decode))
    texts = explode_request_texts(routed)
    if load:
        scored = texts.withColumn(
            "scores",
            _custom_model_scores(lambda: load(model), predict or _default_predict),
        )
    elif predict:
        saved_model = load_model(spark, model)
        scored = texts.withColumn(
            "scores", _custom_model_scores(lambda: saved_model, predict)
        )
    else:
        saved_model = load_model(spark, model)
        predictions = scoring.predict(
            repartition_for_encoder(texts, saved_model.encoder), saved_model
        )
        scored = predictions.withColumn("scores", array("score_0", "score_1"))
    responses_df = scored.select("request_id", "pos", "scores")
    run_concurrently(
        spark,
        lambda: overwrite_table(responses_df, responses),
        lambda: overwrite_table(rejected_requests(routed), quarantine),
    )


def _route_requests(
    spark: SparkSession, requests: str, decode: Decoder | None = None
) -> DataFrame:
    """Deduplicate and route requests, keeping the texts if accepted and the body if rejected."""
    raw_requests = repartition_small_scan(
        read_with_schema(spark, requests, "endpoint_requests"), "request_id"
    )
    routed = route_requests(deduplicate_requests(raw_requests), decode)
    return routed.withColumn("body", when(col("outcome") != ACCEPTED, col("body")))


def _default_predict(texts: list[str], model: Model) -> np.ndarray:
    return model.outputs(texts)


def _custom_model_scores(load: Callable[[], Any], predict: Predictor) -> Column:
    @arrow_udf("array<double>")
    def user_predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load()
        for texts in batches:
            scores = np.asarray(predict(texts.to_pylist(), model), float)
            if scores.ndim != 2 or len(scores) != len(texts):
                raise ValueError(
                    f"predict returned shape {scores.shape} for {len(texts)} texts"
                )
            yield from_matrix(scores)

    return user_predict("text")
