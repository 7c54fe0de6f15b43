"""Run model inference on texts without shuffling them."""

import itertools
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    when,
    zip_with,
)

from tonemill.functions import scores
from tonemill.functions.arrays import from_matrix, to_matrix
from tonemill.models.encoders import Encoder
from tonemill.models.model import CLASSIFIER, SVM, Head, Model, load_model_in_task
from tonemill.operators.encoding import text_vector

_MODEL_CACHE_SIZE = 4


def model_outputs(text: Column | str, model: Model) -> Column:
    """Compute a text's logits or margins in one Arrow stage. Null input returns null."""

    @arrow_udf("array<double>")
    def apply_model(texts: pa.Array) -> pa.Array:
        return from_matrix(model.outputs(texts), texts.is_null())

    return apply_model(text)


def head_outputs(vector: Column, head: Head) -> Column:
    """Compute the logits or margins of a text vector. Null input returns null."""

    @arrow_udf("array<double>")
    def apply_head(vectors: pa.Array) -> pa.Array:
        features = np.zeros((len(vectors), head.weights.shape[1]))
        if vectors.null_count < len(vectors):
            features[np.asarray(vectors.is_valid())] = to_matrix(vectors.drop_null())
        return from_matrix(head.outputs(features), vectors.is_null())

    return apply_head(vector)


def predict(texts: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` with ``margin``, ``score_0``, ``score_1`` and ``prediction``.

    The model must be binary. Scores are logits for a classifier and probabilities for an SVM. The
    prediction is based on the margin, so near the decision boundary it can be the less probable
    class.
    """
    return add_prediction_columns(texts, model_outputs("text", model), model.head).drop(
        "text"
    )


def add_prediction_columns(df: DataFrame, outputs: Column, head: Head) -> DataFrame:
    """Add the columns described in ``predict`` from the outputs of a binary head."""
    if len(head.bias) != (2 if head.family == CLASSIFIER else 1):
        raise ValueError("this model is not binary; use predict_class")
    output_0 = get("_outputs", 0)
    output_1 = get("_outputs", 1)
    if head.family == CLASSIFIER:
        columns = {
            "margin": output_1 - output_0,
            "score_0": output_0,
            "score_1": output_1,
        }
    else:
        positive_prob = scores.sigmoid_probability(output_0, *head.sigmoid)
        columns = {
            "margin": output_0,
            "score_0": 1 - positive_prob,
            "score_1": positive_prob,
        }
    columns["prediction"] = scores.predicted_class(columns["margin"])
    return df.withColumn("_outputs", outputs).withColumns(columns).drop("_outputs")


def predict_class(texts: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` with per-class ``outputs`` and the top-scoring class as ``prediction``.

    ``probabilities`` holds the softmax for a classifier, or the sigmoid outputs normalised to sum
    to 1 for calibrated SVMs.
    """
    head, outputs = model.head, col("outputs")
    classes = list(head.classes or range(len(head.bias)))
    columns = {"prediction": get(lit(classes), scores.argmax(outputs).cast("int"))}
    if head.family == CLASSIFIER:
        columns["probabilities"] = scores.softmax(outputs)
    elif head.sigmoid:
        sigmoids = enumerate(itertools.batched(head.sigmoid, 2))
        class_probs = [
            scores.sigmoid_probability(outputs[k], *sigmoid) for k, sigmoid in sigmoids
        ]
        columns["probabilities"] = scores.normalised(array(*class_probs))
    scored = texts.withColumn("outputs", model_outputs("text", model))
    return scored.withColumns(columns).drop("text")


def margins_per_head(
    text: Column | str, encoder: Encoder, heads: Mapping[str, Head]
) -> Column:
    """Compute one margin per binary head, in ``heads`` order, encoding the text only once."""
    signs = {CLASSIFIER: np.array([-1.0, 1.0]), SVM: np.array([1.0])}
    weights = [signs[head.family] @ head.weights for head in heads.values()]
    bias = [signs[head.family] @ head.bias for head in heads.values()]
    stacked = Head(
        SVM, np.reshape(weights, (len(heads), encoder.width)), np.array(bias)
    )
    return model_outputs(text, Model(encoder, stacked))


def predict_per_head(
    texts: DataFrame, encoder: Encoder, heads: Mapping[str, Head]
) -> DataFrame:
    """Return one row per text and head, with ``model_name``, ``margin`` and ``prediction``."""
    margins = posexplode(margins_per_head("text", encoder, heads)).alias(
        "_place", "margin"
    )
    return (
        texts.select("*", margins)
        .withColumn("model_name", get(lit(list(heads)).cast("array<string>"), "_place"))
        .withColumn("prediction", scores.predicted_class(col("margin")))
        .drop("text", "_place")
    )


def is_loadable(location: Column | str) -> Column:
    """Check whether a complete saved model can be loaded from ``location``."""

    def can_load(folder: str) -> bool:
        try:
            load_model_in_task(folder)
        except ValueError:
            return False
        return True

    @arrow_udf("boolean")
    def try_loading(folders: pa.Array) -> pa.Array:
        return pa.array(map(can_load, folders.to_pylist()), pa.bool_())

    return try_loading.asNondeterministic()(location)


def missing_model_reason() -> Column:
    """Return why a row left-joined to versions and models has no model, or null if it has one."""
    no_version = when(col("version").isNull(), "no_approved_version")
    return no_version.when(
        coalesce("family", "model_location").isNull(), "missing_head"
    )


def score_with_assigned_model(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``score_0`` and ``score_1`` to rows that were joined to ``Registry.models_of``.

    Each row has either a head for the shared ``encoder`` or the location of a saved model. Both
    are read from columns, so any number of models can be used at once.
    """
    margin = col("_outputs")[0]
    positive_prob = scores.sigmoid_probability(
        margin, get("sigmoid", 0), get("sigmoid", 1)
    )
    outputs = zip_with(
        "weights", "bias", lambda w, b: scores.dot(w, col("_vector")) + b
    )
    svm_scores = when(col("family") == SVM, array(1 - positive_prob, positive_prob))
    udf_cols = {
        "_vector": text_vector("text", encoder),
        "_scores": _saved_model_scores(),
    }
    return (
        texts.withColumns(udf_cols)
        .withColumn("_outputs", outputs)
        .withColumn("_scores", coalesce("_scores", svm_scores, "_outputs"))
        .withColumns({"score_0": get("_scores", 0), "score_1": get("_scores", 1)})
        .drop("_vector", "_outputs", "_scores")
    )


def _saved_model_scores() -> Column:
    """Score texts with their saved models, loaded lazily into a per-task LRU cache."""

    @arrow_udf("array<double>")
    def apply_saved(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        load_cached = lru_cache(_MODEL_CACHE_SIZE)(load_model_in_task)
        for texts, locations in batches:
            batch_scores = np.zeros((len(texts), 2))
            for location in locations.drop_null().unique():
                indices = pc.indices_nonzero(pc.equal(locations, location)).to_numpy()
                model = load_cached(location.as_py())
                batch_scores[indices] = model.head.scores(
                    model.outputs(texts.take(indices))
                )
            yield from_matrix(
                batch_scores, pc.or_(locations.is_null(), texts.is_null())
            )

    return apply_saved("text", "model_location")
