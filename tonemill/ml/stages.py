"""Estimators and models that turn texts into vectors, and vectors into predictions.

Columns use Spark ML's standard names and types, so either stage can be swapped for a built-in one.
"""

import json
from typing import Any

from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, monotonically_increasing_id, size, when

from tonemill.functions import scores
from tonemill.ml.persistence import FittedDataMixin
from tonemill.models import linear
from tonemill.models.encoders import Encoder, HashedEncoder
from tonemill.models.model import (
    CLASSIFIER,
    SVM,
    Head,
    Model,
    load_encoder,
    save_encoder,
)
from tonemill.models.shards import Shards
from tonemill.models.vocabulary import Vocabulary
from tonemill.operators.encoding import text_vector
from tonemill.operators.scoring import head_outputs
from tonemill.operators.subwords import learn_subwords
from tonemill.plans.training import load_pretrained_encoder
from tonemill.sources import files
from tonemill.sources.scratch import materialize


def _param(name: str, doc: str, type_converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _EncoderParams(shared.HasInputCol, shared.HasOutputCol):
    wordpieces = _param(
        "wordpieces", "path of pretrained embeddings", TypeConverters.toString
    )
    modules = _param(
        "modules", "path of a transformer's modules", TypeConverters.toString
    )
    vocabSize = _param(
        "vocabSize", "tokens to learn, without wordpieces", TypeConverters.toInt
    )
    numFeatures = _param(
        "numFeatures", "vector width, without wordpieces", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCol="text", outputCol="features", wordpieces="", modules=""
        )
        self._setDefault(vocabSize=8000, numFeatures=256)


class TextEncoder(
    ml.Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Loads a pretrained encoder, or fits a hashed subword encoder if ``wordpieces`` is unset."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "TextEncoderModel":
        get_param = self.getOrDefault
        if get_param("wordpieces"):
            paths = get_param("wordpieces"), get_param("modules")
            encoder = load_pretrained_encoder(dataset.sparkSession, *paths)
        else:
            texts = dataset.select(col(self.getInputCol()).alias("text"))
            vocabulary = Vocabulary.from_table(
                learn_subwords(texts, get_param("vocabSize"))
            )
            encoder = HashedEncoder.over(vocabulary, get_param("numFeatures"))
        return self._copyValues(TextEncoderModel(encoder))


class TextEncoderModel(ml.Model, _EncoderParams, FittedDataMixin):
    """Adds a feature vector column, which is null where the text is null."""

    def __init__(self, encoder: Encoder | None = None):
        super().__init__()
        self.encoder = encoder

    def save_data(self, spark: SparkSession, folder: str) -> None:
        save_encoder(spark, self.encoder, folder)

    def load_data(self, spark: SparkSession, folder: str) -> None:
        self.encoder = load_encoder(spark, folder)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        embedded = dataset.withColumn(
            output_col, text_vector(self.getInputCol(), self.encoder)
        )
        return embedded.withColumn(
            output_col, _to_vector(col(output_col), col(output_col))
        )


class _HeadParams(
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasRawPredictionCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
):
    family = _param("family", f"{CLASSIFIER} or {SVM}", TypeConverters.toString)
    c = _param(
        "c", "weight of a support vector machine's hinge loss", TypeConverters.toFloat
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(family=CLASSIFIER, c=1.0)


class LinearHead(
    ml.Estimator, _HeadParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a binary head to convergence on rows with non-null features and a label of 0 or 1."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "LinearHeadModel":
        family = self.getOrDefault(self.family)
        if family not in (CLASSIFIER, SVM):
            raise ValueError(f"unknown model family {family!r}")
        label = col(self.getLabelCol())
        labelled = dataset.filter(label.isin(0, 1)).select(
            monotonically_increasing_id().alias("id"),
            label.cast("bigint").alias("label"),
            _to_array(col(self.getFeaturesCol())).alias("features"),
        )
        examples = materialize(labelled).dropna()
        n_features = (examples.select(size("features")).first() or [0])[0]
        with Shards.deal(examples) as shards:
            if family == SVM:
                head, _ = linear.fit_svm(shards, n_features, self.getOrDefault(self.c))
            else:
                head, _ = linear.fit_classifier(shards, n_features)
        return self._copyValues(LinearHeadModel(head))


class LinearHeadModel(ml.Model, _HeadParams, FittedDataMixin):
    """Adds raw prediction, probability and prediction columns, which are null for null features.

    The raw prediction is the two logits for a classifier, or ``[-margin, margin]`` for an SVM.
    """

    def __init__(self, head: Head | None = None):
        super().__init__()
        self.head = head

    def save_data(self, spark: SparkSession, folder: str) -> None:
        files.write_bytes(
            spark, f"{folder}/head.json", json.dumps(self.head.to_record()).encode()
        )

    def load_data(self, spark: SparkSession, folder: str) -> None:
        self.head = Head.from_record(files.read_json(spark, f"{folder}/head.json"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        temp_col = f"{self.uid}_outputs"
        raw = outputs = col(temp_col)
        if self.head.family == SVM:
            positive = scores.sigmoid_probability(outputs[0], *self.head.sigmoid)
            raw = array(-outputs[0], outputs[0])
            probabilities = array(1 - positive, positive)
        else:
            probabilities = scores.softmax(outputs)
        columns = {
            self.getRawPredictionCol(): _to_vector(raw, outputs),
            self.getProbabilityCol(): _to_vector(probabilities, outputs),
            self.getPredictionCol(): (raw[1] > raw[0]).cast("double"),
        }
        features = _to_array(col(self.getFeaturesCol()))
        scored = dataset.withColumn(temp_col, head_outputs(features, self.head))
        return scored.withColumns(columns).drop(temp_col)


def to_pipeline(model: Model) -> ml.PipelineModel:
    """Convert a binary model from any training job to a fitted pipeline."""
    return ml.PipelineModel(
        [TextEncoderModel(model.encoder), LinearHeadModel(model.head)]
    )


def to_model(pipeline: ml.PipelineModel) -> Model:
    """Convert a fitted encoder and head pipeline to a model that the scoring jobs can serve."""
    match pipeline.stages:
        case [TextEncoderModel(encoder=encoder), LinearHeadModel(head=head)]:
            return Model(encoder, head)
    raise ValueError(
        "only a pipeline of a text encoder and a linear head can be served"
    )


def _to_vector(values: Column, source: Column) -> Column:
    return when(source.isNotNull(), array_to_vector(values))


def _to_array(vector: Column) -> Column:
    return when(vector.isNotNull(), vector_to_array(vector))
