"""Jobs that train Spark ML pipelines and convert them to and from this library's saved models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import SparkSession

from tonemill.ml.stages import LinearHead, TextEncoder, to_model, to_pipeline
from tonemill.models.model import CLASSIFIER, load_model, save_model
from tonemill.operators.corpus import valid_examples
from tonemill.sources.datasets import read_labeled_csv


def train_pipeline(
    spark: SparkSession,
    train: str,
    pipeline: str,
    wordpieces: str = "",
    family: str = CLASSIFIER,
) -> None:
    """Fit an encoder and head on a CSV dataset and save them as a pipeline in a new directory.

    If WORDPIECES is omitted, the encoder learns a subword vocabulary from the training texts.
    """
    stages = [TextEncoder(wordpieces=wordpieces), LinearHead(family=family)]
    Pipeline(stages=stages).fit(valid_examples(read_labeled_csv(spark, train))).save(
        pipeline
    )


def export_pipeline(spark: SparkSession, model: str, pipeline: str) -> None:
    """Export a binary classification model to a new directory for ``PipelineModel.load``."""
    to_pipeline(load_model(spark, model)).save(pipeline)


def import_pipeline(spark: SparkSession, pipeline: str, model: str) -> None:
    """Convert a fitted pipeline to a saved model that can be registered and served."""
    save_model(spark, to_model(PipelineModel.load(pipeline)), model)
