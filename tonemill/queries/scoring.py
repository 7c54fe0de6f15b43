"""Queries that score the corpus with stored models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonemill.models.model import load_model
from tonemill.operators import metrics
from tonemill.operators.sampling import TEST
from tonemill.operators.scoring import predict
from tonemill.queries import inputs
from tonemill.queries.inputs import MAIN_CLASSIFIER, MAIN_SVM
from tonemill.session import run_concurrently


def predict_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main classifier's logits and predicted class for each review."""
    model = inputs.model(spark, data_dir, MAIN_CLASSIFIER)
    predictions_df = predict(inputs.read_review_texts(spark, data_dir), model)
    return predictions_df.selectExpr(
        "review_id", "score_0 AS logit_0", "score_1 AS logit_1", "prediction"
    )


def predict_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main SVM's margin, probabilities and predicted class for each review."""
    predictions_df = predict(
        inputs.read_review_texts(spark, data_dir),
        inputs.model(spark, data_dir, MAIN_SVM),
    )
    return predictions_df.selectExpr(
        "review_id", "margin", "score_0 AS prob_0", "score_1 AS prob_1", "prediction"
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one model per family, then score every review using only the reloaded models."""
    texts_df = inputs.read_review_texts(spark, data_dir)

    def score_with_reloaded_model(name: str) -> DataFrame:
        predictions_df = predict(
            texts_df, load_model(spark, inputs.export_model(spark, data_dir, name))
        )
        return predictions_df.select(
            lit(name).alias("model_name"), "review_id", "score_0", "score_1"
        )

    tasks = (
        partial(score_with_reloaded_model, name) for name in (MAIN_CLASSIFIER, MAIN_SVM)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def global_softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranking score per test review, normalised over all test reviews and both classes."""
    model = inputs.model(spark, data_dir, MAIN_SVM)
    predictions_df = predict(inputs.read_labelled_reviews(spark, data_dir, TEST), model)
    probabilities_df = predictions_df.selectExpr("id AS review_id", "score_1 AS prob_1")
    return metrics.global_softmax_scores(probabilities_df, "prob_1")
