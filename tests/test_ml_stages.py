"""Tests for the encoder and head stages in standard Spark ML pipelines."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tests import made_up
from tests.made_up import append_parquet_file, frame
from tonemill.ml.stages import LinearHead, TextEncoder, to_model
from tonemill.models.model import Model, load_model, save_model
from tonemill.plans import pipelines


@pytest.fixture
def reviews(spark):
    edge_cases = [(-1, 1, None), (-2, None, "good"), (-3, 7, "bad"), (-4, 0, "")]
    return frame(
        spark, "id long, label long, review string", made_up.examples(200) + edge_cases
    )


def test_pipeline_save_and_load_preserves_scores(spark, reviews, tmp_path):
    wordpieces_path = append_parquet_file(
        tmp_path / "wordpieces", "wordpieces", made_up.wordpieces()
    )
    encoder = TextEncoder(
        inputCol="review", outputCol="vector", wordpieces=wordpieces_path
    )
    Pipeline(stages=[encoder, LinearHead(featuresCol="vector", family="svm")]).save(
        f"{tmp_path}/p"
    )
    fitted = Pipeline.load(f"{tmp_path}/p").fit(reviews)
    fitted.save(f"{tmp_path}/fitted")
    loaded = PipelineModel.load(f"{tmp_path}/fitted")
    *rows, null_text_row = (
        loaded.transform(reviews).sort(reviews.review.asc_nulls_last(), "id").collect()
    )
    assert (
        rows
        == fitted.transform(reviews)
        .dropna(subset="review")
        .sort("review", "id")
        .collect()
    )
    assert null_text_row[2:] == (None,) * 5

    model = to_model(loaded)
    margins = model.outputs([row.review for row in rows])
    assert [row.rawPrediction[1] for row in rows] == margins[:, 0].tolist()
    assert np.array([row.probability for row in rows]) == pytest.approx(
        model.head.scores(margins)
    )
    assert np.mean([row.prediction == row.label for row in rows]) > 0.8


def test_stages_work_with_builtin_stages_tuners_and_evaluators(reviews):
    labeled_df = reviews.filter("id >= 0")
    evaluator = BinaryClassificationEvaluator()
    stages = [
        TextEncoder(inputCol="review", numFeatures=64),
        LogisticRegression(maxIter=5),
    ]
    pipeline_model = Pipeline(stages=stages).fit(labeled_df)
    assert "good" in pipeline_model.stages[0].encoder.vocabulary.tokens.to_pylist()
    assert evaluator.evaluate(pipeline_model.transform(labeled_df)) > 0.8
    with pytest.raises(ValueError, match="can be served"):
        to_model(pipeline_model)

    head = LinearHead()
    grid = ParamGridBuilder().addGrid(head.family, ["classifier", "svm"]).build()
    tuner = TrainValidationSplit(
        estimator=head, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    )
    assert (
        min(tuner.fit(pipeline_model.stages[0].transform(labeled_df)).validationMetrics)
        > 0.75
    )


def test_pipeline_export_and_import_preserves_model_outputs(spark, tmp_path):
    model = Model(made_up.make_transformer(), made_up.head())
    texts = ["good movie", ""]
    save_model(spark, model, f"{tmp_path}/model")
    pipelines.export_pipeline(spark, f"{tmp_path}/model", f"{tmp_path}/pipeline")
    pipelines.import_pipeline(spark, f"{tmp_path}/pipeline", f"{tmp_path}/back")
    assert (
        load_model(spark, f"{tmp_path}/back").outputs(texts) == model.outputs(texts)
    ).all()
