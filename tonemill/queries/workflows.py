"""End-to-end workflows, from the raw dataset to a registered or tracked model."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonemill.models.model import CLASSIFIER, SVM, load_saved_head
from tonemill.operators.file_scoring import VERSIONED_SCORES
from tonemill.operators.registry import APPROVED, Registry
from tonemill.operators.sampling import SIDES, TRAIN
from tonemill.plans.evaluation import predict_examples
from tonemill.plans.experiments import Tracker, run_experiment
from tonemill.plans.from_scratch import train_from_scratch
from tonemill.plans.uploads import batch_score_approved
from tonemill.plans.workflows import (
    Workflow,
    finetune_and_serve,
    run_workflow,
    serve_transformer_svm,
)
from tonemill.queries import inputs
from tonemill.queries.datasets import union_splits
from tonemill.queries.uploads import LOGITS, new_store, read_results
from tonemill.sources.datasets import read_encoded
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import records_to_dataframe, table_path


def train_evaluate_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier workflow and return the registered model's logits for each review."""
    workflow, raw_dir = _create_workflow(spark, data_dir)
    run_results = _execute(workflow, raw_dir, _copy_registry(spark, data_dir))
    return _predict_with_workflow_model(
        workflow, CLASSIFIER, run_results[CLASSIFIER]
    ).selectExpr(
        *("review_id", "side", "label", "score_0 AS logit_0", "score_1 AS logit_1"),
        *("prediction", "accuracy", "version", "status"),
    )


def two_family_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register both model families on one split; return a row per family and review."""
    workflow, raw_dir = _create_workflow(spark, data_dir)
    registry = _copy_registry(spark, data_dir)
    run_results = _execute(
        workflow, raw_dir, registry, families=[CLASSIFIER, SVM], minimum_accuracy=None
    )
    predictions_df = reduce(
        DataFrame.union,
        (
            _predict_with_workflow_model(workflow, *entry)
            for entry in run_results.items()
        ),
    )
    return predictions_df.select(
        *("family", "review_id", "side", "label", "margin"),
        *("prediction", "accuracy", "version", "status"),
    )


def gated_svm_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SVM workflow with a lenient and a strict quality gate, and return one row per gate.

    The second run reuses the steps of the first, but starts from a fresh copy of the registry.
    """
    workflow, raw_dir = _create_workflow(spark, data_dir)
    results_by_gate = {}
    for gate, min_accuracy in {"default": 0.0, "strict": 0.99}.items():
        options = {"families": [SVM], "minimum_accuracy": min_accuracy}
        results_by_gate[gate] = _execute(
            workflow, raw_dir, _copy_registry(spark, data_dir), **options
        )[SVM]
    head = load_saved_head(spark, workflow.model(SVM))
    svm_params = {"weights": head.weights[0], "bias": head.bias[0]}
    return records_to_dataframe(
        spark,
        [
            run_result | svm_params | {"gate": gate}
            for gate, run_result in results_by_gate.items()
        ],
        "gate string, n_train bigint, n_test bigint, weights array<double>, bias double, "
        "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
        "registered boolean, version bigint, status string",
    )


def retrain_and_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new classifier, approve it if it passes the quality gate, and score all input files.

    Returns one row per record, with the new model version and its logits.
    """
    workflow, raw_dir = _create_workflow(spark, data_dir)
    registry = _copy_registry(spark, data_dir)
    result_store = new_store(spark)
    _execute(workflow, raw_dir, registry, status=APPROVED)
    objects = inputs.uploaded_objects(spark, data_dir)
    outcomes_dir = scratch_folder(spark, "outcomes")
    batch_score_approved(
        spark, registry, inputs.MAIN_GROUP, objects, result_store, outcomes_dir
    )
    scores_df = read_results(spark, data_dir, result_store, VERSIONED_SCORES)
    return scores_df.selectExpr("file_id", "pos", "version", *LOGITS)


def finetune_register_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune, register and serve a model; return one row per token, class and scored record.

    ``numbers`` holds a token's embedding, a class's weights and bias, or a record's two logits.
    """
    registry = _copy_registry(spark, data_dir)
    result_store = new_store(spark)
    run_result = finetune_and_serve(
        spark,
        *inputs.write_csv_datasets(spark, data_dir, *SIDES),
        table_path(data_dir, "wordpieces"),
        scratch_folder(spark, "workflow"),
        registry,
        inputs.MAIN_GROUP,
        inputs.uploaded_objects(spark, data_dir),
        result_store,
    )
    serving_version, model = registry.serving_model(inputs.MAIN_GROUP)
    token_embeddings = zip(
        model.encoder.vocabulary.ids, model.encoder.parameters["embeddings"]
    )
    class_params = enumerate(np.column_stack([model.head.weights, model.head.bias]))
    param_records = [
        {"kind": kind, "id": row_id, "pos": 0, "numbers": vector}
        for kind, rows in (("token", token_embeddings), ("class", class_params))
        for row_id, vector in rows
    ]
    scores_df = read_results(spark, data_dir, result_store).selectExpr(
        "'record'", "file_id", "pos", "array(score_0, score_1)"
    )
    return (
        records_to_dataframe(
            spark,
            param_records,
            "kind string, id bigint, pos bigint, numbers array<double>",
        )
        .union(scores_df)
        .withColumn("version", lit(serving_version.version).cast("bigint"))
        .withColumn("accuracy", lit(run_result["accuracy"]).cast("double"))
    )


def transformer_svm_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM on frozen transformer features and score the endpoint requests.

    Returns one row with the model parameters, plus one row per prediction.
    """
    (train_dir,), output_dir = inputs.write_csv_datasets(
        spark, data_dir, TRAIN
    ), scratch_folder(spark, "service")
    table_names = ("wordpieces", "transformer_weights", "endpoint_requests")
    paths = (table_path(data_dir, name) for name in table_names)
    serve_transformer_svm(spark, train_dir, *paths, f"{output_dir}/model", output_dir)
    head = load_saved_head(spark, f"{output_dir}/model")
    svm_params = [*head.weights[0], *head.bias, *head.sigmoid]
    params_df = records_to_dataframe(
        spark,
        [{"kind": "model", "request_id": 0, "pos": 0, "numbers": svm_params}],
        "kind string, request_id bigint, pos bigint, numbers array<double>",
    )
    responses_df = spark.read.parquet(f"{output_dir}/responses")
    return params_df.union(
        responses_df.selectExpr("'answer'", "request_id", "pos", "scores")
    )


def tracked_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an experiment with two trials and return one row per trial and tracked component."""
    workflow, raw_dir = _create_workflow(spark, data_dir)
    tracker = Tracker(spark, scratch_folder(spark, "tracking"))
    run_experiment(
        spark,
        "sentiment",
        raw_dir,
        workflow.wordpieces,
        workflow.folder,
        tracker.folder,
    )
    accuracy_df = tracker.table("metrics").filter("metric_name = 'accuracy'")
    return (
        tracker.table("trial_links")
        .join(tracker.table("components"), "component_id")
        .join(
            accuracy_df.selectExpr("component_id", "value AS accuracy"),
            "component_id",
            "left",
        )
        .select("trial", "display_name", "component_id", "n_rows", "status", "accuracy")
    )


def document_quality_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a document quality model from scratch and return one row per labelled document."""
    documents_path = table_path(data_dir, "documents")
    labels_path = table_path(data_dir, "labels")
    return train_from_scratch(
        spark, documents_path, labels_path, scratch_folder(spark, "quality")
    )


def _create_workflow(spark: SparkSession, data_dir: str) -> tuple[Workflow, str]:
    (raw_dir,) = inputs.write_csv_datasets(spark, data_dir, TRAIN)
    wordpieces_path = table_path(data_dir, "wordpieces")
    return Workflow(spark, scratch_folder(spark, "workflow"), wordpieces_path), raw_dir


def _copy_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(spark, data_dir).copy_to(scratch_folder(spark, "registry"))


def _execute(
    workflow: Workflow, raw: str, registry: Registry, **options: object
) -> dict:
    paths = raw, workflow.wordpieces, workflow.folder
    return run_workflow(workflow.spark, *paths, registry, inputs.MAIN_GROUP, **options)


def _predict_with_workflow_model(
    workflow: Workflow, family: str, run_result: dict
) -> DataFrame:
    spark = workflow.spark
    examples_df = union_splits(
        {split: read_encoded(spark, workflow.examples(split)) for split in SIDES}
    )
    return predict_examples(examples_df, workflow.model(family)).withColumns(
        {
            "family": lit(family),
            "accuracy": lit(run_result["accuracy"]),
            "version": lit(run_result["version"]).cast("bigint"),
            "status": lit(run_result["status"]),
        }
    )
