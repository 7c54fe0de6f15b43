"""Queries over evaluation reports and the model versions registered from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tonemill.models.model import CLASSIFIER, SVM
from tonemill.operators import metrics, registry, reports
from tonemill.operators.joins import salted_join
from tonemill.operators.sampling import TEST
from tonemill.operators.scoring import predict_per_head
from tonemill.plans.operations import register_reports
from tonemill.queries import inputs
from tonemill.sources.ledger import COMMIT_NO
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import read_table, table_path


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the metrics of all evaluation reports, in either layout, into one table."""
    return reports.extract_report_metrics(read_table(spark, data_dir, "eval_reports"))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that meet each accuracy threshold: default (0) and strict (0.7)."""
    reports_df = read_table(spark, data_dir, "eval_reports")
    passed_df = reports.quality_gate(reports_df, {"default": 0.0, "strict": 0.7})
    return passed_df.selectExpr(
        "gate", "job_id", "model_group", "model_name", "value AS accuracy"
    )


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly evaluated models into a copy of the registry and return all its versions."""
    registry_copy = registry.Registry(spark, data_dir).copy_to(
        scratch_folder(spark, "registry")
    )
    register_reports(spark, table_path(data_dir, "eval_reports"), registry_copy)
    return registry_copy.version_ledger.read(with_commit_no=True).select(
        *("model_group", "version", "created_at", "status", "model_name", "job_id"),
        (col(COMMIT_NO) > 0).alias("is_new"),
    )


def latest_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest approved (serving) version of each model group."""
    serving_df = registry.latest_approved(read_table(spark, data_dir, "model_versions"))
    return serving_df.select(
        "model_group", "version", "package_id", "created_at", "model_name"
    )


def evaluate_serving_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-split metrics and reported accuracy for each group's serving model.

    Each head is evaluated once, even if multiple groups serve it.
    """
    predictions_df = predict_per_head(
        inputs.read_labelled_reviews(spark, data_dir, TEST),
        inputs.encoder(spark, data_dir),
        inputs.heads(spark, data_dir, CLASSIFIER, SVM),
    )
    metric_exprs = {"accuracy": metrics.accuracy(), "f1": metrics.f1()}
    test_metrics_df = (
        read_table(spark, data_dir, "model_heads")
        .select("model_name")
        .join(
            metrics.compute_metrics(predictions_df, ["model_name"], metric_exprs),
            "model_name",
            "left",
        )
        .fillna(0.0, list(metric_exprs))
    )
    serving_df = registry.latest_approved(read_table(spark, data_dir, "model_versions"))
    reported_accuracy_df = reports.reported_accuracies(
        read_table(spark, data_dir, "eval_reports")
    )
    # Safe to broadcast: loading the heads above already checked that their count is small.
    return (
        salted_join(serving_df, reported_accuracy_df, "job_id", "model_group")
        .join(broadcast(test_metrics_df), "model_name", "left")
        .select(
            "model_group", "version", "model_name", *metric_exprs, "reported_accuracy"
        )
    )
