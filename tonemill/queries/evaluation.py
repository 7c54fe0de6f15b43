"""Queries that evaluate models from stored evaluation job outputs or by running stored heads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tonemill.functions.scores import safe_divide
from tonemill.models.model import CLASSIFIER
from tonemill.operators import curves, metrics, reports, sketches
from tonemill.operators.corpus import is_labelled
from tonemill.operators.sampling import SIDES, TEST
from tonemill.operators.scoring import predict_per_head
from tonemill.plans import evaluation as jobs
from tonemill.queries import inputs
from tonemill.session import run_concurrently
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import (
    records_to_dataframe,
    read_table,
    repartition_small_scan,
    table_path,
)

_JOB_KEYS = ["job_id"]


def softmax_and_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probabilities, class-1 score and prediction for each output with finite logits."""
    outputs = read_table(spark, data_dir, "eval_outputs").drop("label")
    return metrics.softmax_scores(outputs.dropDuplicates(["job_id", "review_id"]))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four cells of each evaluation job's confusion matrix."""
    return metrics.confusion_matrix(_read_valid_outputs(spark, data_dir), _JOB_KEYS)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and ROC AUC from each job's hard predictions."""
    metric_exprs = metrics.default_metrics() | {"roc_auc": metrics.roc_auc()}
    return metrics.compute_metrics(
        _read_valid_outputs(spark, data_dir), _JOB_KEYS, metric_exprs
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation job's mean cross-entropy loss."""
    counts_df = metrics.confusion_counts_with_loss(
        _read_valid_outputs(spark, data_dir), _JOB_KEYS
    )
    return counts_df.select("job_id", metrics.n_rows().alias("n"), "loss")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per job and class, with macro/weighted averages."""
    return metrics.classification_report(
        _read_valid_outputs(spark, data_dir), _JOB_KEYS
    )


def custom_metrics_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default metrics and a custom specificity metric per film across all jobs."""
    metric_exprs = metrics.default_metrics() | {
        "specificity": safe_divide(col("tn"), expr("tn + fp"))
    }
    outputs = _read_valid_outputs(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews")
    return metrics.sliced_metrics(
        outputs, reviews, "review_id", ["film_id"], metric_exprs
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation job's exact ROC curve, dropping redundant points."""
    return curves.roc_curve(_read_valid_outputs(spark, data_dir), _JOB_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation job's exact precision-recall curve."""
    return curves.pr_curve(_read_valid_outputs(spark, data_dir), _JOB_KEYS)


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation job's exact ROC AUC."""
    return curves.score_auc(_read_valid_outputs(spark, data_dir), _JOB_KEYS)


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each evaluation job's ROC AUC to within 0.005, without ranking its rows."""
    return sketches.approx_score_auc(_read_valid_outputs(spark, data_dir), _JOB_KEYS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each evaluation job's ROC curve at false positive rate intervals of 0.05."""
    return sketches.approx_roc_curve(_read_valid_outputs(spark, data_dir), _JOB_KEYS)


def binary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each evaluation job's JSON report, then read back and flatten the reports."""
    folder = scratch_folder(spark, "reports")
    jobs.write_binary_reports(spark, table_path(data_dir, "eval_outputs"), folder)
    return reports.flatten_binary_report(
        jobs.read_binary_reports(spark, folder), _JOB_KEYS
    )


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test loss and metrics for each stored classifier checkpoint."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews"), "review_id"
    )
    predictions = predict_per_head(
        reviews.filter(is_labelled() & col("split").isin(*SIDES)),
        inputs.encoder(spark, data_dir),
        inputs.heads(spark, data_dir, CLASSIFIER),
    )
    metric_exprs = {
        "n": metrics.n_rows(),
        "loss": col("loss"),
    } | metrics.default_metrics()
    return (
        metrics.confusion_counts_with_loss(predictions, ["model_name", "split"])
        .join(read_table(spark, data_dir, "model_heads"), "model_name")
        .withColumns(metric_exprs)
        .select("model_name", "split", "series", "epoch", *metric_exprs)
    )


def evaluate_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main classifier's report on the test examples; return it with full curves."""
    return _build_full_report(spark, data_dir, inputs.MAIN_CLASSIFIER)


def evaluate_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main SVM's report on the test examples; return it with full curves."""
    return _build_full_report(spark, data_dir, inputs.MAIN_SVM)


def evaluate_per_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main classifier's per-class report, then read it back and flatten it."""
    model, test = _prepare_model_and_examples(spark, data_dir, inputs.MAIN_CLASSIFIER)
    folder = scratch_folder(spark, "evaluation")
    jobs.evaluate_per_class(spark, model, test, folder)
    return reports.flatten_per_class_report(jobs.read_report(spark, folder))


def _read_valid_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.valid_outputs(read_table(spark, data_dir, "eval_outputs"))


def _prepare_model_and_examples(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[str, str]:
    model, (test,) = run_concurrently(
        spark,
        lambda: inputs.export_model(spark, data_dir, model_name),
        lambda: inputs.write_encoded_datasets(spark, data_dir, TEST),
    )
    return model, test


def _build_full_report(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    folder = scratch_folder(spark, "evaluation")
    test_metrics = jobs.evaluate_model(
        spark, *_prepare_model_and_examples(spark, data_dir, model_name), folder
    )
    rows = [
        {"metric": name, "point": 0, "value": value}
        for name, value in test_metrics.items()
    ]
    scalars_df = records_to_dataframe(
        spark, rows, "metric string, point bigint, value double"
    )
    if test_metrics["roc_auc"] is None:
        return scalars_df
    return scalars_df.union(
        reports.curve_lists(spark.read.parquet(f"{folder}/{jobs.CURVES}"))
    )
