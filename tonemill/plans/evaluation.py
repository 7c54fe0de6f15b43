"""Evaluation jobs that write JSON reports."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.models.model import load_model
from tonemill.operators import metrics, reports
from tonemill.operators.corpus import valid_examples
from tonemill.operators.curves import curve_points
from tonemill.operators.encoding import token_vector
from tonemill.operators.scoring import head_outputs, add_prediction_columns, predict
from tonemill.sources import files
from tonemill.sources.datasets import read_encoded, read_labeled_csv
from tonemill.sources.tables import read_with_schema, overwrite_table

REPORT_FILE = "evaluation.json"
CURVES = "curves"


def predict_examples(examples: DataFrame, model: str) -> DataFrame:
    """Add a saved model's scores and predictions to encoded examples and drop the token columns."""
    saved_model = load_model(examples.sparkSession, model)
    outputs = head_outputs(token_vector(saved_model.encoder), saved_model.head)
    return add_prediction_columns(examples, outputs, saved_model.head).drop(
        "n_tokens", "input_ids", "attention_mask"
    )


def evaluate_model(spark: SparkSession, model: str, test: str, report: str) -> dict:
    """Evaluate a saved classifier or SVM on encoded examples.

    Writes a binary classification report with downsampled curves to REPORT/evaluation.json, and
    the curve points for every threshold to the REPORT/curves table. Returns the report's counts
    and metrics.
    """
    return write_binary_report(
        predict_examples(read_encoded(spark, test), model), report
    )


def evaluate_on_texts(spark: SparkSession, model: str, test: str, report: str) -> dict:
    """Like ``evaluate_model``, but on the labeled rows of a CSV dataset."""
    examples = valid_examples(read_labeled_csv(spark, test))
    return write_binary_report(predict(examples, load_model(spark, model)), report)


def write_binary_report(scored: DataFrame, folder: str) -> dict:
    """Write a binary classification report and curves from the ``label`` and ``margin`` columns."""
    spark = scored.sparkSession
    points = curve_points(scored)
    curves_path = f"{folder}/{CURVES}"
    overwrite_table(points, curves_path)
    report_df = reports.binary_report(
        spark.read.schema(points.schema).parquet(curves_path)
    )
    content = report_df.first().asDict(recursive=True)
    _write_report(spark, folder, content)
    return reports.extract_binary_metrics(content)


def evaluate_per_class(spark: SparkSession, model: str, test: str, report: str) -> dict:
    """Evaluate a saved model on encoded examples and write per-class metrics with averages."""
    class_metrics = metrics.classification_report(
        predict_examples(read_encoded(spark, test), model)
    )
    content = reports.per_class_report(class_metrics.collect())
    _write_report(spark, report, content)
    return content


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """Read the JSON text from a report directory as a single row with a ``body`` column."""
    return spark.read.text(f"{report}/{REPORT_FILE}", wholetext=True).toDF("body")


def write_binary_reports(
    spark: SparkSession,
    outputs: str,
    folder: str,
    max_points: int = reports.MAX_CURVE_POINTS,
) -> None:
    """Write binary classification reports as JSON Lines, one per job that has both classes."""
    scored = metrics.valid_outputs(read_with_schema(spark, outputs, "eval_outputs"))
    points = curve_points(scored, ["job_id"])
    job_reports = reports.binary_report(points, ["job_id"], max_points=max_points)
    complete_reports = job_reports.filter(
        col(f"{reports.ROOT}.roc_auc.value").isNotNull()
    )
    complete_reports.write.json(
        files.check_safe_to_overwrite(spark, folder), mode="overwrite"
    )


def read_binary_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports written by ``write_binary_reports``."""
    schema = f"job_id bigint, {reports.BINARY_REPORT_SCHEMA}"
    return spark.read.schema(schema).json(folder, mode="FAILFAST")


def _write_report(spark: SparkSession, folder: str, content: dict) -> None:
    files.write_bytes(spark, f"{folder}/{REPORT_FILE}", json.dumps(content).encode())
