"""Queries that extract metrics from job logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tonemill.operators import logs
from tonemill.operators.ordering import head
from tonemill.plans import operations
from tonemill.sources.results import read_job_results
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import read_table, table_path

# User-defined metric patterns. The number pattern is applied as is, even though it truncates
# 4.5e-05 and does not match 12 or -0.5.
_CUSTOM_NUMBER_PATTERN = r"([0-9]+(.|e\-)[0-9]+),?"
CUSTOM_METRIC_PATTERNS = {
    "training:loss": f"'loss': {_CUSTOM_NUMBER_PATTERN}",
    "validation:loss": f"'eval_loss': {_CUSTOM_NUMBER_PATTERN}",
    "learning_rate": f"'learning_rate': {_CUSTOM_NUMBER_PATTERN}",
}


def extract_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all data points for the ten standard training metrics."""
    metrics_df = logs.extract_metrics(read_table(spark, data_dir, "job_logs"))
    return metrics_df.select("log_id", "metric_name", "job_id", "logged_at", "value")


def extract_metrics_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metrics from each log line with user-defined regular expressions."""
    metrics_df = logs.extract_custom_metrics(
        read_table(spark, data_dir, "job_logs"), CUSTOM_METRIC_PATTERNS
    )
    return metrics_df.select("log_id", "metric_name", "job_id", "captured", "value")


def head_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten metric data points for each job."""
    order_cols = ["logged_at", "log_id", "metric_name"]
    first_points_df = head(extract_metrics(spark, data_dir), ["job_id"], order_cols, 10)
    return first_points_df.select(
        "job_id", "place", "logged_at", "metric_name", "value"
    )


def log_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training job's learning curve, with one wide row per epoch."""
    metric_names = ["loss", "learning_rate", "eval_loss", "eval_accuracy", "eval_f1"]
    return logs.learning_curves(read_table(spark, data_dir, "job_logs"), metric_names)


def training_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-minute time series for all metrics and return those for the two chart panels."""
    eval_metrics = ["eval_accuracy", "eval_precision"]
    loss_metrics = ["loss", "eval_loss"]
    source_path = table_path(data_dir, "job_logs")
    output_dir = scratch_folder(spark, "series")
    return operations.training_metrics(
        spark, source_path, output_dir, names=eval_metrics + loss_metrics
    ).select(
        "job_id",
        "metric_name",
        col("period_start").alias("minute_start"),
        when(col("metric_name").isin(eval_metrics), "evals")
        .otherwise("losses")
        .alias("panel"),
        "value",
        "n_points",
    )


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each job's results as ``key = value`` lines and read them back."""
    output_dir = scratch_folder(spark, "results")
    operations.write_results(spark, table_path(data_dir, "job_logs"), output_dir)
    return read_job_results(spark, output_dir)
