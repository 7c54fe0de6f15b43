"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.operators.file_scoring import VERSIONED_SCORES
from tonemill.operators.registry import Registry
from tonemill.operators.reports import reported_value
from tonemill.operators.sampling import SIDES
from tonemill.queries.inputs import (
    MAIN_CLASSIFIER,
    MAIN_GROUP,
    write_csv_datasets,
    export_model,
)
from tonemill.queries.uploads import LOGITS, new_store, read_results
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.shelves import ShardedObjectTable
from tonemill.sources.tables import table_path
from tonemill.streaming import monitoring, registration, requests, uploads, watching


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each uploaded file when its storage event arrives, and return one row per record."""
    model_dir = export_model(spark, data_dir, MAIN_CLASSIFIER)
    uploads_path = table_path(data_dir, "batch_files")
    result_store = new_store(spark)
    objects = ShardedObjectTable(spark, uploads_path, scratch_folder(spark, "shelves"))
    paths = _stream_paths(spark, data_dir, "storage_events")
    query = uploads.stream_score_files(
        spark, model_dir, objects=objects, results=result_store, **paths
    )
    query.awaitTermination()
    return read_results(spark, data_dir, result_store).selectExpr(
        "file_id", "pos", *LOGITS
    )


def stream_score_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each uploaded file with the main group's serving model as of its upload time."""
    return _score_uploads(spark, data_dir, pin=False)


def stream_score_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all uploaded files with the earliest approved version of the main group."""
    return _score_uploads(spark, data_dir, pin=True)


def stream_retire_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire each input file on its result's storage event, and return one row per retired file."""
    paths = _stream_paths(spark, data_dir, "storage_events")
    uploads_path = table_path(data_dir, "batch_files")
    query, _ = uploads.stream_retire_inputs(spark, uploads=uploads_path, **paths)
    query.awaitTermination()
    return uploads.retired_inputs(spark, paths["output"]).read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with its group's serving model and return one row per text."""
    paths = _stream_paths(spark, data_dir, "endpoint_requests")
    registry = Registry(spark, data_dir)
    wordpieces_path = table_path(data_dir, "wordpieces")
    requests.stream_score_requests(
        spark, registry, wordpieces_path, **paths
    ).awaitTermination()
    return requests.read_responses(spark, paths["output"])


def stream_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate log lines into per-minute time series of all training metrics."""
    paths = _stream_paths(spark, data_dir, "job_logs")
    monitoring.stream_metric_series(spark, **paths).awaitTermination()
    series_df = monitoring.series_table(spark, paths["output"]).read()
    return series_df.withColumnRenamed("period_start", "minute_start")


def stream_eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each evaluation job's confusion counts, accuracy and loss."""
    paths = _stream_paths(spark, data_dir, "eval_outputs")
    monitoring.stream_eval_metrics(spark, **paths).awaitTermination()
    return monitoring.evaluation_table(spark, paths["output"]).read()


def stream_execution_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each workflow execution's status from the poll records."""
    paths = _stream_paths(spark, data_dir, "workflow_polls")
    monitoring.stream_execution_status(spark, **paths).awaitTermination()
    return monitoring.status_table(spark, paths["output"]).read()


def stream_register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register models whose incoming reports pass the quality gate.

    Writes to a copy of the registry and returns one row per new version.
    """
    registry = Registry(spark, data_dir).copy_to(scratch_folder(spark, "registry"))
    paths = _stream_paths(spark, data_dir, "eval_reports")
    registration.stream_register_models(spark, registry, **paths).awaitTermination()
    accuracy = reported_value(col("report")).alias("accuracy")
    new_versions_df = registry.versions().filter(col("report").isNotNull())
    return new_versions_df.select(
        "job_id", "model_group", "model_name", accuracy, "status", "version"
    )


def watch_running_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train while a stream tails the log, and return one row per epoch snapshot and data point."""
    base_dir = scratch_folder(spark, "watched")
    dataset_dirs = write_csv_datasets(spark, data_dir, *SIDES)
    paths = {name: f"{base_dir}/{name}" for name in ("output", "logs", "series")}
    wordpieces_path = table_path(data_dir, "wordpieces")
    return watching.train_and_watch(
        spark, *dataset_dirs, wordpieces_path, job_id=1, **paths
    ).drop("job_id")


def _stream_paths(
    spark: SparkSession, data_dir: str, table_name: str
) -> dict[str, str]:
    base_dir = scratch_folder(spark, "stream")
    return {
        "source": table_path(data_dir, table_name),
        "output": f"{base_dir}/output",
        "checkpoint": f"{base_dir}/checkpoint",
    }


def _score_uploads(spark: SparkSession, data_dir: str, pin: bool) -> DataFrame:
    result_store = new_store(spark)
    uploads.stream_score_approved(
        spark,
        Registry(spark, data_dir),
        MAIN_GROUP,
        table_path(data_dir, "wordpieces"),
        results=result_store,
        pin=pin,
        **_stream_paths(spark, data_dir, "batch_files"),
    ).awaitTermination()
    scores_df = read_results(spark, data_dir, result_store, VERSIONED_SCORES)
    return scores_df.select("file_id", "pos", "version", "score_0", "score_1")
