"""Monitoring tables updated incrementally from logs, evaluation outputs and workflow polls.

Each job applies a batch operator to a stream. Spark's state store holds the deduplication keys and
running aggregates, and each micro-batch upserts only the rows it changed. Retries are idempotent:
a replayed batch upserts the same rows again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators import logs, metrics, runs
from tonemill.sources.ledger import Ledger
from tonemill.streaming.runner import TriggerConfig, read_stream, start


def series_table(spark: SparkSession, path: str) -> Ledger:
    """Return the output table of ``stream_metric_series``."""
    return Ledger(spark, path, logs.SERIES_SCHEMA, logs.SERIES_KEY)


def stream_metric_series(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    period_seconds: int = 60,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain time series of all training metrics. Late lines update their event-time window."""
    points = logs.extract_metrics(read_stream(spark, source, "job_logs", pace))
    series = logs.metric_series(points, period_seconds)
    return _start_upsert_stream(series, series_table(spark, output), checkpoint, pace)


def evaluation_table(spark: SparkSession, path: str) -> Ledger:
    """Return the output table of ``stream_eval_metrics``."""
    schema = "job_id bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, loss double"
    return Ledger(spark, path, schema, ["job_id"])


def stream_eval_metrics(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the confusion counts, accuracy and loss of each evaluation job."""
    outputs = metrics.valid_outputs(read_stream(spark, source, "eval_outputs", pace))
    confusion_counts = metrics.confusion_counts_with_loss(outputs, ["job_id"])
    job_metrics = confusion_counts.withColumn("accuracy", metrics.accuracy())
    return _start_upsert_stream(
        job_metrics, evaluation_table(spark, output), checkpoint, pace
    )


def status_table(spark: SparkSession, path: str) -> Ledger:
    """Return the output table of ``stream_execution_status``."""
    schema = (
        "execution_id bigint, workflow string, started_at timestamp, status string, "
        "polled_at timestamp, finished boolean"
    )
    return Ledger(spark, path, schema, ["execution_id"])


def stream_execution_status(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain each workflow execution's status. An older poll never overwrites a newer one."""
    statuses = runs.get_execution_status(
        read_stream(spark, source, "workflow_polls", pace)
    )
    return _start_upsert_stream(statuses, status_table(spark, output), checkpoint, pace)


def _start_upsert_stream(
    df: DataFrame, table: Ledger, checkpoint: str, pace: TriggerConfig
) -> StreamingQuery:
    return start(
        df, lambda batch_df, _batch_id: table.commit(batch_df), checkpoint, pace
    )
