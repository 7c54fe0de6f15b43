"""Operational jobs for logs, evaluation reports, the model registry and table maintenance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import logs as log_operators
from tonemill.operators.registry import APPROVED, PENDING, Registry, report_candidates
from tonemill.session import parallelism
from tonemill.sources.ledger import Ledger
from tonemill.sources.results import write_job_results
from tonemill.sources.tables import read_with_schema, overwrite_table


def training_metrics(
    spark: SparkSession,
    logs: str,
    output: str,
    definitions: Mapping[str, str] | None = None,
    period_seconds: int = 60,
    names: Sequence[str] = (),
) -> DataFrame:
    """Parse job logs into a metric time series table and return it, filtered to ``names`` if given.

    ``definitions`` maps metric names to regular expressions with one capture group. If omitted,
    the ten default training metrics are extracted.
    """
    lines = read_with_schema(spark, logs, "job_logs")
    if definitions is None:
        points = log_operators.extract_metrics(lines)
    else:
        points = log_operators.extract_custom_metrics(lines, definitions)
    overwrite_table(log_operators.metric_series(points, period_seconds), output)
    series = spark.read.schema(log_operators.SERIES_SCHEMA).parquet(output)
    return log_operators.filter_metrics(series, names) if names else series


def write_results(
    spark: SparkSession, logs: str, output: str, shelves: int | None = None
) -> None:
    """Write every job's final metrics and loss history as sorted ``key = value`` text."""
    results = log_operators.job_results(read_with_schema(spark, logs, "job_logs"))
    write_job_results(results, output, shelves or parallelism(spark))


def register_reports(
    spark: SparkSession, reports: str, registry: Registry, status: str = PENDING
) -> DataFrame:
    """Register a model version for each unregistered evaluation report and return their rows."""
    return registry.register(
        report_candidates(read_with_schema(spark, reports, "eval_reports")), status
    )


def set_status(
    spark: SparkSession,
    registry: Registry,
    group: str,
    version: int,
    status: str = APPROVED,
) -> None:
    """Approve or reject one version of a model group."""
    registry.set_status(group, version, status)


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact a streaming or registry table into a snapshot to speed up reads."""
    Ledger.open(spark, path).compact()
