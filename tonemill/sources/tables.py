"""Schemas and I/O helpers for the sentiment service's Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.sources import files

SCHEMAS = {
    "reviews": "review_id bigint, film_id bigint, split string, text string, label bigint",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "wordpieces": "token_id bigint, token string, embedding array<double>",
    "transformer_weights": (
        "module_id bigint, name string, weights array<array<double>>, bias array<double>"
    ),
    "model_heads": (
        "model_name string, family string, series string, epoch int, "
        "weights array<array<double>>, bias array<double>, sigmoid array<double>"
    ),
    "model_versions": (
        "package_id bigint, model_group string, version bigint, created_at timestamp, "
        "status string, model_name string, job_id bigint"
    ),
    "eval_reports": (
        "job_id bigint, model_group string, model_name string, written_at timestamp, body string"
    ),
    "eval_outputs": "job_id bigint, review_id bigint, label bigint, logits array<double>",
    "batch_files": (
        "file_id bigint, bucket string, object_key string, uploaded_at timestamp, content binary"
    ),
    "endpoint_requests": (
        "request_id bigint, received_at timestamp, model_group string, content_type string, "
        "body string"
    ),
    "storage_events": "event_id bigint, sent_at timestamp, payload string",
    "job_logs": "log_id bigint, job_id bigint, logged_at timestamp, line string",
    "job_runs": (
        "job_id bigint, job_ref string, kind string, status string, started_at timestamp, "
        "ended_at timestamp, execution_id bigint, step_name string, search_id bigint, "
        "experiment string, trials array<string>, "
        "parameters array<struct<name: string, value: string>>, "
        "artifacts array<struct<direction: string, name: string, uri: string>>"
    ),
    "workflow_polls": (
        "poll_id bigint, execution_id bigint, workflow string, started_at timestamp, "
        "polled_at timestamp, status string"
    ),
}

_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BYTES_SPREAD = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def overwrite_table(
    rows: DataFrame, output_dir: str, partition_by: str | None = None
) -> None:
    """Write rows as Parquet, overwriting any previous run's output in ``output_dir``."""
    target = files.check_safe_to_overwrite(rows.sparkSession, output_dir)
    rows.write.parquet(target, mode="overwrite", partitionBy=partition_by)


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the scan size in bytes, without reading any data."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across the available cores before expensive per-row work.

    A small table is often a single row group, which only one task can read. Scans that are larger
    or span enough files already have enough splits and are returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_scan_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        n_partitions < 2
        or size_bytes > _MAX_BYTES_SPREAD
        or len(df.inputFiles()) >= n_partitions
    ):
        return df
    return df.repartition(n_partitions, key)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect model data to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if len(table) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return table


def records_to_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records, such as a training history. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
