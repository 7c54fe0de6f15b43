"""Read and write results as ``key = value`` lines sorted by key. Values are numbers or lists."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, concat_ws, lit, pmod, row_number, split

from tonemill.sources import files

_SEPARATOR = " = "
_SHARD_METADATA_FILE = "_shelves.json"


def write_results_file(spark: SparkSession, path: str, results: Mapping) -> None:
    """Write the results of one run."""
    lines = [
        f"{key}{_SEPARATOR}{json.dumps(results[key])}\n" for key in sorted(results)
    ]
    files.write_bytes(spark, path, "".join(lines).encode())


def read_results_file(spark: SparkSession, path: str) -> dict:
    """Read the results of one run."""
    lines = files.read_bytes(spark, path).decode().splitlines()
    return {
        key: json.loads(value)
        for key, value in (line.split(_SEPARATOR) for line in lines)
    }


def write_job_results(results: DataFrame, folder: str, shelves: int) -> None:
    """Write ``job_id, file, name, value`` rows for many jobs, overwriting existing results.

    One file per job would create billions of small files. Instead, jobs are hash-partitioned into
    ``shelves`` shards, and each line is prefixed with its job ID and file name.
    """
    line = concat_ws("\t", "job_id", "file", concat_ws(_SEPARATOR, "name", "value"))
    (
        results.withColumn("shelf", _shard_id(col("job_id"), shelves))
        .hint("rebalance", "shelf")
        .sortWithinPartitions("shelf", "job_id", "file", "name")
        .select("shelf", line.alias("value"))
        .write.partitionBy("shelf")
        .mode("overwrite")
        .text(files.check_safe_to_overwrite(results.sparkSession, folder))
    )
    files.write_bytes(
        results.sparkSession, f"{folder}/{_SHARD_METADATA_FILE}", str(shelves).encode()
    )


def read_job_results(
    spark: SparkSession, folder: str, job_id: int | None = None
) -> DataFrame:
    """Read ``job_id, file, line_no, name, numbers`` for all jobs, or for one from its shard."""
    lines_df = spark.read.text(folder)
    if job_id is not None and "shelf" in lines_df.columns:
        shard = _shard_id(
            lit(job_id), files.read_json(spark, f"{folder}/{_SHARD_METADATA_FILE}")
        )
        lines_df = lines_df.filter(
            (col("shelf") == shard) & col("value").startswith(f"{job_id}\t")
        )
    fields = col("parts")
    numbers = split(btrim(fields[3], lit("[]")), ",").cast("array<double>")
    line_no = row_number().over(Window.partitionBy("job_id", "file").orderBy("name"))
    return (
        lines_df.select(split("value", f"\t|{_SEPARATOR}").alias("parts"))
        .select(
            fields[0].cast("bigint").alias("job_id"),
            fields[1].alias("file"),
            fields[2].alias("name"),
            numbers.alias("numbers"),
        )
        .select("job_id", "file", line_no.alias("line_no"), "name", "numbers")
    )


def _shard_id(job_id: Column, shelves: int) -> Column:
    return pmod(F.hash(job_id.cast("bigint")), lit(shelves))
