"""Intermediate results, written to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources import files

_SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine falls back on a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_CONF} to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="tonemill-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return (
        f"{_temporary_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, the result has accurate
    size statistics for join planning and supports predicate pushdown and column pruning.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary folder that is deleted when the context exits.

    Outside this context scratch data is retained, since a returned DataFrame may still read it.
    """
    folder = scratch_folder(spark, "temporary")
    filesystem, jpath = files.resolve(spark, folder)
    filesystem.mkdirs(jpath)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        filesystem.delete(jpath, True)
