"""Job log lines, persisted immediately so that a streaming query can tail them."""

import hashlib
import logging
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tonemill.sources import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobLog:
    """Log writer for a folder with the ``job_logs`` schema, which multiple jobs may share."""

    spark: SparkSession
    folder: str
    job_id: int

    def print(self, line_no: int, line: str) -> None:
        """Write a numbered log line to its own Parquet file without running a Spark job.

        Writes are idempotent: lines replayed by a restarted job keep their original values.
        """
        logger.info("%s", line)
        name = f"job-{self.job_id}-{line_no:09d}.parquet"
        log_id = int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], signed=True)
        now = datetime.now(UTC)
        row = {"log_id": log_id, "job_id": self.job_id, "logged_at": now, "line": line}
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([row]), buffer)
        with suppress(FileExistsError):
            files.write_bytes_atomic(
                self.spark, f"{self.folder}/{name}", bytes(buffer.getvalue())
            )
