"""Shared helpers for streaming jobs: file sources, trigger configuration and query startup."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.json_text import ALLOW_DUPLICATE_KEYS
from tonemill.sources import files
from tonemill.sources.scratch import temporary_scratch
from tonemill.sources.tables import SCHEMAS

_CHECKPOINT_MARKER = "_stream"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    By default the stream processes all available files and stops. With ``poll_seconds`` it keeps
    polling for new ones. ``files_per_batch`` limits how much is reprocessed after a failure.
    """

    files_per_batch: int = 1000
    poll_seconds: float = 0.0


def read_stream(
    spark: SparkSession, source: str, table_name: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream a Parquet directory or a single file using the named table's schema."""
    if files.is_file(spark, source):
        # The file source only accepts directories and globs, so turn the path into a glob.
        source = f"{source[:-1]}[{source[-1]}]"
    # Effectively disable maxFileAge so late files are not skipped for an old modification time.
    options = {"maxFilesPerTrigger": trigger.files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(source)
    )


def start(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``batch_handler`` at least once.

    Rows can arrive arbitrarily late, so state never expires. It is therefore kept on disk in
    RocksDB rather than on the executor heap, unless the session is configured otherwise.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches run in the query's cloned session, so set the config there.
        batch_df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")
        with temporary_scratch(spark):
            batch_handler(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    if trigger.poll_seconds:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _temporary_conf_defaults(spark, _ROCKSDB_STATE_CONF):
        return writer.start(checkpointLocation=checkpoint)


def bind_output_to_checkpoint(
    spark: SparkSession, output: str, checkpoint: str
) -> None:
    """Bind an output to one checkpoint, for streams that number their commits by batch ID.

    Batch IDs restart with a new checkpoint, so new batches would be mistaken for committed ones.
    """
    checkpoint_marker = f"{checkpoint}/{_CHECKPOINT_MARKER}"
    output_marker = f"{output}/{_CHECKPOINT_MARKER}"
    if not files.exists(spark, checkpoint_marker):
        files.write_bytes_atomic(spark, checkpoint_marker, uuid.uuid4().hex.encode())
    checkpoint_id = files.read_bytes(spark, checkpoint_marker)
    if not files.exists(spark, output_marker):
        files.write_bytes_atomic(spark, output_marker, checkpoint_id)
    if files.read_bytes(spark, output_marker) != checkpoint_id:
        raise ValueError(f"{output} belongs to another checkpoint than {checkpoint}")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
