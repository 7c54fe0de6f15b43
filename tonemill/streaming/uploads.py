"""Score CSV files as they arrive and retire (soft-delete) them once their results are published.

Each result is a single file written atomically to a deterministic key, so replaying a batch after
a failure neither loses nor duplicates records.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tonemill.models.encoders import MeanEncoder
from tonemill.models.model import load_model
from tonemill.operators import file_scoring
from tonemill.operators.joins import broadcast_or_salted_join
from tonemill.operators.notices import processed_inputs, explode_message_entries
from tonemill.operators.registry import APPROVED, Registry, approved_as_of
from tonemill.operators.scoring import (
    predict,
    score_with_assigned_model,
    missing_model_reason,
)
from tonemill.session import run_concurrently
from tonemill.sources import files
from tonemill.sources.ledger import Ledger
from tonemill.sources.objects import (
    ADDRESS,
    ObjectSource,
    ObjectStore,
    ObjectTable,
    RemainingObjects,
)
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import read_with_schema
from tonemill.streaming.runner import TriggerConfig, read_stream, start

_MAX_BROADCAST_HEADS = 2_000


def file_outcomes(spark: SparkSession, output: str) -> Ledger:
    """Return the table of each file's latest outcome: a result ``location`` or a ``problem``."""
    schema = "bucket string, object_key string, problem string, location string"
    return Ledger(spark, f"{output}/files", schema, ADDRESS)


def unreadable_messages(spark: SparkSession, output: str) -> Ledger:
    """Return the dead-letter table of messages and message entries that reference no object."""
    schema = "event_id bigint, pos int, problem string"
    return Ledger(spark, f"{output}/messages", schema, ["event_id", "pos"])


def stream_score_files(
    spark: SparkSession,
    model: str,
    source: str,
    objects: ObjectSource,
    results: ObjectStore,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score each input file when its storage notification arrives.

    Files that already have a result are skipped, so the stream is stateless, and a file missing at
    its first notification is retried on a later one. A batch reads only the files it needs from an
    object store or partitioned table, but a plain object table requires a full scan.
    """
    loaded_model = load_model(spark, model)

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        entries = materialize(explode_message_entries(batch_df))
        referenced_objects = entries.select(*ADDRESS).dropna().distinct()
        pending_files = file_scoring.without_result(
            file_scoring.input_files(referenced_objects), results
        )
        outcomes = file_scoring.score_files(
            objects.read(pending_files),
            lambda texts: predict(texts, loaded_model),
            results,
        )
        invalid_entries = entries.select("event_id", "pos", "problem").dropna(
            subset=["problem"]
        )
        run_concurrently(
            spark,
            lambda: file_outcomes(spark, output).commit(outcomes),
            lambda: unreadable_messages(spark, output).commit(
                invalid_entries.distinct()
            ),
        )

    messages = read_stream(spark, source, "storage_events", pace)
    return start(messages, score_batch, checkpoint, pace)


def stream_score_approved(
    spark: SparkSession,
    registry: Registry,
    group: str,
    wordpieces: str,
    source: str,
    results: ObjectStore,
    output: str,
    checkpoint: str,
    pin: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score each uploaded file with the group's latest approved version as of its upload time.

    The registry is reread for every batch. With ``pin``, all files use the earliest approved
    version whose model exists, regardless of upload time. The pinned version depends only on the
    registry and persists across restarts. Each result line ends with the version.
    """
    encoder = MeanEncoder.from_table(read_with_schema(spark, wordpieces, "wordpieces"))

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        uploads = batch_df.dropDuplicates(["file_id"])
        versions = registry.versions_of(group)
        if pin:
            pinned_version = lit(
                _resolve_pinned_version(registry, versions, f"{output}/pinned.json")
            ).cast("bigint")
            versioned_uploads = uploads.withColumn("version", pinned_version)
            used_versions = versions.filter(col("version") == pinned_version)
        else:
            assignments = approved_as_of(uploads, versions, "file_id", "uploaded_at")
            versioned_uploads = uploads.join(
                assignments.select("file_id", "version"), "file_id"
            )
            used_versions = versions.join(
                assignments.select("version").distinct(), "version", "left_semi"
            )
        models = materialize(registry.models_of(used_versions))

        def join_model_columns(df: DataFrame, *columns: str) -> DataFrame:
            model_lookup = models.select("version", *columns)
            return broadcast_or_salted_join(
                df, model_lookup, "version", "file_id", _MAX_BROADCAST_HEADS
            )

        def score_records(records: DataFrame) -> DataFrame:
            """Score records, joining model parameters only after the records are repartitioned."""
            return score_with_assigned_model(
                join_model_columns(records, "weights", "bias", "sigmoid"), encoder
            )

        checked_df = join_model_columns(versioned_uploads, "family", "model_location")
        checked_df = checked_df.withColumn("problem", missing_model_reason())
        outcomes = file_scoring.score_files(
            checked_df, score_records, results, file_scoring.VERSIONED_SCORES
        )
        file_outcomes(spark, output).commit(outcomes)

    uploads = file_scoring.input_files(read_stream(spark, source, "batch_files", pace))
    return start(uploads, score_batch, checkpoint, pace)


def retired_inputs(spark: SparkSession, output: str) -> Ledger:
    """Return the table of retired inputs, each with its earliest result notification time."""
    schema = "file_id bigint, bucket string, object_key string, announced_at timestamp"
    return Ledger(spark, output, schema, ["file_id"])


def stream_retire_inputs(
    spark: SparkSession,
    source: str,
    uploads: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> tuple[StreamingQuery, RemainingObjects]:
    """Retire each input file when the storage notification for its result arrives.

    The uploads table is never modified. Returns the query and a view of the uploads left to score.
    The commit that retires a file also removes it from that view, so a restart copies no data.
    """
    retired_table = retired_inputs(spark, output)
    uploads_table = ObjectTable(spark, uploads)

    def retire_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize first so the streaming state is updated even if the join skips the batch.
        retired_table.commit(
            materialize(batch_df).join(uploads_table.listing(), list(ADDRESS))
        )

    processed_df = processed_inputs(read_stream(spark, source, "storage_events", pace))
    return start(processed_df, retire_batch, checkpoint, pace), RemainingObjects(
        uploads_table, retired_table
    )


def _resolve_pinned_version(
    registry: Registry, versions: DataFrame, path: str
) -> int | None:
    """Return the pinned version, persisting it on first use, or None if none is servable yet."""
    if not files.exists(registry.spark, path):
        approved = versions.filter(col("status") == APPROVED)
        servable = approved.join(registry.models_of(approved), "version", "left_semi")
        if not (
            earliest := servable.orderBy("created_at", "version")
            .select("version")
            .first()
        ):
            return None
        files.write_bytes_atomic(
            registry.spark, path, json.dumps(earliest.asDict()).encode()
        )
    return files.read_json(registry.spark, path)["version"]
