"""Apply a quality gate to a stream of evaluation reports and register the models that pass.

The state store holds the registered jobs and each model group's highest version, so micro-batches
do not need to scan the registry. The state is bootstrapped from a registry snapshot before the
first report. If another writer adds versions, batches fall back to reading the registry, which is
slower but still correct, and the state is reloaded on the next start.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonemill.operators.registry import (
    PENDING,
    Registry,
    to_registry_rows,
    report_candidates,
)
from tonemill.operators.repeats import drop_repeats
from tonemill.operators.reports import ACCURACY_PATH, reported_value
from tonemill.session import run_concurrently, parallelism
from tonemill.sources import files
from tonemill.sources.ledger import Ledger
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import SCHEMAS
from tonemill.streaming.runner import TriggerConfig, read_stream, start

_REGISTRY_STATE_SCHEMA = (
    "job_id bigint, model_group string, highest bigint, load string"
)
_NO_SALT = -1


def failed_reports(spark: SparkSession, output: str) -> Ledger:
    """Return the table of reports that failed the quality gate, each with its ``reason``."""
    return Ledger(
        spark, output, f"{SCHEMAS['eval_reports']}, reason string", ["job_id"]
    )


def stream_register_models(
    spark: SparkSession,
    registry: Registry,
    source: str,
    output: str,
    checkpoint: str,
    minimum: float = 0.0,
    json_path: str = ACCURACY_PATH,
    status: str = PENDING,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Register each model whose reported metric is at least ``minimum``, exactly once.

    A batch's versions are committed atomically, in no particular order within a model group.
    Duplicate reports and replayed batches never cause skipped or duplicate version numbers.
    """
    sync_state = _RegistrySyncState(registry, f"{checkpoint}/registry")
    metric = col("value")
    reason = (
        when(col("model_group").isNull(), "no_group")
        .when(metric.isNull(), "no_value")
        .when(metric < minimum, "below_minimum")
    )

    def register_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (materialized_df := materialize(batch_df)).isEmpty():
            failed_df = materialized_df.dropna(subset=["reason"]).drop("lot", "highest")
            run_concurrently(
                spark,
                lambda: sync_state.commit(
                    materialized_df.where("reason IS NULL"), status, batch_id
                ),
                lambda: failed_reports(spark, output).commit(failed_df),
            )

    def start_query(
        reports_path: str, load_id: str, pace: TriggerConfig
    ) -> StreamingQuery:
        reports = read_stream(spark, reports_path, "eval_reports", pace)
        metrics_df = reports.withColumn("value", reported_value(col("body"), json_path))
        checked_df = metrics_df.withColumn("reason", reason).drop("value")
        return start(
            _assign_version_offsets(checked_df, sync_state.known(), load_id),
            register_batch,
            checkpoint,
            pace,
        )

    # Try twice: replaying a previous run's unfinished batch may add versions on the first attempt.
    for _ in range(2):
        if not sync_state.is_current():
            progress = sync_state.export()
            start_query(
                f"{checkpoint}/no-reports*", progress["load"], TriggerConfig()
            ).awaitTermination()
            sync_state.record(progress)
    return start_query(source, sync_state.progress()["load"], pace)


@dataclass(frozen=True)
class _RegistrySyncState:
    """Tracks the loaded registry snapshot (``load``) and the first unsynced commit (``next``)."""

    registry: Registry
    folder: str

    def progress(self) -> dict:
        try:
            return files.read_json(self.registry.spark, f"{self.folder}/progress.json")
        except (FileNotFoundError, json.JSONDecodeError):
            return {}

    def record(self, progress: dict) -> None:
        content = json.dumps(progress).encode()
        files.write_bytes(self.registry.spark, f"{self.folder}/progress.json", content)

    def is_current(self) -> bool:
        progress = self.progress()
        return bool(progress) and self.registry.has_same_versions_since(
            progress["next"]
        )

    def export(self) -> dict:
        """Snapshot the registered jobs and highest versions for the stream, under a new load ID."""
        progress = {
            "load": uuid.uuid4().hex,
            "next": self.registry.version_ledger.next_number(),
        }
        versions = self.registry.versions()
        max_versions = versions.groupBy("model_group").agg(
            F.max("version").alias("highest")
        )
        snapshot = (
            versions.select("job_id")
            .distinct()
            .unionByName(max_versions, allowMissingColumns=True)
        )
        snapshot.withColumn("load", lit(progress["load"])).write.parquet(
            self._known, mode="append"
        )
        return progress

    def known(self) -> DataFrame:
        return self.registry.spark.readStream.schema(_REGISTRY_STATE_SCHEMA).parquet(
            self._known
        )

    def commit(self, batch_df: DataFrame, status: str, batch_id: int) -> None:
        """Register a batch's new reports. The batch also holds each salt's version offset."""
        progress = self.progress()
        commit_number = self.registry.version_ledger.next_number()
        is_report = isnull("highest")
        if not self.is_current():
            self.registry.register(report_candidates(batch_df.where(is_report)), status)
        elif progress.get("batch") != batch_id:
            sort_keys = is_report, "written_at", "job_id"
            salt_window = Window.partitionBy("model_group", "lot").orderBy(*sort_keys)
            version = F.sum(coalesce("highest", lit(1))).over(salt_window)
            versioned_df = report_candidates(
                batch_df.withColumn("version", version).where(is_report)
            )
            self.registry.add_versions(
                to_registry_rows(versioned_df, status), commit_number
            )
            self.record(progress | {"next": commit_number + 1, "batch": batch_id})

    @property
    def _known(self) -> str:
        return f"{self.folder}/known"


def _assign_version_offsets(
    reports: DataFrame, snapshots: DataFrame, load_id: str
) -> DataFrame:
    """Return deduplicated reports, plus a version offset (``highest``) per group and salt (``lot``).

    Reports are salted to avoid skew. Only the per-salt counts are shuffled to the task that holds
    a group's state, so version assignment for a hot group still runs across the whole cluster.
    """

    def count_by_salt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    def allocate_offsets(
        key: tuple, partial_counts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        # Ignore state from an earlier load, since it no longer reflects the registry.
        max_version = state.get[0] if state.exists and state.get[1] == load_id else 0
        salt_counts = Counter()
        for pdf in partial_counts:
            for salt, count in zip(pdf["lot"].tolist(), pdf["count_all"].tolist()):
                salt_counts[salt] += count
        max_version = salt_counts.pop(_NO_SALT, max_version)
        offsets = []
        for salt, n_reports in sorted(salt_counts.items()):
            offsets.append((*key, salt, max_version))
            max_version += n_reports
        state.update((max_version, load_id))
        if offsets:
            yield pd.DataFrame(offsets, columns=["model_group", "lot", "highest"])

    salt = pmod(F.hash("job_id"), lit(parallelism(reports.sparkSession)))
    registered_jobs = snapshots.selectExpr("job_id", "true AS passed").dropna()
    new_reports = (
        reports.withColumns({"passed": isnull("reason"), "lot": salt})
        .unionByName(registered_jobs, allowMissingColumns=True)
        .transform(drop_repeats, "job_id", "passed")
        .dropna(subset=["lot"])
    )
    max_versions = snapshots.where((col("load") == load_id) & isnotnull("highest"))
    offsets = (
        new_reports.where("passed")
        .select("model_group", "lot")
        .mapInArrow(count_by_salt, "model_group string, lot int, count_all bigint")
        .union(max_versions.select("model_group", lit(_NO_SALT), "highest"))
        .groupBy("model_group")
        .applyInPandasWithState(
            allocate_offsets,
            "model_group string, lot int, highest bigint",
            "highest bigint, load string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return new_reports.drop("passed").unionByName(offsets, allowMissingColumns=True)
