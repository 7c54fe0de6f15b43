"""Model registry operations: assign version numbers and select the version to serve."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from tonemill.models.encoders import MeanEncoder
from tonemill.models.model import Head, Model, load_head, load_model
from tonemill.operators.ordering import (
    Stripes,
    last_row_per_group,
    running_max,
    running_sum,
)
from tonemill.operators.scoring import is_loadable
from tonemill.session import run_concurrently
from tonemill.sources import files
from tonemill.sources.ledger import Ledger
from tonemill.sources.tables import (
    SCHEMAS,
    records_to_dataframe,
    read_with_schema,
    read_table,
    table_path,
)

APPROVED = "Approved"
PENDING = "PendingManualApproval"
REJECTED = "Rejected"
STATUSES = (APPROVED, PENDING, REJECTED)

_VERSIONS_SCHEMA = f"{SCHEMAS['model_versions']}, report string, model_location string, report_location string"


def latest_approved(versions: DataFrame) -> DataFrame:
    """Return the most recently created approved version per group; the highest number wins ties."""
    approved = versions.filter(col("status") == APPROVED).drop("status")
    return last_row_per_group(approved, ["model_group"], ["created_at", "version"])


def approved_as_of(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """As-of join each event to the latest approved ``version, model_name`` of one model group.

    ``key`` must be unique. Both columns are null for events before the first approved version.
    Events and versions are unioned into one timeline and the latest version is forward-filled
    with a running maximum, which avoids comparing each event with multiple versions.
    """
    approvals = versions.filter(col("status") == APPROVED).select(
        col("created_at").alias(time_col),
        "version",
        struct("created_at", "version", "model_name").alias("approval"),
    )
    timeline = events.select(key, time_col).unionByName(
        approvals, allowMissingColumns=True
    )
    # Version rows have a null key, so they sort before events with the same timestamp.
    filled = Stripes.cut(timeline, [], [time_col, key, "version"]).with_columns(
        serving=running_max(col("approval"))
    )
    event_rows = filled.rows.dropna(subset=[key])
    return event_rows.select(key, time_col, "serving.version", "serving.model_name")


def assign_versions(
    candidates: DataFrame, versions: DataFrame, status: str = PENDING
) -> DataFrame:
    """Build registry rows for candidates whose ``job_id`` is not yet registered.

    Versions are assigned per group in ``created_at`` order. Each group is prefixed with an offset
    row holding its current maximum version, so a single running sum yields the new numbers.
    """
    registered = versions.select("job_id").distinct()
    new_candidates = (
        candidates.filter(col("model_group").isNotNull())
        .dropDuplicates(["job_id"])
        .join(registered, "job_id", "left_anti")
    )
    max_versions = (
        versions.groupBy("model_group")
        .agg(F.max("version").alias("_highest"))
        .join(candidates.select("model_group").distinct(), "model_group", "left_semi")
    )
    combined = new_candidates.unionByName(max_versions, allowMissingColumns=True)
    numbered = Stripes.cut(
        combined, ["model_group"], ["created_at", "job_id"]
    ).with_columns(version=running_sum(coalesce("_highest", lit(1))))
    return to_registry_rows(
        numbered.rows.filter(col("_highest").isNull()).drop("_highest"), status
    )


def to_registry_rows(candidates: DataFrame, status: str = PENDING) -> DataFrame:
    """Add ``status`` and ``package_id`` to candidates that already have a ``version``."""
    _validate_status(status)
    package_id = xxhash64("model_group", "version")
    return candidates.withColumns({"status": lit(status), "package_id": package_id})


def report_candidates(reports: DataFrame) -> DataFrame:
    """Convert evaluation reports to registry candidates, keeping the report and any version."""
    renamed = reports.withColumnsRenamed({"written_at": "created_at", "body": "report"})
    output_cols = (
        "model_group",
        "created_at",
        "model_name",
        "job_id",
        "report",
        "version",
    )
    return renamed.select(*(name for name in output_cols if name in renamed.columns))


@dataclass(frozen=True)
class Registry:
    """A model registry stored as ``model_versions`` and ``model_heads`` tables in one folder.

    A folder of plain Parquet tables is read-only but can be used for serving. To add versions,
    start from an empty folder or use ``copy_to``; both store the tables as ledgers.
    """

    spark: SparkSession
    folder: str

    @property
    def version_ledger(self) -> Ledger:
        """The ledger of model versions, keyed by model group and version."""
        path = f"{self.folder}/model_versions"
        return Ledger(self.spark, path, _VERSIONS_SCHEMA, ["model_group", "version"])

    @property
    def head_ledger(self) -> Ledger:
        """The ledger of model heads, keyed by model name."""
        path = f"{self.folder}/model_heads"
        return Ledger(self.spark, path, SCHEMAS["model_heads"], ["model_name"])

    def versions(self) -> DataFrame:
        """Return the current snapshot of all versions."""
        return self._current("model_versions", self.version_ledger)

    def heads(self) -> DataFrame:
        """Return the current snapshot of all heads."""
        return self._current("model_heads", self.head_ledger)

    def copy_to(self, folder: str) -> "Registry":
        """Return a writable copy of this registry, skipping tables already copied to ``folder``."""
        target = Registry(self.spark, folder)
        tables = [
            (target.version_ledger, self.versions()),
            (target.head_ledger, self.heads()),
        ]
        missing = [(ledger, df) for ledger, df in tables if ledger.next_number() == 0]
        run_concurrently(
            self.spark, *(partial(ledger.commit, df, 0) for ledger, df in missing)
        )
        return target

    def add_heads(self, heads: Mapping[str, Head]) -> None:
        """Store trained heads by name so that serving jobs can load them."""
        self._require_writable("model_heads")
        records = [
            head.to_record() | {"model_name": name, "series": name, "epoch": 0}
            for name, head in heads.items()
        ]
        self.head_ledger.commit(
            records_to_dataframe(self.spark, records, SCHEMAS["model_heads"])
        )

    def register(self, candidates: DataFrame, status: str = PENDING) -> DataFrame:
        """Register new candidates in one commit and return their rows. Duplicates are ignored."""
        ledger = self.version_ledger
        commit_number = ledger.next_number()
        self.add_versions(
            assign_versions(candidates, ledger.read(), status), commit_number
        )
        return ledger.changes(commit_number)

    def add_versions(self, versions: DataFrame, commit_number: int) -> None:
        """Commit versions assigned while the ledger's next commit was ``commit_number``."""
        self._require_writable("model_versions")
        self.version_ledger.commit(versions, commit_number)

    def set_status(self, group: str, version: int, status: str) -> None:
        """Update a version's approval status. Running streams see it in their next batch."""
        self._require_writable("model_versions")
        _validate_status(status)
        commit_number = self.version_ledger.next_number()
        version_df = self.versions_of(group).filter(col("version") == version)
        if version_df.isEmpty():
            raise LookupError(f"model group {group!r} has no version {version}")
        self.version_ledger.commit(
            version_df.withColumn("status", lit(status)), commit_number
        )
        files.write_bytes(self.spark, self._status_marker(commit_number), b"")

    def has_same_versions_since(self, commit_number: int) -> bool:
        """Check that commits from ``commit_number`` onward only changed statuses. Reads no rows."""
        commits = range(commit_number, self.version_ledger.next_number())
        has_marker = (
            files.exists(self.spark, self._status_marker(commit)) for commit in commits
        )
        return commit_number <= commits.stop and all(has_marker)

    def versions_of(self, group: str) -> DataFrame:
        """Return the versions of one model group."""
        return self.versions().filter(col("model_group") == group)

    def models_of(self, versions: DataFrame) -> DataFrame:
        """Return one row for each given ``model_group, version`` that has a usable model.

        Each row has the ``model_location`` of a complete saved model if the version specifies one,
        otherwise the columns of its head. Saved models are validated by loading them, so pass only
        the versions you need.
        """
        if "model_location" not in versions.columns:
            versions = versions.withColumn("model_location", lit(None).cast("string"))
        refs = versions.select("model_group", "version", "model_name", "model_location")
        head_models = refs.filter(isnull("model_location")).join(
            self.heads(), "model_name"
        )
        saved_models = refs.dropna(subset=["model_location"]).filter(
            is_loadable("model_location")
        )
        return head_models.unionByName(saved_models, allowMissingColumns=True)

    def serving_version(self, group: str) -> Row:
        """Return a group's latest approved version, or raise ``LookupError`` if there is none."""
        version = latest_approved(self.versions_of(group)).first()
        if version is None:
            raise LookupError(f"model group {group!r} has no approved version")
        return version

    def serving_model(
        self, group: str, wordpieces_path: str | None = None
    ) -> tuple[Row, Model]:
        """Return the serving version and its model, with no fallback if the model is missing.

        A version with a ``model_location`` is loaded from there, including its encoder and
        vocabulary. Otherwise, its stored head uses the frozen wordpieces at ``wordpieces_path``.
        """
        version = self.serving_version(group)
        try:
            if location := version.asDict().get("model_location"):
                return version, load_model(self.spark, location)
            head = load_head(self.heads(), version.model_name)
            if wordpieces_path is None:
                raise LookupError(
                    f"{version.model_name!r} is only a head, and needs wordpieces"
                )
        except (LookupError, ValueError) as error:
            raise LookupError(
                f"model group {group!r} cannot be served: {error}"
            ) from error
        encoder = MeanEncoder.from_table(
            read_with_schema(self.spark, wordpieces_path, "wordpieces")
        )
        return version, Model(encoder, head)

    def _status_marker(self, commit_number: int) -> str:
        return f"{self.folder}/status_changes/{commit_number:012d}"

    def _is_plain(self, table: str) -> bool:
        return files.exists(self.spark, table_path(self.folder, table))

    def _current(self, table: str, ledger: Ledger) -> DataFrame:
        if self._is_plain(table):
            return read_table(self.spark, self.folder, table)
        return ledger.read()

    def _require_writable(self, table: str) -> None:
        if self._is_plain(table):
            raise PermissionError(
                f"{self.folder} holds plain tables; change a copy_to() of it"
            )


def _validate_status(status: str) -> None:
    if status not in STATUSES:
        raise ValueError(f"the status must be one of {STATUSES}, not {status!r}")
