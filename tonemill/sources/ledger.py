"""Upserts on plain Parquet using atomic, sequentially numbered commits."""

import bisect
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from tonemill.sources import files
from tonemill.sources.tables import records_to_dataframe

COMMIT_NO = "commit_no"

_MERGE_EVERY = 8


class CommitConflict(RuntimeError):
    """Another writer already used this commit number. Nothing was committed; re-read and retry."""


@dataclass(frozen=True)
class Ledger:
    """A merge-on-read table in which each commit upserts rows by key.

    A commit writes its rows to a new folder, then publishes a marker listing the table's data
    folders. Readers use the latest marker, so interrupted commits are never visible and no data is
    overwritten. Without a key, commits are append-only. Only one writer is supported at a time.

    Compaction is tiered: every eight commits merge into one folder, as do every eight of those, and
    so on. After n commits, each octal digit of n costs at most 7 folder reads and one row rewrite.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Ledger":
        """Open an existing ledger using the schema and key from its first commit marker."""
        marker = files.read_json(spark, _marker_path(path, 0))
        return cls(spark, path, marker["schema"], marker["key"])

    def next_number(self) -> int:
        """Find the next commit number (0 if new) by exponential search, without listing files."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, _marker_path(self.path, number))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_unused
        )

    def commit(self, df: DataFrame, number: int | None = None) -> None:
        """Commit a batch of rows, which must contain at most one row per key.

        For read-modify-write updates, pass the ``next_number()`` obtained before reading so that
        a concurrent commit is detected.
        """
        number = self.next_number() if number is None else number
        delta = self._write(
            df.withColumn(COMMIT_NO, lit(number).cast("bigint")), number
        )
        folders, span = [*self._folders(number - 1), delta], _MERGE_EVERY
        while (number + 1) % span == 0:
            span *= _MERGE_EVERY
        to_merge = [
            name
            for name in folders
            if _parse_commit_number(name) > number - span // _MERGE_EVERY
        ]
        folders[-len(to_merge) :] = [self._merged(to_merge)]
        marker = {
            "schema": self.schema,
            "key": self.key,
            "changes": delta,
            "folders": folders,
        }
        try:
            self._publish(_marker_path(self.path, number), marker)
        except FileExistsError as error:
            raise CommitConflict(
                f"commit {number} of {self.path} already exists"
            ) from error

    def read(self, with_commit_no: bool = False) -> DataFrame:
        """Read the latest snapshot. Filters on key columns are pushed down to the scan."""
        df = self._newest(self._folders(self.next_number() - 1))
        return df if with_commit_no else df.drop(COMMIT_NO)

    def changes(self, number: int) -> DataFrame:
        """Return the rows written by the given commit."""
        marker = files.read_json(self.spark, _marker_path(self.path, number))
        return self._newest([marker["changes"]]).drop(COMMIT_NO)

    def compact(self) -> None:
        """Merge all commits into one folder without waiting for automatic compaction."""
        latest = self.next_number() - 1
        if len(folders := self._folders(latest)) > 1:
            self._publish(
                self._compaction_path(latest), {"folders": [self._merged(folders)]}
            )

    def _compaction_path(self, number: int) -> str:
        return f"{_marker_path(self.path, number)}-compacted"

    def _folders(self, number: int) -> list[str]:
        """Return the table's data folders as of the given commit."""
        if number < 0:
            return []
        path = self._compaction_path(number)
        if not files.exists(self.spark, path):
            path = _marker_path(self.path, number)
        return files.read_json(self.spark, path)["folders"]

    def _publish(self, path: str, marker: dict) -> None:
        files.write_bytes_atomic(self.spark, path, json.dumps(marker).encode())

    def _merged(self, folders: list[str]) -> str:
        if len(folders) == 1:
            return folders[0]
        return self._write(self._newest(folders), _parse_commit_number(folders[-1]))

    def _write(self, df: DataFrame, number: int) -> str:
        name = f"{number:012d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{name}")
        return name

    def _newest(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {COMMIT_NO} bigint"
        if not folders:
            return records_to_dataframe(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )
        if not self.key or len(folders) == 1:
            return df
        dedup_window = Window.partitionBy(*self.key).orderBy(desc(COMMIT_NO))
        ranked_df = df.withColumn("_age", row_number().over(dedup_window))
        return ranked_df.filter("_age = 1").drop("_age")


def _marker_path(path: str, number: int) -> str:
    return f"{path}/_commits/{number:012d}"


def _parse_commit_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
