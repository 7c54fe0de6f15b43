"""An object table sharded by a hash of bucket and key for efficient point lookups.

Uploads arrive in time order, so looking up a few by key requires a full scan. This layout has one
shard (a ``shelf`` partition) per hash range, with enough shards to keep each small. Within a shard,
rows are sorted by hash and stored one per page, so Parquet's page index can skip all other rows.
"""

import json
import math
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright, shiftrightunsigned, xxhash64

from tonemill.sources import files
from tonemill.sources.objects import ADDRESS, ObjectTable, with_contents
from tonemill.sources.tables import (
    SCHEMAS,
    records_to_dataframe,
    read_with_schema,
    estimate_scan_bytes,
)

SHARD_BYTES = 16 << 20

_SHARD_SCHEMA = "key_hash bigint, bucket string, object_key string, content binary"
_SMALL_PAGE_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.row.count.limit": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.columnindex.truncate.length": 8,
    "parquet.statistics.truncate.length": 8,
}
# Above this many requested objects, skip predicate pushdown and scan their shards in full.
_MAX_HASHES_PUSHED = 512
_MAX_FILES_PER_SHARD = 8


class ShardedObjectTable(ObjectTable):
    """An ``ObjectTable`` that serves reads from a sharded copy in ``folder``.

    Source files must be immutable. New files are sharded on the next read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        shelf_bytes: int = SHARD_BYTES,
    ):
        super().__init__(spark, path)
        self.folder = folder
        self.shelf_bytes = shelf_bytes

    def read(self, listing: DataFrame) -> DataFrame:
        """Add each object's ``content``, or null if it is missing. Pass a materialized listing.

        Only the matching shards are listed and opened, so cost scales with the listing rather than
        the table. Only a capped number of hashes and the shard IDs are collected to the driver.
        """
        layout = self.refresh()
        lookup_df = listing.select(_key_hash(), _shard_id(layout["n_shelves"]))
        lookup_rows = lookup_df.limit(_MAX_HASHES_PUSHED + 1).collect()
        if len(lookup_rows) <= _MAX_HASHES_PUSHED:
            shards = {row.shelf for row in lookup_rows}
            # Use OR because a long IN list is pushed down to Parquet only as a min/max range.
            predicate = (
                " OR ".join(f"key_hash = {row.key_hash}" for row in lookup_rows)
                or "false"
            )
        else:
            shards = {
                row.shelf for row in lookup_df.select("shelf").distinct().collect()
            }
            predicate = "true"
        paths = [
            f"{self.folder}/{part}/shelf={shard}"
            for part, nonempty_shards in layout["parts"].items()
            for shard in shards.intersection(nonempty_shards)
        ]
        reader = self.spark.read.schema(_SHARD_SCHEMA)
        shards_df = (
            reader.parquet(*paths)
            if paths
            else records_to_dataframe(self.spark, [], _SHARD_SCHEMA)
        )
        return with_contents(listing, shards_df.filter(predicate))

    def refresh(self) -> dict:
        """Shard any new source files and return the layout metadata.

        The layout is rebuilt when the table has doubled in size or its shards have too many files,
        which bounds the amortized cost per upload. Previous layouts are not deleted.
        """
        source_df = read_with_schema(self.spark, self.path, "batch_files")
        metadata_path = f"{self.folder}/_layouts"
        versions = files.list_names(self.spark, metadata_path)
        sources = set(source_df.inputFiles())
        layout = (
            files.read_json(self.spark, f"{metadata_path}/{versions[-1]}")
            if versions
            else None
        )
        if layout and sources == set(layout["sources"]):
            return layout

        n_shards = max(math.ceil(estimate_scan_bytes(source_df) / self.shelf_bytes), 1)
        if (
            layout
            and sources.issuperset(layout["sources"])
            and _has_capacity(layout, n_shards)
        ):
            new_paths = map(_uri_to_escaped_path, sources.difference(layout["sources"]))
            source_df = self.spark.read.schema(SCHEMAS["batch_files"]).parquet(
                *new_paths
            )
        else:
            layout = {"n_shelves": n_shards, "parts": {}}
        part = uuid.uuid4().hex
        layout["parts"][part] = self._shelve(
            source_df, layout["n_shelves"], f"{self.folder}/{part}"
        )
        layout["sources"] = sorted(sources)
        files.write_bytes_atomic(
            self.spark,
            f"{metadata_path}/{len(versions):012d}",
            json.dumps(layout).encode(),
        )
        return layout

    def _shelve(self, objects: DataFrame, n_shelves: int, folder: str) -> list[int]:
        """Write one file per non-empty shard and return those shard IDs."""
        hashed_df = objects.select(
            _key_hash(), *ADDRESS, "content", _shard_id(n_shelves)
        )
        sorted_df = hashed_df.repartition("shelf").sortWithinPartitions(
            "shelf", "key_hash"
        )
        sorted_df.write.options(**_SMALL_PAGE_OPTIONS).parquet(
            folder, partitionBy="shelf"
        )
        names = files.list_names(self.spark, folder)
        return [
            int(name.removeprefix("shelf="))
            for name in names
            if name.startswith("shelf=")
        ]


def _has_capacity(layout: dict, n_target_shards: int) -> bool:
    n_shards = layout["n_shelves"]
    n_files = sum(map(len, layout["parts"].values()))
    return n_target_shards <= 2 * n_shards and n_files < _MAX_FILES_PER_SHARD * n_shards


def _key_hash() -> Column:
    return xxhash64(*ADDRESS).alias("key_hash")


def _shard_id(n_shelves: int) -> Column:
    return shiftright(shiftrightunsigned(_key_hash(), 32) * n_shelves, 32).alias(
        "shelf"
    )


def _uri_to_escaped_path(uri: str) -> str:
    """Decode an ``inputFiles()`` URI and escape it, since Spark treats input paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
