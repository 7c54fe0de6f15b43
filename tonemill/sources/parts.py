"""Multipart storage for results too large for one task, committed through a manifest.

The manifest is stored at the result's key and has one ``n_lines,key`` line per part, in order. It
is written only after all parts are stored, and part keys are unique to each run. Readers therefore
see the complete output of a single run, regardless of retries, failures or concurrent writes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, isnotnull, sha2, split, when

from tonemill.sources.objects import BLOCK_BYTES, ObjectStore
from tonemill.sources.scratch import materialize

PARTS_PREFIX = "batch/parts/"


class MultipartStore(ObjectStore):
    """A store that writes line-delimited objects in parts of about ``lines_per_part`` lines.

    Overwriting an object does not delete its old parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lines_per_part: int = 1 << 20,
        block_bytes: int = BLOCK_BYTES,
    ):
        if lines_per_part < 1:
            raise ValueError("a part needs room for at least one line")
        super().__init__(spark, root, block_bytes=block_bytes)
        self.lines_per_part = lines_per_part

    def write(self, parts: DataFrame, key: str = "object_key") -> DataFrame:
        """Write objects like ``ObjectStore.write``, with ``pos`` as each chunk's first line number.

        Parts are written eagerly; manifests are written when the returned DataFrame is evaluated.
        """
        folder = f"{PARTS_PREFIX}{uuid.uuid4().hex}"
        chunks_df = parts.withColumn(
            "_part", expr(f"zeroifnull(pos) div {self.lines_per_part}")
        )
        part_key = format_string(f"{folder}/%s/%08d", sha2(key, 256), "_part")
        written_df = materialize(
            self._written(chunks_df.withColumn("_part_key", part_key), "_part_key")
        )
        entry = format_string("%d,%s\n", "n_lines", "_part_key")
        content = when(col("n_lines") > 0, entry).when(isnotnull("location"), "")
        manifest_df = written_df.withColumns(
            {"pos": col("_part"), "content": content.cast("binary")}
        )
        return super().write(manifest_df.select(*parts.columns), key)

    def read_lines(
        self, listing: DataFrame, key: str = "object_key", required: bool = False
    ) -> DataFrame:
        """Read each object's lines, numbered across its parts. A missing part is an error."""
        entry = split("line", ",", 2)
        window = Window.partitionBy(*listing.columns).orderBy("pos")
        line_offset = F.sum(entry[0].cast("bigint")).over(window) - entry[0].cast(
            "bigint"
        )
        part_cols = entry[1].alias("_part_key"), line_offset.alias("_before")
        parts_df = (
            super()
            .read_lines(listing, key, required)
            .select(*listing.columns, *part_cols)
        )
        lines_df = super().read_lines(parts_df, "_part_key", required=True)
        return lines_df.select(*listing.columns, expr("_before + pos AS pos"), "line")
