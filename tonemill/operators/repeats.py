"""Deduplicate redelivered rows in batch and streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_repeats(rows: DataFrame, *key: str) -> DataFrame:
    """Deduplicate rows by key, handling skew from heavily duplicated keys.

    In batch queries, Spark deduplicates both before and after the shuffle. In streaming queries it
    would send every duplicate to the task holding the key's state, so deduplicate locally first.
    """
    return (
        deduplicate_within_batches(rows, *key) if rows.isStreaming else rows
    ).dropDuplicates(list(key))


def deduplicate_within_batches(rows: DataFrame, *key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (
                pa.table(batch)
                .select(key)
                .append_column("_row", [np.arange(len(batch))])
            )
            first_rows = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate, rows.schema)
