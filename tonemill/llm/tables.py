"""Helpers for joining and materializing the lookup tables that corpus operators compute."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, size

from tonemill.operators import joins
from tonemill.session import run_concurrently
from tonemill.sources.scratch import scratch_folder, temporary_scratch

# Lookup tables are narrow, so this row limit corresponds to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000
# Number of numeric array elements that take about as much memory as one narrow row.
_ELEMENTS_PER_ROW = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def broadcast_arrays_if_small(df: DataFrame, numbers: str) -> DataFrame:
    """Like :func:`broadcast_if_small`, but account for the size of the array column ``numbers``."""
    equivalent_rows = F.sum(1 + floor(size(numbers) / _ELEMENTS_PER_ROW))
    can_broadcast = (df.select(equivalent_rows).first()[0] or 0) <= MAX_BROADCAST_ROWS
    return broadcast(df) if can_broadcast else df


def left_join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a narrow, materialized table unique on ``key``.

    A small lookup table is broadcast. Otherwise hot keys are salted by ``spread_by``.
    """
    return joins.broadcast_or_salted_join(
        df, lookup_df, key, spread_by, MAX_BROADCAST_ROWS
    )


def filter_duplicate_keys(
    df: DataFrame, key: str, count: str, spread_by: str
) -> DataFrame:
    """Return rows whose ``key`` occurs more than once, with its frequency in column ``count``."""
    return joins.with_key_count(df, key, count, spread_by).filter(col(count) > 1)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    return materialize_all_with_cleanup(spark, lambda: [compute()])[0]


def materialize_all_with_cleanup(
    spark: SparkSession, compute: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize every DataFrame returned by ``compute`` and delete its intermediate tables."""
    output_dir = scratch_folder(spark, "result")
    with temporary_scratch(spark):
        results = {f"{output_dir}/{i}": df for i, df in enumerate(compute())}
        run_concurrently(
            spark, *(partial(df.write.parquet, path) for path, df in results.items())
        )
    return [spark.read.schema(df.schema).parquet(path) for path, df in results.items()]
