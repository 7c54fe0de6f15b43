"""Exact-size random samples and splits, and sequential batching.

``DataFrame.sample`` and ``randomSplit`` return approximate sizes, and their results depend on
partitioning. This module uses bottom-k sampling: compute a seeded hash of each row's unique key
and select the lowest hashes. The cutoff is found from histograms of the hashes alone, so selecting
rows is a simple filter and texts are never sorted or shuffled.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, shiftright, when, xxhash64

from tonemill.operators.ordering import head, with_row_number

TRAIN = "train"
TEST = "test"
SIDES = (TRAIN, TEST)

_HISTOGRAM_BITS = 12
_MAX_TICKETS_FETCHED = 100_000


def sample_n(
    df: DataFrame, key: str, n: int = 200, seed: int = 42, by: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement (all rows if fewer), overall or per group."""
    if n < 0:
        raise ValueError(f"the sample size must not be negative, but is {n}")
    key_hash = xxhash64(lit(f"sample {seed}"), key)
    if by:
        return head(df, by, [key_hash, key], n).drop("place")
    return df.filter(_bottom_k_condition(df, key_hash, lambda total: min(n, total)))


def train_test_split(
    df: DataFrame, key: str, test_share: float | Fraction = 0.3, seed: int = 42
) -> DataFrame:
    """Add a ``side`` column that is ``test`` for exactly ``test_share`` of the rows, rounded up."""
    fraction = parse_test_fraction(test_share)
    key_hash = xxhash64(lit(f"split {seed}"), key)
    is_test = _bottom_k_condition(
        df, key_hash, lambda total: math.ceil(fraction * total)
    )
    return df.withColumn("side", when(is_test, TEST).otherwise(TRAIN))


def parse_test_fraction(test_share: float | Fraction) -> Fraction:
    """Validate ``test_share`` and convert it to an exact fraction.

    This avoids floating-point errors such as ``0.07 * 100 > 7``.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, but is {test_share}"
        )
    return Fraction(str(test_share))


def assign_batches(
    df: DataFrame, order_col: str, batch_size: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Split each group into consecutive batches, adding ``batch_no`` and the position ``slot``."""
    index, size = col("_number"), lit(batch_size)
    columns = {
        "batch_no": call_function("div", index, size),
        "slot": (index % size).cast("int"),
    }
    return (
        with_row_number(df, by, [order_col], "_number")
        .withColumns(columns)
        .drop("_number")
    )


def _bottom_k_condition(
    df: DataFrame, key_hash: Column, get_sample_size: Callable[[int], int]
) -> Column:
    """Build a predicate matching the ``get_sample_size(row count)`` rows with the lowest hashes."""
    hashes = df.select(key_hash.alias("ticket")).persist()
    try:
        cutoff = _find_hash_cutoff(hashes, get_sample_size)
    finally:
        hashes.unpersist()
    return lit(False) if cutoff is None else key_hash <= cutoff


def _find_hash_cutoff(
    hashes: DataFrame, get_sample_size: Callable[[int], int]
) -> int | None:
    """Return the largest hash to include in the sample, or None if the sample is empty.

    Each pass narrows the search to one of 4,096 histogram buckets, until that bucket is small
    enough to sort on the driver. A trillion hashes need two passes.
    """
    rank = None
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        bucket = shiftright("ticket", shift)
        histogram = (
            hashes.groupBy(bucket.alias("band")).count().toArrow().sort_by("band")
        )
        counts = histogram["count"].to_numpy()
        rank = rank or get_sample_size(int(counts.sum()))
        if rank == 0:
            return None
        bucket_index = int(np.searchsorted(np.cumsum(counts), rank))
        rank -= int(counts[:bucket_index].sum())
        hashes = hashes.filter(bucket == histogram["band"][bucket_index].as_py())
        if counts[bucket_index] <= _MAX_TICKETS_FETCHED:
            return int(np.sort(hashes.toArrow()["ticket"].to_numpy())[rank - 1])
    raise ValueError("the key column must be unique")
