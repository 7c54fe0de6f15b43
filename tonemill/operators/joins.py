"""Skew-resistant lookup joins for data where a few keys account for most rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tonemill.session import parallelism
from tonemill.sources.scratch import materialize

_SAMPLE_FRACTION = 0.02
# Keys ranked beyond this many per task each hold under a sixteenth of an average task's rows.
_HOT_KEYS_PER_TASK = 16
_MIN_HOT_KEYS = 1 << 16
_ROWS_PER_SALT = 2_000


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int,
) -> DataFrame:
    """Left-join a materialized table by broadcast if it is small, else by :func:`salted_join`."""
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, spread_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Left- or inner-join a lookup table with few rows per ``key`` that is too large to broadcast.

    Rows with a hot or null key are salted by their ``spread_by`` column, and only the lookup rows
    for hot keys are replicated. Adaptive query execution does not handle this skew: it skips joins
    fed by an aggregate and is disabled in stateful streaming queries.
    """
    if (hot_keys := _estimate_salt_counts(df, key)) is None:
        df, lookup_df = (side.withColumn("_salts", lit(1)) for side in (df, lookup_df))
    else:
        is_hot = _hash_key(key) == col("_key_hash")
        df, lookup_df = (
            side.join(broadcast(hot_keys), is_hot, "left") for side in (df, lookup_df)
        )
    n_salts = coalesce("_salts", lit(1))
    temp_cols = ("_key_hash", "_salts")
    n_row_salts = when(col(key).isNull(), parallelism(df.sparkSession)).otherwise(
        n_salts
    )
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), n_row_salts)).drop(
        *temp_cols
    )
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop(*temp_cols)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def with_key_count(
    df: DataFrame, key: str, count_col: str, spread_by: str
) -> DataFrame:
    """Drop rows with a null ``key`` and add the per-key row count as ``count_col``.

    Rows are shuffled once, whereas aggregating and joining back would shuffle every key twice.
    Hot keys are counted up front, so their rows can be partitioned by ``spread_by``.
    """
    keyed = df.filter(col(key).isNotNull())
    if (hot_keys := _estimate_salt_counts(keyed, key)) is None:
        return keyed.withColumn(count_col, count("*").over(Window.partitionBy(key)))
    flagged = keyed.join(
        broadcast(hot_keys), _hash_key(key) == col("_key_hash"), "left"
    )
    hot_key = when(col("_salts").isNotNull(), col(key)).alias(key)
    hot_counts = materialize(flagged.groupBy(hot_key).agg(count("*").alias(count_col)))
    salted_window = Window.partitionBy(
        key, when(col(count_col).isNotNull(), F.hash(spread_by))
    )
    joined = keyed.join(broadcast(hot_counts), key, "left")
    return joined.withColumn(
        count_col, coalesce(count_col, count("*").over(salted_window))
    )


def _estimate_salt_counts(df: DataFrame, key: str) -> DataFrame | None:
    """Estimate the number of salts per hot key from a sample. This affects only performance."""
    n_tasks = parallelism(df.sparkSession)
    max_salts = 2 * n_tasks
    n_salts = least(
        ceil(col("count") / (_SAMPLE_FRACTION * _ROWS_PER_SALT)), lit(max_salts)
    )
    hot_keys = (
        df.filter(col(key).isNotNull())
        .select(_hash_key(key).alias("_key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_key_hash")
        .count()
        .filter(n_salts > 1)
        .orderBy(desc("count"))
        .limit(max(_HOT_KEYS_PER_TASK * n_tasks, _MIN_HOT_KEYS))
    )
    salt_counts = hot_keys.select(
        "_key_hash", n_salts.cast("int").alias("_salts")
    ).toArrow()
    return df.sparkSession.createDataFrame(salt_counts) if len(salt_counts) else None


def _hash_key(key: str) -> Column:
    """Hash the key as a string, so that int and bigint join keys get the same hash."""
    return F.hash(col(key).cast("string"))
