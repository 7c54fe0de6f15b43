"""Window functions over groups that may be far too large for one task.

``Window.partitionBy(group)`` sends a whole group to a single task. This module first splits the
rows into range partitions, called *stripes*, so a large group spans many of them. Each function is
evaluated per stripe, then corrected using aggregates from the group's other stripes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from tonemill.sources.scratch import materialize

_STRIPE = "_stripe"
_GLOBAL_GROUP = "_one_group"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class StripedFunction:
    """A window function decomposed so that each stripe can be computed independently.

    ``within`` runs over the rows of one stripe, ``summary`` aggregates a stripe to one value,
    ``across`` runs over a group's summaries, and ``combine`` merges the two results.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> StripedFunction:
    """Compute the group's cumulative sum up to and including the current row."""
    return StripedFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def group_sum(value: Column) -> StripedFunction:
    """Compute the sum over all rows of the group."""
    return StripedFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local_sum, group_total: coalesce(group_total, local_sum),
    )


def running_max(value: Column) -> StripedFunction:
    """Compute the group's maximum non-null value up to and including the current row."""
    return StripedFunction(
        within=lambda window: F.max(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=F.max(value),
        across=lambda stripe_max, window: F.max(stripe_max).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=greatest,
    )


def lead(value: Column, order_col: Column) -> StripedFunction:
    """Get the next row's value, or null on the group's last row. ``value`` must be non-null."""
    return StripedFunction(
        within=lambda window: F.lead(value).over(window),
        summary=min_by(value, order_col),
        across=lambda first_value, window: F.lead(first_value).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class Stripes:
    """Rows in ascending order within each group, range-partitioned into task-sized stripes."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[Column | str]
    _several: bool

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> "Stripes":
        """Range-partition ``df`` into stripes. ``order_cols`` must be unique within each group.

        The stripes are materialized because each new plan would sample different range boundaries.
        """
        partitioned = df.repartitionByRange(*group_cols, *order_cols)
        materialized = materialize(
            partitioned.withColumns(
                {_STRIPE: spark_partition_id(), _GLOBAL_GROUP: lit(1)}
            )
        )
        n_stripes = len(materialized.inputFiles())
        if n_stripes > 1:
            # Hash partitioning by stripe ID would give some tasks several stripes and others none.
            materialized = materialized.repartitionById(n_stripes, _STRIPE)
        return cls(
            materialized, group_cols or [_GLOBAL_GROUP], order_cols, n_stripes > 1
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal columns."""
        return self._rows.drop(_STRIPE, _GLOBAL_GROUP)

    def with_columns(self, **functions: StripedFunction) -> "Stripes":
        """Add one column per function. Subsequent calls reuse the first call's shuffle."""
        stripe_window = Window.partitionBy(*self._by, _STRIPE).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: f.within(stripe_window) for name, f in functions.items()}
        )
        if not self._several:
            return replace(self, _rows=df)
        # Only groups that cross a stripe boundary need corrections: at most two rows per stripe.
        corrections = broadcast(self._corrections(functions))
        corrected_cols = {
            name: f.combine(col(name), col("_correction")[name])
            for name, f in functions.items()
        }
        join_condition = [
            col(key).eqNullSafe(col("_part")[key]) for key in (*self._by, _STRIPE)
        ]
        df = df.join(corrections, join_condition, "left")
        return replace(
            self, _rows=df.withColumns(corrected_cols).drop("_part", "_correction")
        )

    def _corrections(self, functions: dict[str, StripedFunction]) -> DataFrame:
        group_window = Window.partitionBy(*self._by).orderBy(_STRIPE)
        summaries = [f.summary.alias(name) for name, f in functions.items()]
        correction_cols = [
            f.across(col(name), group_window).alias(name)
            for name, f in functions.items()
        ]
        return (
            self._rows.groupBy(*self._by, _STRIPE)
            .agg(*summaries)
            .select(
                struct(*self._by, _STRIPE).alias("_part"),
                struct(*correction_cols).alias("_correction"),
                count("*")
                .over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
                .alias("n_stripes"),
            )
            .filter("n_stripes > 1")
            .drop("n_stripes")
        )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per group. ``order_cols`` must be unique within each group."""
    numbered = (
        Stripes.cut(df, group_cols, order_cols)
        .with_columns(**{output_col: running_sum(lit(1))})
        .rows
    )
    return numbered.withColumn(output_col, col(output_col) - 1)


def head(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int = 10,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank as ``place``.

    Up to the window group limit threshold, Spark applies the limit before the shuffle, so each task
    emits at most ``n`` rows per group. Above it, the rows are numbered in stripes.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if group_cols and n <= threshold:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_cols)
        )
        return df.withColumn("place", row_number).filter(col("place") <= n)
    top_n = with_row_number(df, group_cols, order_cols, "place").filter(
        col("place") < n
    )
    return top_n.withColumn("place", (col("place") + 1).cast("int"))


def last_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_cols``. Each task shuffles one row per group.

    Implemented as an aggregation, so it also supports streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*group_cols, *order_cols)]
    latest = df.groupBy(*group_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_last")
    )
    return latest.select(*group_cols, "_last.*").select(*df.columns)
