"""Approximate ROC metrics from bounded-size sketches, for test sets too large to rank.

Each label's margins are summarised as 400 equally weighted quantiles using Spark's mergeable
quantile sketch (Greenwald and Khanna, 2001). The CDF error is at most 1/800 + 1/2,000 = 0.00175,
regardless of margin scale or ties. The same bound applies to each rate. AUC depends on both
labels, so its error is at most 0.0035.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    when,
)

from tonemill.functions.arrays import from_matrix, to_matrix

_NUM_QUANTILES = 400
_SKETCH_ACCURACY = 2_000


def approx_score_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact label counts and approximate ROC AUC (null if a label is absent) per group."""

    @arrow_udf("double")
    def compute_auc(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        is_valid = pc.and_(positives.is_valid(), negatives.is_valid())
        aucs = _pairwise_auc(positives.filter(is_valid), negatives.filter(is_valid))
        return pc.replace_with_mask(
            pa.nulls(len(is_valid), pa.float64()), is_valid, pa.array(aucs)
        )

    auc = compute_auc("positives", "negatives").alias("auc")
    return _summarize_scores(scored, by).select(*by, "n_positive", "n_negative", auc)


def approx_roc_curve(
    scored: DataFrame, by: Sequence[str] = (), step_percent: int = 5
) -> DataFrame:
    """Estimate the maximum ``tpr`` on a shared ``fpr_percent`` grid per group with both labels."""
    grid = np.arange(0, 101, step_percent)

    @arrow_udf("array<double>")
    def compute_tpr(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        return from_matrix(_true_positive_rates(positives, negatives, grid))

    curves = (
        _summarize_scores(scored, by)
        .filter("n_positive > 0 AND n_negative > 0")
        .select(
            *by, posexplode(compute_tpr("positives", "negatives")).alias("step", "tpr")
        )
    )
    return curves.select(*by, (col("step") * step_percent).alias("fpr_percent"), "tpr")


def _summarize_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    midpoints = ", ".join(
        f"{(i + 0.5) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES)
    )

    def estimate_quantiles(label: int) -> Column:
        # Replace NaN with infinity: Spark ranks NaN highest, but NumPy sorts it outside its group.
        margin = when(col("label") == label, nanvl("margin", lit(np.inf)))
        return percentile_approx(margin, expr(f"array({midpoints})"), _SKETCH_ACCURACY)

    return scored.groupBy(*by).agg(
        expr("count_if(label = 1) AS n_positive"),
        expr("count_if(label = 0) AS n_negative"),
        estimate_quantiles(1).alias("positives"),
        estimate_quantiles(0).alias("negatives"),
    )


class _RunLengthQuantiles:
    """Run-length encoded quantiles for a batch of groups.

    A group has at most as many runs as rows, so small groups are cheap to search.
    """

    def __init__(self, quantiles: pa.ListArray) -> None:
        values = quantiles.flatten().to_numpy()
        is_run_start = np.ones(len(values), bool)
        is_run_start[1:] = values[1:] != values[:-1]
        is_run_start[::_NUM_QUANTILES] = True
        run_starts = np.flatnonzero(is_run_start)
        self.groups = run_starts // _NUM_QUANTILES
        self.values = values[run_starts]
        self.bounds = np.append(run_starts, len(values))

    def count_below(
        self, groups: np.ndarray, cutoffs: np.ndarray, inclusive: bool
    ) -> np.ndarray:
        """Count each group's quantiles below each cutoff, including ties if ``inclusive``."""
        run_keys = _sort_keys(self.groups, self.values)
        query_keys = _sort_keys(groups, cutoffs)
        indices = run_keys.searchsorted(query_keys, "right" if inclusive else "left")
        return self.bounds[indices] - groups * _NUM_QUANTILES


def _sort_keys(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (group, value) sort keys as complex numbers, which NumPy sorts by real part first."""
    keys = np.empty(values.shape, complex)
    keys.real, keys.imag = groups, values
    return keys


def _pairwise_auc(positives: pa.ListArray, negatives: pa.ListArray) -> np.ndarray:
    """Compute AUC per group as the fraction of pairs in which the positive scores higher.

    Tied pairs count as 0.5.
    """
    pos = _RunLengthQuantiles(positives)
    neg = _RunLengthQuantiles(negatives)
    counts = sum(
        neg.count_below(pos.groups, pos.values, inclusive)
        for inclusive in (False, True)
    )
    totals = np.bincount(pos.groups, counts * np.diff(pos.bounds), len(positives))
    return totals / (2 * _NUM_QUANTILES**2)


def _true_positive_rates(
    positives: pa.ListArray, negatives: pa.ListArray, fpr_percents: np.ndarray
) -> np.ndarray:
    """Compute the fraction of positives above the highest true negative, per group and FPR."""
    tn_counts = _NUM_QUANTILES - fpr_percents * _NUM_QUANTILES // 100
    groups = np.arange(len(negatives))[:, None]
    cutoffs = to_matrix(negatives)[:, tn_counts - 1]
    fn_counts = _RunLengthQuantiles(positives).count_below(
        groups, cutoffs, inclusive=True
    )
    return 1 - np.where(tn_counts > 0, fn_counts, 0) / _NUM_QUANTILES
