"""Exact ROC and precision-recall curves, for many groups at once and groups of any size.

Input rows have a ``label`` of 0 or 1 and a ``margin``, which may be any ranking score. Every
distinct margin is a threshold, and rows at or above it are predicted positive. Rows are aggregated
per threshold before sorting, and cumulative counts are computed over range partitions (stripes).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, when

from tonemill.operators.ordering import Stripes, lead, group_sum, running_sum


def roc_curve(
    scored: DataFrame, by: Sequence[str] = (), drop_redundant: bool = True
) -> DataFrame:
    """Return ``point, threshold, fpr, tpr`` rows by descending threshold, starting at the origin.

    An interior point is redundant if the steps before and after it are equal. A rate is null for
    the whole group if the group has no rows with the corresponding label.
    """
    points = curve_points(scored, by, drop_redundant=drop_redundant).select(
        *by, inline("roc")
    )
    return points.select(*by, "point", "threshold", expr("x AS fpr"), expr("y AS tpr"))


def pr_curve(
    scored: DataFrame, by: Sequence[str] = (), stop_at_full_recall: bool = True
) -> DataFrame:
    """Return ``point, threshold, precision, recall`` rows by ascending threshold.

    The curve ends at precision 1 and recall 0. Groups without positives produce no rows.
    """
    thresholds = curve_points(scored, by, stop_at_full_recall=stop_at_full_recall)
    points = thresholds.select(*by, inline("pr"))
    return points.select(
        *by, "point", "threshold", expr("y AS precision"), expr("x AS recall")
    )


def score_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC ``auc``: the probability that a positive outranks a negative, ties counting half.

    Counting the positives ranked above each negative avoids a pairwise join.
    """
    ranked = (
        _striped_threshold_counts(scored, by)
        .with_columns(hits=running_sum(col("positives")))
        .rows
    )
    totals = ranked.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        expr("sum(negatives * (hits - positives / 2)) AS wins"),
    )
    auc = expr("try_divide(wins, double(n_positive) * n_negative)")
    return totals.select(*by, "n_positive", "n_negative", auc.alias("auc"))


def curve_points(
    scored: DataFrame,
    by: Sequence[str] = (),
    drop_redundant: bool = True,
    stop_at_full_recall: bool = True,
) -> DataFrame:
    """Return one row per group and ``margin``, with its ROC and precision-recall points.

    ``positives`` and ``negatives`` count the rows with this margin. ``roc`` and ``pr`` are arrays
    of up to two ``point, n_points, threshold, x, y`` structs each. Spark prunes the computation
    for a curve that the caller does not select.
    """
    positives = col("positives")
    negatives = col("negatives")
    counts = _striped_threshold_counts(scored, by).with_columns(
        hits=running_sum(positives),
        false_alarms=running_sum(negatives),
        n_positive=group_sum(positives),
        n_negative=group_sum(negatives),
        next_positives=lead(positives, -col("margin")),
        next_negatives=lead(negatives, -col("margin")),
    )

    is_highest = expr("hits = positives AND false_alarms = negatives")
    is_redundant = expr("positives <=> next_positives AND negatives <=> next_negatives")
    on_roc = is_highest | ~is_redundant if drop_redundant else lit(True)
    on_pr = expr(
        "hits - positives < n_positive" if stop_at_full_recall else "n_positive > 0"
    )
    ranked = counts.with_columns(
        roc_rank=running_sum(on_roc.cast("int")),
        roc_size=group_sum(on_roc.cast("int")),
        pr_rank=running_sum(on_pr.cast("int")),
        pr_size=group_sum(on_pr.cast("int")),
    ).rows

    fpr = "try_divide(false_alarms, n_negative)"
    tpr = "try_divide(hits, n_positive)"
    roc_point = _point("roc_rank", "roc_size", "margin", fpr, tpr)
    roc_origin = _point("0L", "roc_size", "NULL", f"0 * {fpr}", f"0 * {tpr}")
    pr_point = _point(
        "pr_size - pr_rank", "pr_size", "margin", tpr, "hits / (hits + false_alarms)"
    )
    pr_end = _point("pr_size", "pr_size", "NULL", "0D", "1D")

    def build_points(on_curve: Column, point: Column, endpoint: Column) -> Column:
        """Return a threshold's points. The highest adds the no-predicted-positives endpoint."""
        count = when(~on_curve, 0).when(is_highest, 2).otherwise(1)
        return F.slice(array(point, endpoint), 1, count)

    return ranked.select(
        *by,
        "margin",
        positives,
        negatives,
        build_points(on_roc, roc_point, roc_origin).alias("roc"),
        build_points(on_pr, pr_point, pr_end).alias("pr"),
    )


def _striped_threshold_counts(scored: DataFrame, by: Sequence[str]) -> Stripes:
    counts = scored.groupBy(*by, "margin").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    return Stripes.cut(counts, by, [-col("margin")])


def _point(index: str, n_thresholds: str, threshold: str, x: str, y: str) -> Column:
    return expr(
        f"struct({index} AS point, {n_thresholds} + 1 AS n_points, "
        f"double({threshold}) AS threshold, {x} AS x, {y} AS y)"
    )
