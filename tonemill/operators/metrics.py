"""Classification metrics for many models or slices in one pass.

Rows are first aggregated into additive counts and sums, and every metric is a column expression
over those. With partial aggregation, a group of any size shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    exp,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from tonemill.functions import scores
from tonemill.functions.scores import safe_divide
from tonemill.operators.repeats import drop_repeats
from tonemill.sources.scratch import materialize

# The cells of the binary confusion matrix, as (actual, predicted) with class 1 positive.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"


def valid_outputs(outputs: DataFrame) -> DataFrame:
    """Return the valid, deduplicated binary classification outputs of evaluation jobs.

    Keeps rows with label 0 or 1 and exactly two finite logits, and replaces the logits with their
    ``margin`` (second minus first) and the ``prediction``. Supports batch and streaming DataFrames.
    """
    neg_logit = get("logits", 0)
    pos_logit = get("logits", 1)
    is_binary = col("label").isin(0, 1) & (size("logits") == 2)
    return (
        outputs.filter(
            is_binary & scores.is_finite(neg_logit) & scores.is_finite(pos_logit)
        )
        .select("job_id", "review_id", "label", (pos_logit - neg_logit).alias("margin"))
        .transform(drop_repeats, "job_id", "review_id")
        .withColumn("prediction", scores.predicted_class(col("margin")))
    )


def tally(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the ``tn, fp, fn, tp`` counts and the total of each ``sums`` expression per group."""
    counts = [_count_cell(*cell).alias(name) for name, cell in CONFUSION_CELLS.items()]
    totals = [F.sum(expr).alias(name) for name, expr in (sums or {}).items()]
    return predictions.groupBy(*group_cols).agg(*counts, *totals)


def confusion_counts_with_loss(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per group, plus the margins' mean cross-entropy as ``loss``."""
    loss = scores.binary_cross_entropy(col("margin"), col("label"))
    return tally(predictions, group_cols, {"loss": loss}).withColumn(
        "loss", safe_divide(col("loss"), n_rows())
    )


def n_rows() -> Column:
    """Return the row count as the sum of the confusion counts."""
    return F.expr("tn + fp + fn + tp")


def accuracy() -> Column:
    """Return the fraction of rows predicted correctly."""
    return safe_divide(F.expr("tn + tp"), n_rows())


def precision() -> Column:
    """Return the fraction of predicted positives that are true positives."""
    return safe_divide(col("tp"), F.expr("tp + fp"))


def recall() -> Column:
    """Return the fraction of actual positives that are predicted positive."""
    return safe_divide(col("tp"), F.expr("tp + fn"))


def f1() -> Column:
    """Return the harmonic mean of precision and recall."""
    return safe_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))


def roc_auc() -> Column:
    """Return the ROC AUC of hard predictions (mean per-class recall); null if a label is absent."""
    return F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")


def default_metrics() -> dict[str, Column]:
    """Return the metrics reported when none are specified."""
    return {
        "accuracy": accuracy(),
        "precision": precision(),
        "recall": recall(),
        "f1": f1(),
    }


def compute_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    metrics: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each group's row count ``n`` and named metrics from ``label`` and ``prediction``.

    A metric is an expression over ``tn``, ``fp``, ``fn``, ``tp`` and the names in ``sums``, which
    are totals of arbitrary row-level expressions.
    """
    return _evaluate(tally(predictions, group_cols, sums), group_cols, metrics)


def sliced_metrics(
    predictions: DataFrame,
    attributes: DataFrame,
    key: str,
    slice_cols: Sequence[str],
    metrics: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute metrics grouped by columns of ``attributes``, a table with one row per ``key``.

    Predictions are pre-aggregated by key, so the join is one-to-one however often an example was
    scored. Examples without attributes, or with a null in any slice column, are excluded.
    """
    counts_by_key = tally(predictions, [key], sums)
    totals = [F.sum(name).alias(name) for name in counts_by_key.columns if name != key]
    joined = counts_by_key.join(attributes.select(key, *slice_cols).dropna(), key)
    return _evaluate(joined.groupBy(*slice_cols).agg(*totals), slice_cols, metrics)


def confusion_matrix(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Return one ``actual, predicted, n`` row per group and class pair, including zero counts."""
    cells = [
        struct(
            lit(actual).cast("bigint").alias("actual"),
            lit(predicted).cast("bigint").alias("predicted"),
            _count_cell(actual, predicted).alias("n"),
        )
        for actual in classes
        for predicted in classes
    ]
    matrices = predictions.groupBy(*group_cols).agg(array(*cells).alias("cells"))
    return matrices.select(*group_cols, inline("cells"))


def classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per group and class, with macro and weighted averages.

    Supports any number of classes. A class is included if it occurs as a label or a prediction.
    """
    is_correct = col("label") == col("prediction")
    class_counts = (
        predictions.select(
            *group_cols,
            is_correct.alias("right"),
            posexplode(array("label", "prediction")).alias("role", "class"),
        )
        .groupBy(*group_cols, "class")
        .agg(
            F.expr("count_if(role = 0 AND right) AS tp"),
            F.expr("count_if(role = 0 AND NOT right) AS fn"),
            F.expr("count_if(role = 1 AND NOT right) AS fp"),
        )
    )
    support = F.expr("tp + fn")
    weights = create_map(
        *(col("class").cast("string"), lit(1)),
        *(lit(MACRO_AVERAGE), lit(1)),
        *(lit(WEIGHTED_AVERAGE), support),
    )
    metrics = {"precision": precision(), "recall": recall(), "f1": f1()}
    means = [
        safe_divide(F.sum(metric * col("weight")), F.sum("weight")).alias(name)
        for name, metric in metrics.items()
    ]
    entries = class_counts.select("*", explode(weights).alias("entry", "weight"))
    return entries.groupBy(*group_cols, "entry").agg(
        *means, F.sum(support).alias("support")
    )


def softmax_scores(outputs: DataFrame) -> DataFrame:
    """Replace finite ``logits`` with ``probabilities``, class 1's ``score`` and ``prediction``."""
    logits = col("logits")
    return (
        outputs.filter(scores.all_finite(logits))
        .withColumn("probabilities", scores.softmax(logits))
        .withColumns(
            {"score": get("probabilities", 1), "prediction": scores.argmax(logits)}
        )
        .drop("logits")
    )


def global_softmax_scores(df: DataFrame, probability_col: str) -> DataFrame:
    """Add a ranking ``score``: a softmax of class probabilities over all rows and both classes."""
    materialized = materialize(df)
    pos_prob = col(probability_col)
    denominator = materialized.select(F.sum(exp(pos_prob) + exp(1 - pos_prob))).scalar()
    return materialized.withColumn("score", exp(pos_prob) / denominator)


def _count_cell(actual: int, predicted: int) -> Column:
    return count_if(F.expr(f"label = {actual:d} AND prediction = {predicted:d}"))


def _evaluate(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Mapping[str, Column] | None,
) -> DataFrame:
    selected_metrics = default_metrics() if metrics is None else metrics
    metric_cols = [metric.alias(name) for name, metric in selected_metrics.items()]
    return counts_df.select(*group_cols, n_rows().alias("n"), *metric_cols)
