"""Numerically stable column expressions for logits, margins and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    exp,
    forall,
    get,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from tonemill.functions.binding import computed_once


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def all_finite(values: Column) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite elements."""
    return (size(values) > 0) & forall(values, lambda x: x.isNotNull() & is_finite(x))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return _array_sum(zip_with(left, right, lambda x, y: x * y))


def normalised(weights: Column) -> Column:
    """Normalise an array of positive weights to sum to 1."""
    return computed_once(
        _array_sum(weights), lambda total: transform(weights, lambda w: w / total)
    )


def softmax(logits: Column) -> Column:
    """Convert an array of logits to class probabilities."""
    return computed_once(_shifted_exponentials(logits), normalised)


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score. Ties resolve to the lowest index."""
    return array_position(scores, array_max(scores)) - 1


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute the negative log-probability of class ``label`` from an array of logits."""
    logit_gap = array_max(logits) - get(logits, label.cast("int"))
    return logit_gap + log(_array_sum(_shifted_exponentials(logits)))


def binary_cross_entropy(margin: Column, label: Column) -> Column:
    """Compute two-class ``cross_entropy``, where ``margin`` is the second logit minus the first."""
    wrong_class_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def predicted_class(margin: Column) -> Column:
    """Return 1 if the margin is positive, otherwise 0."""
    return (margin > 0).cast("bigint")


def sigmoid_probability(
    margin: Column, slope: Column | float, offset: Column | float
) -> Column:
    """Compute the probability of class 1 using Platt scaling, where the slope is negative."""
    return 1 / (1 + exp(margin * slope + offset))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _shifted_exponentials(logits: Column) -> Column:
    """Exponentiate the logits, subtracting their maximum first to avoid overflow."""
    return computed_once(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )
