"""Parse job logs into metric points, time series and learning curves."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    regexp_extract,
    sort_array,
    stddev_samp,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from tonemill.functions.scores import finite_or_null
from tonemill.operators.repeats import drop_repeats
from tonemill.sources.scratch import materialize

# Metrics logged by the trainer, e.g. {'loss': 0.4667, 'epoch': 1.07}.
METRIC_NAMES = (
    "loss",
    "learning_rate",
    "eval_loss",
    "eval_accuracy",
    "eval_f1",
    "eval_precision",
    "eval_recall",
    "eval_runtime",
    "eval_samples_per_second",
    "epoch",
)
SERIES_KEY = ("job_id", "metric_name", "period_start")
SERIES_SCHEMA = "job_id bigint, metric_name string, period_start timestamp, value double, n_points bigint"
STEP_KEY = ("job_id", "step", "metric_name")

_LOG_LINE_COLUMNS = ("log_id", "job_id", "logged_at")
_NUMBER_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"
_DECIMAL = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
# Java regex flag that makes "." match every character except LF.
_UNIX_LINES_FLAG = "(?d)"
_MAX_EPOCH = 1_000_000


def metric_columns(logs: DataFrame, names: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Return deduplicated log rows that mention a named metric, with a nullable column per metric.

    A cheap substring check guards each regex, and values are parsed before deduplication so that
    no log text is shuffled. Supports batch and streaming DataFrames.
    """
    line = col("line")
    has_metric = {name: line.contains(f"'{name}': ") for name in names}
    raw_values = {
        name: when(is_present, regexp_extract(line, _metric_pattern(name), 1))
        for name, is_present in has_metric.items()
    }
    return (
        logs.filter(reduce(operator.or_, has_metric.values()))
        .select(
            *_LOG_LINE_COLUMNS,
            *(raw.try_cast("double").alias(name) for name, raw in raw_values.items()),
        )
        .transform(drop_repeats, "log_id")
        .withColumns({name: finite_or_null(col(name)) for name in names})
    )


def extract_metrics(logs: DataFrame, names: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Return a ``metric_name, value`` row per finite ``'name': number`` in deduplicated logs."""
    points = metric_columns(logs, names).unpivot(
        _LOG_LINE_COLUMNS, list(names), "metric_name", "value"
    )
    return points.filter(col("value").isNotNull())


def extract_custom_metrics(logs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Apply named regular expressions, exactly as given, to each distinct log line.

    Each match yields a row with ``captured``, the first capture group, and ``value``, which is null
    unless the captured text is a finite decimal number.
    """
    return (
        _extract_captures(logs, patterns, _LOG_LINE_COLUMNS)
        .distinct()
        .withColumn("value", _parse_captured_number())
    )


def step_points(
    logs: DataFrame, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract one ``value`` per job, ``step`` and metric from lines containing ``'step': number``.

    ``patterns`` defaults to the standard metrics. When streaming, the first value per key is kept.
    """
    step = regexp_extract("line", _metric_pattern("step"), 1).try_cast("int")
    patterns = (
        {name: _metric_pattern(name) for name in METRIC_NAMES}
        if patterns is None
        else patterns
    )
    captures = _extract_captures(
        logs.withColumn("step", step), patterns, ["job_id", "step"]
    )
    points = captures.select(
        *STEP_KEY, _parse_captured_number().alias("value")
    ).dropna()
    return drop_repeats(points, *STEP_KEY)


def filter_metrics(points: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter points or series to the named metrics."""
    return points.filter(col("metric_name").isin(*names))


def metric_series(points: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Compute mean ``value`` and ``n_points`` per job, metric and period, in any session time zone."""
    if period_seconds < 1:
        raise ValueError(
            f"the period must be at least a second, but is {period_seconds}"
        )
    micros = unix_micros("logged_at")
    period_start = timestamp_micros(
        micros - pmod(micros, lit(period_seconds * 1_000_000))
    )
    return (
        points.filter(col("value").isNotNull())
        .withColumn("period_start", period_start)
        .groupBy(*SERIES_KEY)
        .agg(avg("value").alias("value"), count("*").alias("n_points"))
    )


def last_logged(name: str) -> Column:
    """Return an aggregate for a metric's last non-null value, ordered by time, then ``log_id``."""
    return max_by(name, when(col(name).isNotNull(), struct("logged_at", "log_id")))


def final_metrics(logs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per job with the last value of each named metric."""
    last_values = [last_logged(name).alias(name) for name in names]
    return metric_columns(logs, names).groupBy("job_id").agg(*last_values)


def metric_summaries(logs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per job with each metric's count, min, max, avg, std and last value."""
    statistics = {
        "count": count,
        "min": F.min,
        "max": F.max,
        "avg": avg,
        "std": stddev_samp,
        "last": last_logged,
    }
    summaries = [
        statistic(name).alias(f"{name}_{suffix}")
        for name in names
        for suffix, statistic in statistics.items()
    ]
    return metric_columns(logs, names).groupBy("job_id").agg(*summaries)


def learning_curves(logs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each metric's last value per job and epoch. Fractional epochs are rounded up."""
    return (
        metric_columns(logs, ["epoch", *names])
        .filter(col("epoch").between(0, _MAX_EPOCH))
        .groupBy("job_id", ceil("epoch").alias("epoch"))
        .agg(*(last_logged(name).alias(name) for name in names))
    )


def job_results(logs: DataFrame) -> DataFrame:
    """Return ``job_id, file, name, value`` rows, with values formatted as text for results files.

    ``eval_results`` holds the last value of each evaluation metric, and ``train_results`` holds a
    list of the last loss in each epoch.
    """
    eval_names = [name for name in METRIC_NAMES if name.startswith("eval_")]
    metrics_df = materialize(metric_columns(logs, [*eval_names, "loss", "epoch"]))
    eval_results = (
        metrics_df.groupBy("job_id")
        .agg(*(last_logged(name).alias(name) for name in eval_names))
        .unpivot("job_id", eval_names, "name", "value")
        .filter(col("value").isNotNull())
        .selectExpr(
            "job_id", "'eval_results' AS file", "name", "string(value) AS value"
        )
    )
    # Unlike ceil, this returns a double, so even extremely large epochs sort correctly.
    epoch_ceil = expr("rint(epoch) + int(rint(epoch) < epoch)")
    losses_by_epoch = sort_array(collect_list(struct("epoch", "loss")))
    train_results = (
        metrics_df.dropna(subset=["loss", "epoch"])
        .groupBy("job_id", epoch_ceil.alias("epoch"))
        .agg(last_logged("loss").alias("loss"))
        .groupBy("job_id")
        .agg(to_json(losses_by_epoch["loss"]).alias("value"))
        .selectExpr("job_id", "'train_results' AS file", "'loss' AS name", "value")
    )
    return eval_results.unionByName(train_results)


def _metric_pattern(name: str) -> str:
    return rf"\Q'{name}': \E{_NUMBER_PATTERN}"


def _extract_captures(
    logs: DataFrame, patterns: Mapping[str, str], id_cols: Sequence[str]
) -> DataFrame:
    _validate_patterns(logs.sparkSession, patterns)
    line = col("line")
    regexes = [_UNIX_LINES_FLAG + pattern for pattern in patterns.values()]
    captures = [
        when(line.rlike(regex), regexp_extract(line, regex, 1)) for regex in regexes
    ]
    matches = explode(map_from_arrays(lit(list(patterns)), array(*captures)))
    return logs.select(*id_cols, matches.alias("metric_name", "captured")).dropna(
        subset=["captured"]
    )


def _parse_captured_number() -> Column:
    captured = col("captured")
    return when(captured.rlike(_DECIMAL), finite_or_null(captured.try_cast("double")))


def _validate_patterns(spark: SparkSession, patterns: Mapping[str, str]) -> None:
    """Validate the patterns with the Java regex engine Spark uses, before any data is read."""
    if not patterns:
        raise ValueError("no metric is defined")
    for name, pattern in patterns.items():
        try:
            compiled = spark._jvm.java.util.regex.Pattern.compile(pattern)
        except IllegalArgumentException as error:
            raise ValueError(
                f"the pattern of metric {name!r} is invalid: {error}"
            ) from error
        if compiled.matcher("").groupCount() == 0:
            raise ValueError(f"the pattern of metric {name!r} has no group to capture")
