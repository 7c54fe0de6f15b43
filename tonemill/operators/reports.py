"""Build JSON evaluation reports, extract their metrics and apply quality gates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    struct,
    try_variant_get,
    when,
    zeroifnull,
)

from tonemill.functions.json_text import (
    DOCUMENT_PATH,
    integer_at,
    is_object,
    number_at,
    parse_json_document,
)
from tonemill.operators import metrics
from tonemill.operators.metrics import CONFUSION_CELLS, MACRO_AVERAGE, WEIGHTED_AVERAGE

# Field names in a binary classification report.
ROOT = "binary_classification_metrics"
REPORT_METRICS = ("accuracy", "roc_auc", "f1", "recall", "precision")
ROC_CURVE = "receiver_operating_characteristic_curve"
PR_CURVE = "precision_recall_curve"
# Maps each curve array in a report to its source curve and axis.
CURVE_LISTS = {
    "false_positive_rates": ("roc", "x"),
    "true_positive_rates": ("roc", "y"),
    "precisions": ("pr", "y"),
    "recalls": ("pr", "x"),
}

ACCURACY_PATH = f"{ROOT}.accuracy.value"
MAX_CURVE_POINTS = 200

BINARY_REPORT_SCHEMA = f"""{ROOT} struct<
    confusion_matrix: map<string, map<string, bigint>>,
    {", ".join(f"{name}: struct<value: double, standard_deviation: string>" for name in REPORT_METRICS)},
    {ROC_CURVE}: struct<false_positive_rates: array<double>, true_positive_rates: array<double>>,
    {PR_CURVE}: struct<precisions: array<double>, recalls: array<double>>>"""


def binary_report(
    points: DataFrame,
    by: Sequence[str] = (),
    cutoff: float = 0.0,
    max_points: int = MAX_CURVE_POINTS,
) -> DataFrame:
    """Build one nested report per group from the output of ``curves.curve_points``.

    Margins above ``cutoff`` predict class 1. The confusion matrix is keyed by predicted class
    first. To bound the report size, longer curves are downsampled to ``max_points`` evenly spaced
    points, including both endpoints. Curves are empty for groups missing either label.
    """
    if max_points < 2:
        raise ValueError("a curve needs room for both of its ends")

    def count_cell(actual: int, predicted: int) -> Column:
        in_cell = (col("margin") > cutoff) == bool(predicted)
        return zeroifnull(
            F.sum(when(in_cell, col("positives" if actual else "negatives")))
        )

    counts = [count_cell(*cell).alias(name) for name, cell in CONFUSION_CELLS.items()]
    curves = [
        _downsample_curve(col(curve), max_points).alias(curve)
        for curve in ("roc", "pr")
    ]
    return (
        points.groupBy(*by)
        .agg(*counts, *curves)
        .select(*by, _report_struct().alias(ROOT))
    )


def flatten_binary_report(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten nested reports into one column per confusion count, metric and curve array."""
    report = col(ROOT)
    counts = [
        report["confusion_matrix"][str(predicted)][str(actual)].alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    metric_names = (*metrics.default_metrics(), "roc_auc")
    metric_cols = [report[name]["value"].alias(name) for name in metric_names]
    return reports.select(
        *by, *counts, *metric_cols, f"{ROOT}.{ROC_CURVE}.*", f"{ROOT}.{PR_CURVE}.*"
    )


def extract_binary_metrics(report: Mapping) -> dict:
    """Return the confusion counts and the five metrics from a parsed binary report."""
    matrix = report[ROOT]["confusion_matrix"]
    counts = {
        name: matrix[str(predicted)][str(actual)]
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return counts | {name: report[ROOT][name]["value"] for name in REPORT_METRICS}


def curve_lists(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the four curve arrays as ``metric, point, value`` rows, without downsampling."""

    def build_entries(name: str, curve: str, axis: str) -> Column:
        return expr(
            f"transform({curve}, p -> struct('{name}' AS metric, p.point, p.{axis} AS value))"
        )

    arrays = [build_entries(name, *source) for name, source in CURVE_LISTS.items()]
    return points.select(*by, inline(concat(*arrays)))


def per_class_report(entries: Sequence[Mapping]) -> dict:
    """Nest the rows of one ``metrics.classification_report``, adding accuracy and ROC AUC."""
    report = {
        row["entry"]: {
            "precision": row["precision"],
            "recall": row["recall"],
            "f1-score": row["f1"],
            "support": row["support"],
        }
        for row in sorted(entries, key=lambda row: row["entry"])
    }
    if report:
        has_both_labels = all(
            report.get(label, {}).get("support") for label in ("0", "1")
        )
        report["accuracy"] = report[WEIGHTED_AVERAGE]["recall"]
        report["roc_auc"] = report[MACRO_AVERAGE]["recall"] if has_both_labels else None
    return report


def flatten_per_class_report(reports: DataFrame) -> DataFrame:
    """Flatten each report ``body`` into one row per class or average, with the overall metrics."""
    report, entry = col("report"), col("figures")
    fields = explode(try_variant_get(report, DOCUMENT_PATH, "map<string, variant>"))
    return (
        reports.select(_parse_report(col("body")).alias("report"))
        .select(report, fields.alias("entry", "figures"))
        .filter(is_object(entry, "$"))
        .select(
            "entry",
            number_at(entry, "$.precision").alias("precision"),
            number_at(entry, "$.recall").alias("recall"),
            number_at(entry, "$.f1-score").alias("f1"),
            integer_at(entry, "$.support").alias("support"),
            number_at(report, f"{DOCUMENT_PATH}.accuracy").alias("accuracy"),
            number_at(report, f"{DOCUMENT_PATH}.roc_auc").alias("roc_auc"),
        )
    )


def extract_report_metrics(reports: DataFrame) -> DataFrame:
    """Extract one row of metrics per ``job_id`` from either layout, keeping unreadable reports."""
    report, layout = col("report"), col("layout")
    binary_path = f"{DOCUMENT_PATH}.{ROOT}"
    class_1_path = f"{DOCUMENT_PATH}.1"
    per_class_paths = {
        "accuracy": f"{DOCUMENT_PATH}.accuracy",
        "roc_auc": f"{DOCUMENT_PATH}.roc_auc",
        "f1": f"{class_1_path}.f1-score",
        "precision": f"{class_1_path}.precision",
        "recall": f"{class_1_path}.recall",
    }
    metric_cols = [
        when(layout == "binary", number_at(report, f"{binary_path}.{name}.value"))
        .when(layout == "per_class", number_at(report, path))
        .alias(name)
        for name, path in per_class_paths.items()
    ]
    counts = [
        integer_at(
            report, f"{binary_path}.confusion_matrix.{predicted}.{actual}"
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    detected_layout = (
        when(is_object(report, binary_path), "binary")
        .when(is_object(report, class_1_path), "per_class")
        .otherwise("unreadable")
    )
    return (
        reports.select("job_id", _parse_report(col("body")).alias("report"))
        .withColumn("layout", detected_layout)
        .select("job_id", layout, *metric_cols, *counts)
        .distinct()
    )


def reported_value(body: Column, json_path: str = ACCURACY_PATH) -> Column:
    """Extract the finite number at a dotted path; null if absent or the report is unreadable."""
    return number_at(_parse_report(body), f"{DOCUMENT_PATH}.{json_path}")


def reported_accuracies(reports: DataFrame) -> DataFrame:
    """Return one row per ``job_id`` with its nullable ``reported_accuracy``."""
    accuracy = reported_value(col("body")).alias("reported_accuracy")
    return reports.select("job_id", accuracy).dropDuplicates(["job_id"])


def quality_gate(
    reports: DataFrame, thresholds: Mapping[str, float], json_path: str = ACCURACY_PATH
) -> DataFrame:
    """Return one row per ``gate`` and report whose ``value`` is at least that gate's threshold."""
    gates = map_from_arrays(
        lit(list(thresholds)), lit([float(t) for t in thresholds.values()])
    )
    return (
        reports.withColumn("value", reported_value(col("body"), json_path))
        .dropDuplicates(["job_id"])
        .select(explode(gates).alias("gate", "minimum"), "*")
        .filter("value >= minimum")
        .drop("minimum")
    )


def _parse_report(body: Column) -> Column:
    return parse_json_document(body, allow_nan=True)


def _downsample_curve(points: Column, max_points: int) -> Column:
    """Collect points at indices ``i * last_index // intervals``, ``i`` from 0 to ``intervals``."""
    intervals = max_points - 1

    def is_sampled(point: Column) -> Column:
        last_index = point["n_points"] - 1
        return pmod(-point["point"] * intervals, last_index) < intervals

    sampled = F.filter(points, is_sampled)
    return sort_array(flatten(collect_list(when(size(sampled) > 0, sampled))))


def _report_struct() -> Column:
    """Build the report struct from a row's confusion counts and downsampled curves."""
    values = metrics.default_metrics() | {"roc_auc": metrics.roc_auc()}
    metric_cols = [
        struct(
            values[name].alias("value"), lit("NaN").alias("standard_deviation")
        ).alias(name)
        for name in REPORT_METRICS
    ]
    has_both_labels = values["roc_auc"].isNotNull()

    def build_curve_struct(curve_name: str) -> Column:
        return struct(
            *(
                when(has_both_labels, col(curve)[axis]).otherwise(array()).alias(name)
                for name, (curve, axis) in CURVE_LISTS.items()
                if curve == curve_name
            )
        )

    matrix = expr("map('0', map('0', tn, '1', fn), '1', map('0', fp, '1', tp))")
    return struct(
        matrix.alias("confusion_matrix"),
        *metric_cols,
        build_curve_struct("roc").alias(ROC_CURVE),
        build_curve_struct("pr").alias(PR_CURVE),
    )
