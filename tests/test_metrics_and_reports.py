import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, randn

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import timestamp_at, frame
from tonemill.functions import scores
from tonemill.operators import curves, metrics, reports, sketches

LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.3, 0.2, 0.1, 0.05]


def create_predictions_df(spark, jobs, cutoff=0.0):
    rows = [
        (job, int(label), float(margin), int(margin > cutoff))
        for job, (labels, margins) in jobs.items()
        for label, margin in zip(labels, margins)
    ]
    return frame(
        spark, "job string, label bigint, margin double, prediction bigint", rows
    )


@pytest.fixture
def worked_example(spark):
    return create_predictions_df(spark, {"only": (LABELS, SCORES)}, cutoff=0.5)


@pytest.fixture(scope="module")
def awkward_jobs():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=3000)
    signal = labels + rng.normal(size=3000)
    return {
        "hot": (labels, signal),
        "tied": (labels[:500], signal[:500].round()),
        "close": (labels[:500], 2000 + 1e-9 * signal[:500]),
        "constant": (labels[:50], np.zeros(50)),
        "rare": (np.arange(300) == 17, signal[:300]),
        "reversed": ([0, 1], [2000, -2000]),
        "zeros": ([0, 1, 1], [0.0, -0.0, 1.0]),
    }


def test_binary_report_matches_worked_example(worked_example):
    report_df = reports.binary_report(curves.curve_points(worked_example), cutoff=0.5)
    report = report_df.first().asDict(recursive=True)[reports.ROOT]
    assert report["confusion_matrix"] == {"0": {"0": 4, "1": 1}, "1": {"0": 2, "1": 3}}
    assert report["accuracy"] == {"value": 0.7, "standard_deviation": "NaN"}
    expected = (
        *(4, 2, 1, 3, 0.7, 0.6, 0.75, 2 / 3, 17 / 24),
        [0.0, 0.0, 0.0, 1 / 6, 1 / 3, 1 / 3, 1.0],
        [0.0, 1 / 4, 1 / 2, 3 / 4, 3 / 4, 1.0, 1.0],
        [2 / 3, 3 / 5, 3 / 4, 1.0, 1.0, 1.0],
        [1.0, 3 / 4, 3 / 4, 1 / 2, 1 / 4, 0.0],
    )
    assert_same_rows(reports.flatten_binary_report(report_df), [expected])
    assert_same_rows(curves.score_auc(worked_example), [(4, 6, 43 / 48)])


def test_classification_report_matches_worked_example(worked_example):
    expected = [
        ("0", 0.8, 2 / 3, 8 / 11, 6),
        ("1", 0.6, 0.75, 2 / 3, 4),
        ("macro avg", 0.7, 17 / 24, 23 / 33, 10),
        ("weighted avg", 0.72, 0.7, 116 / 165, 10),
    ]
    assert_same_rows(metrics.classification_report(worked_example), expected)


def test_curves_can_keep_every_threshold(worked_example):
    assert curves.roc_curve(worked_example, drop_redundant=False).count() == 10
    assert curves.pr_curve(worked_example, stop_at_full_recall=False).count() == 10


def test_custom_metric_can_sum_any_expression(worked_example):
    result_df = metrics.compute_metrics(
        worked_example,
        metrics={"brier": col("squared") / metrics.n_rows()},
        sums={"squared": expr("pow(margin - label, 2)")},
    )
    assert_same_rows(
        result_df, [(10, float(np.mean((np.array(SCORES) - LABELS) ** 2)))]
    )


def test_multiclass_confusion_matrix_and_report(spark):
    predictions_df = frame(spark, "label int, prediction int", [(0, 0), (0, 2), (1, 0)])
    matrix_df = metrics.confusion_matrix(predictions_df, classes=range(3))
    assert [n for _, _, n in collect_rows(matrix_df)] == [1, 0, 1, 1, 0, 0, 0, 0, 0]
    assert_same_rows(
        metrics.classification_report(predictions_df).select(
            "entry", "recall", "support"
        ),
        [("0", 0.5, 2), ("1", 0.0, 1), ("2", 0.0, 0)]
        + [("macro avg", 1 / 6, 3), ("weighted avg", 1 / 3, 3)],
    )


@pytest.mark.parametrize("max_points", [2, 50, 10_000])
def test_report_curves_match_brute_force_across_partitions(
    spark, like_a_cluster, awkward_jobs, max_points
):
    def downsample(values):
        indices = {i * (len(values) - 1) // (max_points - 1) for i in range(max_points)}
        return [values[index] for index in sorted(indices)]

    points = curves.curve_points(create_predictions_df(spark, awkward_jobs), ["job"])
    report_df = reports.binary_report(points, ["job"], max_points=max_points)
    actual_df = reports.flatten_binary_report(report_df, ["job"]).select(
        "job", *reports.CURVE_LISTS
    )
    expected = [
        (job, *map(downsample, plain.compute_curves(*columns).values()))
        for job, columns in awkward_jobs.items()
    ]
    assert_same_rows(actual_df, expected)


def test_exact_and_approx_auc_match_pairwise_auc(spark, like_a_cluster, awkward_jobs):
    predictions_df = create_predictions_df(spark, awkward_jobs)
    expected = [
        (job, plain.pairwise_auc(*columns)) for job, columns in awkward_jobs.items()
    ]
    assert_same_rows(
        curves.score_auc(predictions_df, ["job"]).select("job", "auc"), expected
    )
    approx_df = sketches.approx_score_auc(predictions_df, ["job"]).select("job", "auc")
    assert_same_rows(approx_df, expected, tolerance=0.0035)


def test_approx_roc_curve_is_close_to_exact(spark, like_a_cluster, awkward_jobs):
    actual = sorted(
        collect_rows(
            sketches.approx_roc_curve(
                create_predictions_df(spark, awkward_jobs), ["job"]
            )
        )
    )
    for job, columns in awkward_jobs.items():
        assert plain.is_near_roc_curve(
            [tpr for name, _, tpr in actual if name == job], *columns
        )


def test_approx_auc_stays_accurate_when_merging_many_sketches(spark):
    margin = (col("id") % 2 + randn(1) + col("id") / 1e5).alias("margin")
    predictions_df = spark.range(400_000, numPartitions=40).select(
        expr("id % 2 AS label"), margin
    )
    expected = collect_rows(curves.score_auc(predictions_df))
    assert_same_rows(
        sketches.approx_score_auc(predictions_df), expected, tolerance=0.0035
    )


def test_approx_auc_isolates_groups_within_a_batch(spark):
    inf = float("inf")
    jobs = {
        "tied": ([0, 1], [1.0, 1.0]),
        "tied_too": ([0, 1], [1.0, 1.0]),
        "one_label": ([1], [1.0]),
        "right": ([0, 1], [-inf, inf]),
        "wrong": ([0, 1], [float("nan"), 1.0]),
    }
    rows = [(job, *row) for job, columns in jobs.items() for row in zip(*columns)]
    predictions_df = frame(
        spark, "job string, label bigint, margin double", rows
    ).coalesce(1)
    expected = zip(jobs, [0.5, 0.5, None, 1.0, 0.0])
    assert_same_rows(
        sketches.approx_score_auc(predictions_df, ["job"]).select("job", "auc"),
        [*expected],
    )
    ungrouped_df = sketches.approx_score_auc(predictions_df.filter("job = 'one_label'"))
    assert_same_rows(ungrouped_df, [(1, 0, None)])


def test_metrics_and_curves_handle_single_class_groups(spark):
    predictions_df = create_predictions_df(
        spark, {"zeros": ([0, 0], [-1, -1]), "ones": ([1], [2])}
    )
    metric_exprs = {"precision": metrics.precision(), "roc_auc": metrics.roc_auc()}
    assert_same_rows(
        metrics.compute_metrics(predictions_df, ["job"], metric_exprs),
        [("zeros", 2, 0.0, None), ("ones", 1, 1.0, None)],
    )
    assert_same_rows(
        curves.roc_curve(predictions_df, ["job"]),
        [("zeros", 0, None, 0.0, None), ("zeros", 1, -1.0, 1.0, None)]
        + [("ones", 0, None, None, 0.0), ("ones", 1, 2.0, None, 1.0)],
    )
    assert_same_rows(
        curves.pr_curve(predictions_df, ["job"]),
        [("ones", 0, 2.0, 1.0, 1.0), ("ones", 1, None, 1.0, 0.0)],
    )
    assert sketches.approx_roc_curve(predictions_df, ["job"]).isEmpty()


def test_binary_report_handles_empty_input(worked_example):
    report_df = reports.binary_report(
        curves.curve_points(worked_example.filter("label = 7"))
    )
    expected = (0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, None, [], [], [], [])
    assert_same_rows(reports.flatten_binary_report(report_df), [expected])


def test_valid_outputs_keeps_only_distinct_finite_binary_rows(spark):
    invalid_logits = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(1, i, 0, logits) for i, logits in enumerate(invalid_logits)]
    rows += [(1, 20, None, [0.0, 1.0]), (1, 21, 2, [0.0, 1.0]), (1, 23, 1, [3.0, 3.0])]
    rows += [(1, 22, 0, [-1e3, 1e3])] * 3
    valid_df = metrics.valid_outputs(frame(spark, "eval_outputs", rows))
    assert_same_rows(
        metrics.confusion_counts_with_loss(valid_df),
        [(0, 1, 1, 0, (2000 + math.log(2)) / 2)],
    )


def test_extreme_and_tied_logits(spark):
    outputs_df = frame(
        spark, "logits array<double>", zip([[1e3, -1e3, 1e3], [-5.0], [], [None]])
    )
    expected = [([0.5, 0.0, 0.5], 0.0, 0), ([1.0], None, 0)]
    assert collect_rows(metrics.softmax_scores(outputs_df)) == expected
    loss = outputs_df.select(scores.cross_entropy(outputs_df.logits, lit(1))).first()[0]
    assert loss == pytest.approx(2000 + math.log(2))


def create_reports_df(spark, bodies):
    rows = [(i, None, "m", timestamp_at(0), body) for i, body in enumerate(bodies)]
    return frame(spark, "eval_reports", rows + rows)


def test_quality_gate_is_inclusive_and_accepts_only_finite_numbers(spark):
    def make_body(value):
        return (
            f'{{"other": NaN, "{reports.ROOT}": {{"accuracy": {{"value": {value}}}}}}}'
        )

    values = [
        "0.7",
        "1",
        "7e-1",
        "0.69",
        "NaN",
        "null",
        '"0.9"',
        "true",
        "[1]",
        "1e999",
        "-NaN",
    ]
    # Synthetic malformed reports: truncated, with trailing characters, or wrapped in an array.
    malformed = [
        make_body(1)[:-1],
        make_body(1) + "}",
        make_body(1) + ",5",
        f"[{make_body(1)}]",
        "",
        None,
    ]
    passed_df = reports.quality_gate(
        create_reports_df(spark, [*map(make_body, values), *malformed]), {"g": 0.7}
    )
    assert_same_rows(
        passed_df.select("job_id", "value"), [(0, 0.7), (1, 1.0), (2, 0.7)]
    )
    per_class_df = create_reports_df(spark, ['{"1": {"f1-score": 2}}'])
    passed_f1_df = reports.quality_gate(per_class_df, {"g": 2}, "1.f1-score")
    assert passed_f1_df.count() == 1


def test_duplicate_json_key_uses_last_value_with_default_spark_config(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    value = reports.reported_value(lit('{"accuracy": 1, "accuracy": 0.5}'), "accuracy")
    assert collect_rows(spark.range(1).select(value)) == [(0.5,)]


def test_extracts_metrics_from_binary_and_per_class_reports(spark):
    matrix = {"0": {"0": 4, "1": "1"}, "1": {"0": 2, "1": 3.5}}
    bodies = [
        {
            reports.ROOT: {
                "confusion_matrix": matrix,
                "f1": {"value": 0.5},
                "recall": 1,
            },
            "1": {},
        },
        {reports.ROOT: 3, "1": {"f1-score": 0.25, "recall": "1"}, "accuracy": 1},
        {"1": [], "accuracy": 1},
    ]
    assert_same_rows(
        reports.extract_report_metrics(
            create_reports_df(spark, map(json.dumps, bodies))
        ),
        [
            (0, "binary", None, None, 0.5, None, None, 4, 2, None, None),
            (1, "per_class", 1.0, None, 0.25, *[None] * 6),
            (2, "unreadable", *[None] * 9),
        ],
    )
