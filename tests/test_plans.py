"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tonemill.operators import curves, metrics
from tonemill.queries import (
    evaluation,
    logs,
    registry,
    requests,
    scoring,
    text,
    tracking,
)
from tonemill.sources import tables


@pytest.fixture
def plan_of(spark, data_dir, like_a_cluster, monkeypatch, capsys):
    """Explain a query as if its tables were too large to repartition on read or broadcast."""
    monkeypatch.setattr(tables, "_MAX_BYTES_SPREAD", 0)

    def explain_query(query):
        query(spark, data_dir).explain("formatted")
        plan = capsys.readouterr().out
        return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE), plan

    return explain_query


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (text.tokenize, 0),
        (text.encode_fixed_length, 0),
        (text.embed_first_token, 0),
        (scoring.predict_logits, 0),
        (scoring.predict_svm, 0),
        (requests.encode_request_batches, 1),
    ],
)
def test_text_queries_use_one_arrow_eval_and_shuffle_only_to_deduplicate(
    plan_of, query, shuffles
):
    nodes, _ = plan_of(query)
    assert [node for node in nodes if "Python" in node] == ["ArrowEvalPython"]
    assert nodes.count("Exchange") == shuffles


@pytest.mark.parametrize(
    "query",
    [
        evaluation.classification_report,
        evaluation.custom_metrics_by_film,
        evaluation.roc_curve,
        logs.extract_metrics,
        requests.decode_csv_requests,
        registry.read_reports,
        tracking.rank_trials,
        tracking.lineage_table,
    ],
)
def test_relational_queries_avoid_python_udfs_cross_joins_and_single_partition(
    plan_of, query
):
    _, plan = plan_of(query)
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert (
        "ReadSchema: struct<review_id:bigint,text:string>"
        in plan_of(scoring.predict_logits)[1]
    )
    assert "In(label, [0,1])" in plan_of(evaluation.binary_metrics)[1]
    assert "StringContains(line,'eval_loss': )" in plan_of(tracking.best_trial)[1]


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(logs.head_metrics)[1])


def test_large_evaluation_job_is_distributed_across_partitions(spark, like_a_cluster):
    outputs_df = spark.range(60_000).selectExpr(
        "1 AS job_id",
        "id AS review_id",
        "id % 2 AS label",
        "array(0D, sin(id)) AS logits",
    )
    curve_df = curves.pr_curve(metrics.valid_outputs(outputs_df), ["job_id"])
    sizes = [
        row["count"] for row in curve_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 2
