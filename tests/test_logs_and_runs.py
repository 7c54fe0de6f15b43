import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import timestamp_at, frame
from tonemill.operators import lineage, logs, runs
from tonemill.sources.ledger import Ledger
from tonemill.sources.results import read_job_results, write_job_results


def create_job_logs_df(spark, lines, job=lambda i: 1, time=lambda i: 0):
    rows = [(i, job(i), timestamp_at(time(i)), line) for i, line in enumerate(lines)]
    return frame(spark, "job_logs", rows + rows[::2])


def make_job(job_id, reads=(), writes=(), **overrides):
    artifacts = [("Input", "in", uri) for uri in reads] + [
        ("Output", "out", uri) for uri in writes
    ]
    defaults = {
        "job_ref": f"jobs/{job_id}",
        "kind": "Evaluating",
        "status": "Completed",
    }
    return {
        "job_id": job_id,
        "started_at": timestamp_at(0),
        "artifacts": artifacts,
        **defaults,
        **overrides,
    }


def test_extract_metrics_parses_full_numbers_and_skips_non_finite_values(spark):
    cases = {
        "'loss': 4.5e-05": 0.000045,
        "'loss': 12,": 12.0,
        "'loss': -0.5": -0.5,
        "'loss': 0,53": 0.0,
        "'loss': nan}{'loss': 1.e3": 1.0,
        "'loss': 1e999, 'loss': 2": None,
        "'loss': '1'": None,
        "'train_loss': 1": None,
        None: None,
    }
    metrics_df = logs.extract_metrics(create_job_logs_df(spark, cases)).select(
        "log_id", "metric_name", "value"
    )
    expected = [
        (i, "loss", value)
        for i, value in enumerate(cases.values())
        if value is not None
    ]
    assert_same_rows(metrics_df, expected)


def test_custom_patterns_are_applied_verbatim(spark):
    logs_df = create_job_logs_df(
        spark, ["x=1.5", "x=1\r5", "x=1\n5", "x=12d", "x= 12", "y"]
    )
    metrics_df = logs.extract_custom_metrics(
        logs_df, {"a:b": "x=(...)", "optional": "y(z)?"}
    )
    assert_same_rows(
        metrics_df.select("metric_name", "captured", "value"),
        [("a:b", "1.5", 1.5), ("optional", "", None)]
        + [("a:b", captured, None) for captured in ("1\r5", "12d", " 12")],
    )


@pytest.mark.parametrize(
    ("pattern", "complaint"), [("(a", "is invalid"), ("(?:a)", "no group")]
)
def test_rejects_invalid_patterns(spark, pattern, complaint):
    with pytest.raises(ValueError, match=f"'mine' .*{complaint}"):
        logs.extract_custom_metrics(create_job_logs_df(spark, []), {"mine": pattern})


def test_metric_windows_ignore_session_time_zone(spark, settings):
    logs_df = create_job_logs_df(
        spark, [f"'loss': {i}" for i in range(3)], time=lambda i: 1800 * i
    )
    with settings({"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        series_df = logs.metric_series(
            logs.extract_metrics(logs_df), period_seconds=3600
        )
        assert_same_rows(
            series_df,
            [
                (1, "loss", timestamp_at(0), 0.5, 2),
                (1, "loss", timestamp_at(3600), 2.0, 1),
            ],
        )


def test_latest_metric_is_selected_by_time_then_id_ignoring_nan(spark):
    values = [(9, 0.5), (1, 1.0), (2, 0.2), ("nan", 1.0), (3, 1.5), (4, -1), (5, 1e300)]
    lines = [f"{{'loss': {loss}, 'epoch': {epoch}}}" for loss, epoch in values]
    logs_df = create_job_logs_df(spark, lines, time=lambda i: [0, 5, 5, 9, 9, 9, 9][i])
    assert_same_rows(
        logs.learning_curves(logs_df, ["loss"]), [(1, 1, 2.0), (1, 2, 3.0)]
    )
    assert collect_rows(logs.job_results(logs_df)) == [
        (1, "train_results", "loss", "[4.0,2.0,3.0,5.0]")
    ]


def test_results_preserve_precision_and_support_overwrite_and_per_job_reads(
    spark, tmp_path
):
    results_dir = str(tmp_path / "results")
    write_job_results(
        logs.job_results(create_job_logs_df(spark, [])), results_dir, shelves=3
    )
    assert read_job_results(spark, results_dir, job_id=1).isEmpty()
    for value in (0.5, 0.1 + 0.2):
        line = f"'eval_loss': {value}, 'eval_f1': 1e-320"
        logs_df = create_job_logs_df(spark, [line] * 6, job=lambda i: i - 2)
        write_job_results(logs.job_results(logs_df), results_dir, shelves=3)
    assert read_job_results(spark, results_dir).count() == 12
    assert sorted(collect_rows(read_job_results(spark, results_dir, job_id=-1))) == [
        (-1, "eval_results", 1, "eval_f1", [1e-320]),
        (-1, "eval_results", 2, "eval_loss", [0.1 + 0.2]),
    ]


def test_best_trial_must_be_completed_and_ties_select_first(spark):
    params = [
        ("learning_rate", "0.1"),
        None,
        ("learning_rate", None),
        ("train-batch-size", "32"),
    ]
    jobs = [
        make_job(0, search_id=1, status="Failed"),
        make_job(1, search_id=1, parameters=params),
        make_job(2, search_id=1),
        make_job(3, search_id=1),
        make_job(4, search_id=2),
    ]
    logs_df = create_job_logs_df(
        spark, [f"'eval_loss': {loss}" for loss in (1, 2, 2, 3)], job=lambda i: i
    )
    tables = frame(spark, "job_runs", jobs), logs_df
    expected = [(1, 4, 3, 1, 2.0, None, "32"), (2, 1, 0, None, None, None, None)]
    assert_same_rows(runs.select_best_trials(*tables), expected)
    assert (
        runs.select_best_trials(*tables, minimize=False)
        .filter("search_id = 1")
        .first()
        .best_job_id
        == 3
    )


def test_tied_trials_share_rank_across_partitions(spark, like_a_cluster):
    jobs = [
        make_job(i, experiment="e", trials=[f"t{i}", None, f"t{i}"]) for i in range(300)
    ]
    report_template = '{"binary_classification_metrics": {"accuracy": {"value": %d}}}'
    reports = [
        (i, None, "m", timestamp_at(0), report_template % (i % 3)) for i in range(300)
    ]
    ranked_df = runs.rank_trials(
        frame(spark, "job_runs", jobs),
        frame(spark, "eval_reports", reports),
        frame(spark, "eval_outputs", []),
    )
    expected = [(2.0, 1, 100), (1.0, 101, 100), (0.0, 201, 100)]
    assert_same_rows(ranked_df.groupBy("accuracy", "place").count(), expected)


def test_parameter_upserts_are_incremental_and_idempotent(spark, tmp_path):
    params = [("a", "1"), ("b", "2"), None, (None, "x"), ("a", None), ("c", "")]
    params_df = runs.explode_parameters(
        frame(spark, "job_runs", [make_job(1, parameters=params), make_job(2)])
    )
    table = Ledger(spark, str(tmp_path), runs.PARAMETERS_SCHEMA, runs.PARAMETERS_KEY)
    runs.upsert_parameters(table, params_df.filter("call_no < 2"))
    for batch_filter in ("call_no >= 2", "true"):
        runs.upsert_parameters(table, params_df.filter(batch_filter))
        assert_same_rows(table.read(), [(1, "a", None), (1, "b", "2"), (1, "c", "")])


def test_returns_latest_execution_even_without_steps(spark):
    polls = [
        (1, 10, "w", timestamp_at(0), timestamp_at(5), "Executing"),
        (2, 11, "w", timestamp_at(0), timestamp_at(5), "Executing"),
        (3, 11, "w", timestamp_at(0), timestamp_at(5), "Failed"),
        (4, 11, "w", timestamp_at(0), timestamp_at(4), "Executing"),
    ]
    jobs_df = frame(
        spark,
        "job_runs",
        [make_job(1, execution_id=10), make_job(2, execution_id=99), make_job(3)],
    )
    latest_df = runs.get_latest_executions(
        frame(spark, "workflow_polls", polls * 2), jobs_df
    )
    assert_same_rows(latest_df, [("w", 11, timestamp_at(0), "Failed", [], [], [])])


def test_job_is_not_producer_of_its_own_input(spark):
    jobs = [
        make_job(1, reads=["a", "own", None], writes=["a", "a", "own"], execution_id=1),
        make_job(2, writes=["a", None]),
        make_job(3, reads=["a"], writes=["a"], execution_id=1),
    ]
    lineage_df = lineage.lineage_table(frame(spark, "job_runs", jobs))
    assert lineage_df.count() == 8
    producers_df = lineage_df.select("job_id", "pos", "producer_job_id").dropna()
    assert_same_rows(producers_df, [(1, 0, 2), (3, 0, 1)])


def test_ancestry_finds_shortest_distances_in_cyclic_graph(spark, like_a_cluster):
    cycle = [
        make_job(i, [f"u{(i + 1) % 14}", f"u{i}", None], [f"u{i}", None])
        for i in range(14)
    ]
    jobs_df = frame(spark, "job_runs", [*cycle, make_job(20, reads=["u0", "u9", "u9"])])
    job_id_by_package = {1: 0, 2: 20, 3: None, 4: 99}
    versions_df = frame(
        spark, "package_id bigint, job_id bigint", job_id_by_package.items()
    )
    expected = [(1, i, i) for i in range(14)] + [(2, 20, 0)]
    expected += [(2, i, 1 + (i if i < 9 else i - 9)) for i in range(14)]
    assert_same_rows(
        lineage.model_ancestry(versions_df, jobs_df).drop("kind"), expected
    )


@pytest.mark.parametrize("detours", [False, True])
def test_ancestry_of_long_chain_converges_in_logarithmic_rounds(
    spark, monkeypatch, detours
):
    parents = {
        i: [i + 1, *[i + 2, 2000 + i] * (detours and i % 3 == 0)] for i in range(1000)
    }
    parents |= {2000 + i: [] for i in range(1000)}
    parents[500] += [*range(2000, 2040), 7] * detours
    distances, queue = {0: 0}, [0]
    for child in queue:
        unvisited = [p for p in parents[child] if p in parents and p not in distances]
        distances |= dict.fromkeys(unvisited, distances[child] + 1)
        queue += unvisited

    merge, rounds = lineage._least_distances, []
    monkeypatch.setattr(
        lineage, "_least_distances", lambda *args: rounds.append(1) or merge(*args)
    )
    jobs = [
        make_job(i, [f"u{p}" for p in reads], [f"u{i}"]) for i, reads in parents.items()
    ]
    ancestors_df = lineage.ancestors(
        frame(spark, "job_runs", jobs), frame(spark, "job_id long", [(0,)])
    )
    assert_same_rows(ancestors_df.select("job_id", "distance"), distances.items())
    assert len(rounds) <= 12


def test_ancestry_is_correct_with_broadcast_disabled(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lineage, "_MAX_BROADCAST_BYTES", 0)
    producers = [
        make_job(2, ["raw"], ["model"]),
        make_job(3, ["model"], ["model"]),
        make_job(4, [], ["raw"]),
    ]
    jobs_df = frame(
        spark, "job_runs", [make_job(1, reads=["model", "gone"]), *producers]
    )
    ancestors_df = lineage.ancestors(jobs_df, frame(spark, "job_id bigint", [(1,)]))
    assert_same_rows(
        ancestors_df.select("job_id", "distance"), [(1, 0), (2, 1), (3, 1), (4, 2)]
    )


def test_edge_join_spreads_skewed_key_across_partitions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lineage, "_MAX_BROADCAST_BYTES", 0)
    producers_df = frame(
        spark, "uri string, job_id bigint", [("model", 1), ("other", 2)]
    )
    skewed_df = spark.range(60_000).selectExpr("id AS origin", "'model' AS uri")
    joined_df = lineage._materialize_edge_join(producers_df, "uri")(skewed_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < sum(partition_sizes) / 2
