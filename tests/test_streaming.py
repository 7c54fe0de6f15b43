"""Streaming tests covering duplicates, late data, restarts and failures right after a batch commit."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.event_log import measured
from tests.made_up import timestamp_at, append_parquet_file, frame, make_storage_event
from tonemill.models.model import Model
from tonemill.operators.registry import APPROVED, Registry
from tonemill.sources.datasets import write_labeled_csv
from tonemill.sources.job_log import JobLog
from tonemill.sources.ledger import Ledger
from tonemill.streaming import monitoring, registration, requests, uploads, watching
from tonemill.streaming.runner import TriggerConfig


@pytest.fixture
def places(tmp_path):
    names = ("source", "output", "checkpoint")
    return SimpleNamespace(
        **{name: str(tmp_path / name) for name in names}, pace=TriggerConfig(1)
    )


@pytest.fixture
def run(places, monkeypatch):
    """Run a stream to completion, optionally failing and restarting after its first commit."""

    def run_stream(job, fail_first=False):
        if fail_first:
            original_commit = Ledger.commit

            def commit_and_fail(*args, **kwargs):
                original_commit(*args, **kwargs)
                raise InterruptedError("made-up failure")

            with monkeypatch.context() as patch:
                patch.setattr(Ledger, "commit", commit_and_fail)
                with pytest.raises(StreamingQueryException, match="made-up failure"):
                    job(**vars(places)).awaitTermination()
        job(**vars(places)).awaitTermination()

    return run_stream


@pytest.fixture
def wordpieces(spark, tmp_path):
    return append_parquet_file(
        tmp_path / "wordpieces", "wordpieces", made_up.wordpieces()
    )


@pytest.fixture
def registry(spark, tmp_path):
    """Build a registry where group "g" has v1 approved and v2 pending, and "lost" lacks its head."""
    model_registry = Registry(spark, str(tmp_path / "registry"))
    model_registry.add_heads({"one": made_up.head(1), "two": made_up.head(2)})
    versions = [
        (1, "g", 1, timestamp_at(10), APPROVED, "one", 1),
        (2, "g", 2, timestamp_at(20), "PendingManualApproval", "two", 2),
        (3, "lost", 5, timestamp_at(10), APPROVED, "gone", 3),
    ]
    model_registry.version_ledger.commit(frame(spark, "model_versions", versions))
    return model_registry


def test_metric_series_includes_late_rows_and_ignores_duplicates(spark, places, run):
    def start_stream(**kwargs):
        return monitoring.stream_metric_series(spark, **kwargs)

    first_row = (1, 7, timestamp_at(5), "{'loss': 1}")
    later_row = (2, 7, timestamp_at(10**8 * 6), "{'loss': 9}")
    append_parquet_file(places.source, "job_logs", [first_row, first_row, later_row])
    run(start_stream)
    append_parquet_file(
        places.source,
        "job_logs",
        [first_row, (3, 7, timestamp_at(59), "{'loss': 2, 'epoch': nan}")],
    )
    append_parquet_file(
        places.source, "job_logs", [later_row, (4, 7, timestamp_at(0), None)]
    )
    run(start_stream, fail_first=True)
    table = monitoring.series_table(spark, places.output)
    assert_same_rows(
        table.read(),
        [(7, "loss", timestamp_at(0), 1.5, 2), (7, "loss", later_row[2], 9.0, 1)],
    )
    assert table.changes(1).count() == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_eval_metrics_count_each_output_once(spark, places, run):
    def start_stream(**kwargs):
        return monitoring.stream_eval_metrics(spark, **kwargs)

    true_positive = (1, 1, 1, [-1e3, 1e3])
    false_positive = (1, 2, 0, [-1e3, 1e3])
    append_parquet_file(
        places.source, "eval_outputs", [true_positive, (2, 1, 1, [0.0])]
    )
    run(start_stream)
    append_parquet_file(
        places.source, "eval_outputs", [false_positive, true_positive, false_positive]
    )
    run(start_stream, fail_first=True)
    metrics_df = monitoring.evaluation_table(spark, places.output).read()
    assert_same_rows(metrics_df, [(1, 0, 1, 0, 1, 0.5, 1000.0)])


def test_bulk_duplicates_are_dropped_before_state_store(spark, places):
    append_parquet_file(places.source, "eval_outputs", [(1, 1, 1, [0.0, 1.0])] * 50_000)
    stream = monitoring.stream_eval_metrics(spark, **vars(places))
    stream.awaitTermination()
    state_metrics = [
        state.customMetrics for state in stream.recentProgress[0].stateOperators
    ]
    assert (
        0
        < sum(metrics.get("numDroppedDuplicateRows", 0) for metrics in state_metrics)
        < 10
    )
    assert monitoring.evaluation_table(spark, places.output).read().first().tp == 1


def test_older_poll_does_not_overwrite_newer_status(spark, places):
    def make_poll(poll_id, execution_id, time, status):
        return poll_id, execution_id, "w", timestamp_at(0), timestamp_at(time), status

    append_parquet_file(
        places.source,
        "workflow_polls",
        [make_poll(5, 1, 9, "Failed"), make_poll(6, 2, 1, "Executing")],
    )
    stream = monitoring.stream_execution_status(
        spark, **vars(places) | {"pace": TriggerConfig(1, 0.1)}
    )
    stream.processAllAvailable()
    append_parquet_file(
        places.source,
        "workflow_polls",
        [make_poll(9, 1, 8, "Executing"), make_poll(4, 1, 9, "Stopped")],
    )
    # The first call may return based on a directory listing that started before the file arrived.
    for _ in range(2):
        stream.processAllAvailable()
    stream.stop()
    status_df = monitoring.status_table(spark, places.output).read()
    expected = [(1, "Failed", True), (2, "Executing", False)]
    assert_same_rows(status_df.select("execution_id", "status", "finished"), expected)


def report(job_id, accuracy=1, group="g"):
    body = (
        f'{{"binary_classification_metrics": {{"accuracy": {{"value": {accuracy}}}}}}}'
    )
    return job_id, group, "m", timestamp_at(-job_id), body


def test_reports_are_registered_once_with_consecutive_versions(
    spark, registry, places, run
):
    def start_stream(**kwargs):
        return registration.stream_register_models(
            spark, registry, minimum=0.5, **kwargs
        )

    append_parquet_file(
        places.source, "eval_reports", [report(10, 0.5), report(2, 1), report(11, 0.4)]
    )
    run(start_stream)
    append_parquet_file(
        places.source,
        "eval_reports",
        [report(12, 1), report(10, 0.5), report(13, "NaN")],
    )
    append_parquet_file(
        places.source, "eval_reports", [report(14, 1, "new"), report(15, 1, None)] * 2
    )
    run(start_stream, fail_first=True)
    assert_same_rows(
        registry.versions().select("model_group", "version", "job_id"),
        [
            ("g", 1, 1),
            ("g", 2, 2),
            ("g", 3, 10),
            ("g", 4, 12),
            ("lost", 5, 3),
            ("new", 1, 14),
        ],
    )
    failed_df = (
        registration.failed_reports(spark, places.output)
        .read()
        .select("job_id", "reason")
    )
    assert_same_rows(
        failed_df, [(11, "below_minimum"), (13, "no_value"), (15, "no_group")]
    )


def test_micro_batch_does_not_scan_large_registry(spark, registry, places, tmp_path):
    existing_df = spark.range(100, 50_100).selectExpr(
        "'g' model_group", "id version", "id job_id"
    )
    registry.version_ledger.commit(existing_df)
    append_parquet_file(
        places.source,
        "eval_reports",
        [report(-i) for i in range(1, 301)] + [report(100)],
    )
    registration.stream_register_models(
        spark, registry, **vars(places)
    ).awaitTermination()
    registry.set_status("g", 2, APPROVED)
    append_parquet_file(
        places.source, "eval_reports", [report(-1), report(101), report(-301)]
    )
    with measured(spark, tmp_path) as metrics:
        registration.stream_register_models(
            spark, registry, **vars(places)
        ).awaitTermination()
    assert metrics.rows_read < 30
    added_df = registry.versions().filter("report IS NOT NULL")
    assert sorted(collect_rows(added_df.select("version"))) == list(
        zip(range(50_100, 50_401))
    )
    assert sorted(collect_rows(added_df.select("job_id"))) == list(zip(range(-301, 0)))


def test_versions_from_other_writers_are_not_overwritten(spark, registry, places):
    append_parquet_file(places.source, "eval_reports", [report(10)])
    stream_options = vars(places) | {"pace": TriggerConfig(1, 0.1)}
    stream = registration.stream_register_models(spark, registry, **stream_options)
    stream.processAllAvailable()
    schema = "model_group string, created_at timestamp, job_id long"
    registry.register(frame(spark, schema, [("g", timestamp_at(0), 11)]))
    append_parquet_file(
        places.source, "eval_reports", [report(11, group="other"), report(12)]
    )
    for _ in range(2):
        stream.processAllAvailable()
    stream.stop()
    append_parquet_file(
        places.source, "eval_reports", [report(13), report(14, group="other")]
    )
    registration.stream_register_models(
        spark, registry, **vars(places)
    ).awaitTermination()
    assert_same_rows(
        registry.versions()
        .filter("job_id >= 10")
        .select("model_group", "version", "job_id"),
        [("g", 3, 10), ("g", 4, 11), ("g", 5, 12), ("g", 6, 13), ("other", 1, 14)],
    )


def test_watch_log_emits_each_point_once_without_updates(spark, tmp_path):
    log = JobLog(spark, f"{tmp_path}/logs", 7)
    series_path = f"{tmp_path}/series"
    JobLog(spark, log.folder, 8).print(0, "'step': 5, speed=9")
    for lines in (
        ["'step': 0, speed=1", "speed=2"],
        ["again", "", "'step': 0, speed=3"] * 2,
    ):
        for line_number, line in enumerate(
            [*lines, f"'step': {len(lines)}, speed=1e-3"]
        ):
            log.print(line_number, line)
        watching.watch_log(
            spark, 7, log.folder, series_path, {"v": r"speed=(\S+)"}
        ).awaitTermination()
    expected = [(7, 0, "v", 1.0), (7, 2, "v", 0.001), (7, 6, "v", 0.001)]
    assert_same_rows(watching.step_series(spark, series_path).read(), expected)


def test_partial_series_survive_failure_and_complete_on_restart(
    spark, wordpieces, tmp_path, monkeypatch
):
    data_path = f"{tmp_path}/data"
    series_path = f"{tmp_path}/series"
    original_print = JobLog.print
    write_labeled_csv(
        frame(spark, "id long, label long, text string", made_up.examples(1)), data_path
    )

    def train():
        args = (
            data_path,
            data_path,
            wordpieces,
            f"{tmp_path}/out",
            1,
            f"{tmp_path}/logs",
            series_path,
        )
        return watching.train_and_watch(spark, *args, n_batches=2)

    def fail_in_second_epoch(log, line_number, line):
        if line_number == 3:
            raise InterruptedError
        original_print(log, line_number, line)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JobLog, "print", fail_in_second_epoch)
        train()
    partial_rows = collect_rows(watching.step_series(spark, series_path).read())
    assert len(partial_rows) == 2 + 4, "the empty second batch logs no loss"
    snapshots_df = train()
    assert_same_rows(snapshots_df.filter("snapshot = 1").drop("snapshot"), partial_rows)
    assert_same_rows(
        snapshots_df.groupBy("snapshot").count(), [(1, 6), (2, 12), (3, 18)]
    )


def test_requests_are_scored_once_by_current_model(
    spark, registry, wordpieces, places, run
):
    def start_stream(**kwargs):
        return requests.stream_score_requests(spark, registry, wordpieces, **kwargs)

    def make_request(request_id, group, body='"good"'):
        return request_id, timestamp_at(0), group, "application/json", body

    unscorable_requests = [
        make_request(2, None),
        make_request(3, "lost"),
        make_request(4, "g", "[]"),
    ]
    append_parquet_file(
        places.source, "endpoint_requests", [make_request(1, "g"), *unscorable_requests]
    )
    run(start_stream)
    registry.set_status("g", 2, APPROVED)
    append_parquet_file(
        places.source,
        "endpoint_requests",
        [make_request(1, "g"), make_request(5, "g", '["bad", ""]')],
    )
    append_parquet_file(
        places.source,
        "endpoint_requests",
        [make_request(5, "g", '["bad", ""]'), *unscorable_requests],
    )
    run(start_stream, fail_first=True)
    assert_same_rows(
        requests.read_responses(spark, places.output),
        [(1, 0, 1, -1.0, 1.0), (5, 0, 2, 2.0, -2.0), (5, 1, 2, 0.0, 0.0)],
    )
    assert_same_rows(
        requests.read_unanswered_requests(spark, places.output).select(
            "request_id", "reason", "body"
        ),
        [
            (2, "no_approved_version", '"good"'),
            (3, "missing_head", '"good"'),
            (4, "bad_json", "[]"),
        ],
    )


def test_rejects_output_owned_by_another_checkpoint(
    spark, registry, wordpieces, places
):
    append_parquet_file(
        places.source,
        "endpoint_requests",
        [(1, timestamp_at(0), "g", "application/json", '"good"')],
    )
    requests.stream_score_requests(
        spark, registry, wordpieces, **vars(places)
    ).awaitTermination()
    places.checkpoint += "-new"
    with pytest.raises(ValueError, match="belongs to another checkpoint"):
        requests.stream_score_requests(spark, registry, wordpieces, **vars(places))


def read_file_errors(spark, output_path):
    return (
        uploads.file_outcomes(spark, output_path)
        .read()
        .select("object_key", "problem")
        .dropna()
    )


def read_batch_results(bucket_dir):
    return {
        path.name: path.read_text() for path in (bucket_dir / "batch/output").iterdir()
    }


def test_retiring_inputs_updates_copy_and_preserves_source(
    spark, tmp_path, places, run
):
    locations = [("b", "a.outlet"), ("c", "a.outlet"), ("b", "next"), ("b", "stays")]
    rows = [
        (i, bucket, f"batch/input/{n}", timestamp_at(0), b"x")
        for i, (bucket, n) in enumerate(locations)
    ]
    uploads_path = append_parquet_file(tmp_path / "uploads", "batch_files", rows)
    table_copies = []

    def start_stream(**kwargs):
        stream, table_copy = uploads.stream_retire_inputs(
            spark, uploads=uploads_path, **kwargs
        )
        table_copies.append(table_copy)
        return stream

    def get_remaining_file_ids():
        listing_df = spark.read.parquet(uploads_path).drop("content")
        return sorted(
            row.file_id for row in table_copies[-1].read(listing_df).dropna().collect()
        )

    def make_output_event(time, *names):
        return make_storage_event(
            time, *(("b", f"batch/output/{name}") for name in names)
        )

    append_parquet_file(
        places.source,
        "storage_events",
        [make_output_event(9, "a.outlet.out", "stays.OUT", "none.out")],
    )
    run(start_stream)
    assert get_remaining_file_ids() == [1, 2, 3]
    append_parquet_file(
        places.source,
        "storage_events",
        [make_output_event(3, "x/a.outlet.out", "next.out")],
    )
    append_parquet_file(
        places.source, "storage_events", [make_output_event(5, "next.out")]
    )
    run(start_stream, fail_first=True)

    retired_df = uploads.retired_inputs(spark, places.output).read()
    assert_same_rows(
        retired_df.select("file_id", "announced_at"),
        [(0, timestamp_at(3)), (2, timestamp_at(3))],
    )
    assert (get_remaining_file_ids(), spark.read.parquet(uploads_path).count()) == (
        [1, 3],
        4,
    )
    append_parquet_file(
        uploads_path,
        "batch_files",
        [(7, "b", "batch/input/later", timestamp_at(0), b"y")],
    )
    remaining_df = table_copies[-1].scan().select("file_id", "content")
    assert_same_rows(remaining_df, [(1, b"x"), (3, b"x"), (7, b"y")])
