"""Tests for batch job outputs, idempotency and recovery after interruption."""

import json
from types import SimpleNamespace

import pytest

from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import timestamp_at, append_parquet_file, frame
from tonemill import cli
from tonemill.models.minibatch import Network, Schedule, evaluate, train_in_shards
from tonemill.models.model import load_model, save_model
from tonemill.operators import lineage
from tonemill.operators.registry import Registry
from tonemill.plans import (
    datasets,
    evaluation,
    halving,
    operations,
    serving,
    training,
    tuning,
)
from tonemill.plans.experiments import Tracker, run_experiment
from tonemill.plans.workflows import Workflow, finetune_and_serve, run_workflow
from tonemill.sources.datasets import read_labeled_csv, write_labeled_csv
from tonemill.sources.results import read_results_file

INVALID_ROWS = [(9001, 7, "ok"), (9002, None, "ok"), (9003, 1, None)]
UNCLOSED_QUOTE_ERROR = "bad_quote_or_line_end"


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("given")
    paths = SimpleNamespace(
        **{name: str(base_dir / name) for name in ("train", "test", "model")}
    )
    paths.wordpieces = append_parquet_file(
        base_dir / "wordpieces", "wordpieces", made_up.wordpieces()
    )
    rows_by_path = {
        paths.train: made_up.examples(300) + INVALID_ROWS,
        paths.test: made_up.examples(100, 1),
    }
    for path, examples in rows_by_path.items():
        write_labeled_csv(
            frame(spark, "id long, label long, text string", examples), path
        )
    save_model(spark, made_up.model(), paths.model)
    return paths


def fail_next_call(monkeypatch, target, name, after_working=False):
    """Patch a function to fail on its next call, simulating a job interruption."""
    original = getattr(target, name)

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        if after_working:
            original(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(target, name, fail_once)


class TestDatasets:
    def test_imports_csv_without_key_column(self, spark, tmp_path):
        (tmp_path / "raw.csv").write_text(
            'review,extra,label\n"a\nb",x,1\nNA,x,0\nNA,x,0\n'
        )
        datasets.import_columns(
            spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out", text="review"
        )
        imported_df = read_labeled_csv(spark, f"{tmp_path}/out")
        assert_same_rows(imported_df, [(0, 1, "a\nb"), (1, 0, "NA"), (2, 0, "NA")])

    def test_export_overwrites_output_and_quarantines_invalid_rows(
        self, spark, tmp_path
    ):
        for n in (30, 8):
            rows = [
                (i, None, "train", text, y)
                for i, y, text in made_up.examples(n) + INVALID_ROWS
            ]
            corpus_path = append_parquet_file(tmp_path / f"corpus{n}", "reviews", rows)
            datasets.export_split_datasets(
                spark, corpus_path, f"{tmp_path}/out", sample_size=10
            )
        for subdir, n_rows in {
            "train/full": 8,
            "train/sample": 8,
            "test/full": 0,
        }.items():
            assert read_labeled_csv(spark, f"{tmp_path}/out/{subdir}").count() == n_rows
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/train/set_aside").select(
                "id", "reason"
            ),
            [(9001, "invalid_label"), (9002, "invalid_label"), (9003, "no_text")],
        )

    def test_csv_and_encoded_preprocessing_produce_same_split(
        self, spark, given, tmp_path
    ):
        csv_paths, encoded_paths = (
            [f"{tmp_path}/{kind}{n}" for n in range(3)] for kind in "ce"
        )
        datasets.split_dataset(spark, given.train, *csv_paths)
        counts = datasets.prepare_examples(
            spark, given.train, *encoded_paths, given.wordpieces
        )
        assert counts == {"n_train": 210, "n_test": 90}
        test_ids = collect_rows(read_labeled_csv(spark, csv_paths[1]).select("id"))
        assert_same_rows(spark.read.parquet(encoded_paths[1]).select("id"), test_ids)
        assert spark.read.parquet(csv_paths[2], encoded_paths[2]).count() == 2 * len(
            INVALID_ROWS
        )


class TestTraining:
    def test_training_logs_epochs_and_writes_sorted_results(
        self, spark, given, tmp_path, caplog
    ):
        with caplog.at_level("INFO", "tonemill"):
            history = training.train_classifier(
                spark,
                given.train,
                given.test,
                given.wordpieces,
                f"{tmp_path}/m",
                str(tmp_path),
            )
        results = read_results_file(spark, f"{tmp_path}/eval_results.txt")
        assert (
            list(results) == sorted(results) and results.items() <= history[-1].items()
        )
        assert (history[-1]["n_train"], results["eval_accuracy"] > 0.8) == (300, True)
        assert spark.read.parquet(f"{tmp_path}/set_aside/train").count() == len(
            INVALID_ROWS
        )

        log_rows = [
            (i, 1, timestamp_at(60 * i), message)
            for i, message in enumerate(caplog.messages)
        ]
        logs_path = append_parquet_file(tmp_path / "logs", "job_logs", log_rows)
        series_df = operations.training_metrics(
            spark, logs_path, f"{tmp_path}/series", names=["loss"]
        )
        assert_same_rows(
            series_df.select("value"), [(epoch["loss"],) for epoch in history]
        )

    def test_training_and_evaluation_can_be_disabled(self, spark, given, tmp_path):
        paths = (
            given.train,
            given.test,
            given.wordpieces,
            f"{tmp_path}/m",
            str(tmp_path),
        )
        history = training.train_constant_rate(spark, *paths, do_eval=False)["history"]
        assert not (tmp_path / "eval_results.txt").exists()
        train_results = read_results_file(spark, f"{tmp_path}/train_results.txt")
        assert train_results == {
            name: [row[name] for row in history] for name in ("accuracy", "loss")
        }
        result = training.train_constant_rate(spark, *paths, do_train=False)
        assert result == {
            "test": read_results_file(spark, f"{tmp_path}/eval_results.txt")
        }

    def test_fine_tuning_separates_tokens_with_identical_embeddings(
        self, spark, given, tmp_path
    ):
        # Layer norm would leave a 3-dimensional hidden state with only one degree of freedom.
        *other_tokens, good, bad = made_up.wordpieces(width=16)
        vocab_path = append_parquet_file(
            tmp_path / "blind", "wordpieces", [*other_tokens, good, (*bad[:2], good[2])]
        )
        weights_path = append_parquet_file(
            tmp_path / "modules", "transformer_weights", made_up.modules(width=16)
        )
        examples_df = frame(
            spark, "id long, label long, text string", made_up.examples(2000)
        )
        write_labeled_csv(examples_df, f"{tmp_path}/train")
        paths = (
            f"{tmp_path}/train",
            given.test,
            vocab_path,
            weights_path,
            f"{tmp_path}/m",
            str(tmp_path),
        )
        # Without warm-up, normalised layers collapse to a constant before they learn anything.
        schedule = Schedule(3, 16, 0.005, warmup_steps=100, stable_rate=0.005)
        history = training.finetune_transformer(spark, *paths, schedule)
        before = training.load_pretrained_encoder(
            spark, vocab_path, weights_path
        ).parameters
        after = load_model(spark, f"{tmp_path}/m").encoder.parameters
        assert all(
            (after[name] != old).any() for name, old in before.items() if old.ndim == 2
        )
        assert (
            history[-1]["loss"] < history[0]["loss"]
            and history[-1]["eval_accuracy"] > 0.8
        )

    def test_tuning_reuses_completed_trials(self, spark, given, tmp_path):
        paths = given.train, given.test, given.wordpieces, str(tmp_path)
        tuning.tune(spark, *paths, n_trials=2)
        trial_record = (tmp_path / "steps/trial-2.json").read_text()
        best_trial = tuning.tune(spark, *paths, n_trials=3)
        assert (tmp_path / "steps/trial-2.json").read_text() == trial_record
        trials = spark.read.parquet(f"{tmp_path}/trials").orderBy("objective").collect()
        assert [trial.best for trial in trials] == [True, False, False]
        assert len({trial.learning_rate for trial in trials}) == 3
        saved_model = load_model(spark, f"{tmp_path}/trial-{best_trial['trial']}/model")
        assert saved_model.head.weights.tolist() == trials[0].weights

    def test_halving_batches_trials_resumes_and_approximates_full_search(
        self, spark, given, tmp_path, monkeypatch
    ):
        train_round = halving.train_round
        trials_per_pass = []

        def train_round_spy(shards, start, states, active_trials):
            trials_per_pass.append(len(active_trials))
            if len(trials_per_pass) == 5:
                raise InterruptedError
            return train_round(shards, start, states, active_trials)

        monkeypatch.setattr(halving, "train_round", train_round_spy)
        paths = given.train, given.test, given.wordpieces
        with pytest.raises(InterruptedError):
            halving.tune_by_halving(spark, *paths, f"{tmp_path}/halved")
        assert spark.read.parquet(f"{tmp_path}/halved/trials").count() == 16 + 8
        best_trial = halving.tune_by_halving(spark, *paths, f"{tmp_path}/halved")
        assert trials_per_pass == [16] * 2 + [8] * 2 + [4] * (1 + 4) + [2] * 8

        saved_model = load_model(spark, f"{tmp_path}/halved/model")
        schedule = Schedule(8, best_trial["batch_size"], best_trial["learning_rate"])
        splits = {"train": given.train, "test": given.test}
        with training.frozen_shards(
            spark, splits, saved_model.encoder, str(tmp_path)
        ) as (train, test):
            baseline, _ = train_in_shards(train, Network.untrained(3), schedule)
            assert evaluate(baseline, test)["loss"] == best_trial["objective"]
        assert saved_model.head.to_record() == baseline.head.to_record()

        monkeypatch.setattr(
            halving, "_kept", lambda rows: sorted(row["trial"] for row in rows)
        )
        full_search = halving.tune_by_halving(spark, *paths, f"{tmp_path}/full")
        assert (
            full_search["objective"]
            <= best_trial["objective"]
            <= full_search["objective"] + 0.02
        )

    @pytest.mark.parametrize(
        "space", [(0.1, 0.01, [32]), (0.1, 0.1, [32]), (0.01, 0.1, [])]
    )
    def test_search_space_rejects_empty_or_reversed_ranges(self, space):
        with pytest.raises(ValueError, match="empty or reversed"):
            tuning.SearchSpace(*space)


class TestWorkflows:
    def test_restarts_reuse_steps_and_register_once(
        self, spark, given, tmp_path, monkeypatch
    ):
        registry = Registry(spark, f"{tmp_path}/registry")
        run_dir = f"{tmp_path}/run"
        steps = Workflow(spark, run_dir, given.wordpieces).steps

        def run():
            families = ["classifier", "svm"]
            return run_workflow(
                spark, given.train, given.wordpieces, run_dir, registry, "g", families
            )

        def get_completed_ids():
            return set(
                collect_rows(
                    steps.as_runs().filter("status = 'Completed'").select("job_id")
                )
            )

        fail_next_call(monkeypatch, training, "train_svm")
        with pytest.raises(InterruptedError):
            run()
        assert (
            steps.as_runs().filter("status = 'Failed'").first().step_name == "train-svm"
        )
        completed_ids = get_completed_ids()
        fail_next_call(monkeypatch, Registry, "register", after_working=True)
        with pytest.raises(InterruptedError):
            run()
        result = run()

        assert (
            result == run()
            and len(completed_ids) == 3
            and completed_ids < get_completed_ids()
        )
        assert [result[family]["version"] for family in ("classifier", "svm")] == [1, 2]
        for version in registry.versions().collect():
            assert (
                load_model(spark, version.model_location).head.family
                in version.model_name
            )
            assert version.report == (tmp_path / version.report_location).read_text()
        ancestry_df = lineage.model_ancestry(registry.versions(), steps.as_runs())
        expected_per_model = [("Evaluating", 0), ("Training", 1), ("Preprocessing", 1)]
        assert_same_rows(ancestry_df.select("kind", "distance"), expected_per_model * 2)

    def test_low_accuracy_skips_registration_and_config_change_reruns_steps(
        self, spark, given, tmp_path
    ):
        registry = Registry(spark, f"{tmp_path}/registry")
        args = given.train, given.wordpieces, f"{tmp_path}/run", registry, "g"
        failed = run_workflow(spark, *args, minimum_accuracy=0.999)["classifier"]
        assert not failed["registered"] and not (tmp_path / "registry").exists()
        passed = run_workflow(spark, *args, minimum_accuracy=failed["accuracy"])[
            "classifier"
        ]
        retrained = run_workflow(spark, *args, test_share=0.5, status="Approved")[
            "classifier"
        ]
        assert (passed["version"], retrained["version"], retrained["n_test"]) == (
            1,
            2,
            150,
        )
        assert sum(retrained[cell] for cell in ("tn", "fp", "fn", "tp")) == 150

    def test_overwritten_input_reruns_step(self, spark, given, tmp_path):
        workflow = Workflow(spark, f"{tmp_path}/run", given.wordpieces)
        raw_path = f"{tmp_path}/raw"
        for n in (10, 100):
            examples_df = frame(
                spark, "id long, label long, text string", made_up.examples(n)
            )
            write_labeled_csv(examples_df, raw_path)
            assert workflow.preprocess(raw_path, 0.2, 0)["result"]["n_test"] == n // 5

    def test_experiment_is_idempotent(self, spark, given, tmp_path):
        tracker = Tracker(spark, f"{tmp_path}/tracking")
        row_counts = []
        table_names = (
            "components",
            "trial_links",
            "parameters",
            "artifacts",
            "metrics",
        )
        for _ in range(2):
            run_experiment(
                spark,
                "e",
                given.train,
                given.wordpieces,
                f"{tmp_path}/e",
                tracker.folder,
            )
            row_counts.append([tracker.table(name).count() for name in table_names])
        assert (
            row_counts[0] == row_counts[1]
            and row_counts[0][:2] == [4, 5]
            and all(row_counts[0])
        )


class TestRequests:
    @pytest.fixture
    def paths(self, given, tmp_path):
        payloads = [
            ("application/json", '["good", "bad"]'),
            ("text/plain", "bad"),
            ("text/csv", "1"),
        ]
        rows = [
            (i, timestamp_at(0), None, *payload) for i, payload in enumerate(payloads)
        ] * 2
        requests_path = append_parquet_file(
            tmp_path / "requests", "endpoint_requests", rows
        )
        return (
            requests_path,
            given.model,
            f"{tmp_path}/responses",
            f"{tmp_path}/quarantine",
        )

    def test_strict_validation_fails_after_quarantining(self, spark, paths):
        assert serving.validate_requests(spark, paths[0], paths[3]) == 2
        with pytest.raises(ValueError, match="2 requests were rejected"):
            serving.validate_requests(spark, paths[0], paths[3], strict=True)
        quarantined_df = spark.read.parquet(paths[3]).select("body", "reason")
        assert_same_rows(
            quarantined_df, [("bad", "unsupported_type"), ("1", "bad_csv")]
        )

    def test_custom_load_decode_and_predict_hooks(self, spark, paths):
        decode_calls = spark.sparkContext.accumulator(0)

        def decode(body, content_type):
            decode_calls.add(1)
            if content_type != "text/plain":
                raise ValueError("plain text only")
            return [body, body * 2]

        def predict(texts, model):
            return [[len(text), model] for text in texts]

        serving.score_requests(spark, *paths, load=len, decode=decode, predict=predict)
        stub_model = float(len(paths[1]))
        expected = [(1, 0, [3.0, stub_model]), (1, 1, [6.0, stub_model])]
        assert_same_rows(spark.read.parquet(paths[2]), expected)
        reasons_df = spark.read.parquet(paths[3]).select("reason")
        assert collect_rows(reasons_df) == [("rejected: plain text only",)] * 2
        assert decode_calls.value == 3

    def test_predict_hook_receives_saved_model(self, spark, paths):
        serving.score_requests(
            spark, *paths, predict=lambda texts, model: 2 * model.outputs(texts)
        )
        assert_same_rows(
            spark.read.parquet(paths[2]), [(0, 0, [-2.0, 2.0]), (0, 1, [2.0, -2.0])]
        )


class TestCommandLine:
    def test_every_job_has_help(self, capsys):
        for job in cli.JOBS:
            with pytest.raises(SystemExit, match="0"):
                cli.main([job.__name__.replace("_", "-"), "--help"])
            assert "--" in capsys.readouterr().out

    def test_end_to_end_from_raw_data_to_scored_files(
        self, spark, given, tmp_path, capsys
    ):
        (tmp_path / "store/b/batch/input").mkdir(parents=True)
        (tmp_path / "store/b/batch/input/new.csv").write_text(",good\n,bad\n")
        group_args = f"--registry {tmp_path}/r --group g"
        encoder_args = f"--wordpieces {given.wordpieces}"
        storage_args = f"--objects {tmp_path}/store --results {tmp_path}/store --outcomes {tmp_path}/o"
        for command in (
            f"run-workflow {group_args} {encoder_args} --raw {given.train} --output {tmp_path}/w --epochs 2",
            f"set-status {group_args} --version 1",
            f"batch-score-approved {group_args} {storage_args}",
        ):
            cli.main(command.split())
        assert (
            json.loads(capsys.readouterr().out.splitlines()[0])["classifier"]["version"]
            == 1
        )
        lines = (tmp_path / "store/b/batch/output/new.csv.out").read_text().split()
        scores = [json.loads(f"[{line}]") for line in lines]
        assert [(pos > neg, version) for neg, pos, version in scores] == [
            (True, 1),
            (False, 1),
        ]

        paths = (
            f"{tmp_path}/w/classifier/model",
            f"{tmp_path}/w/examples/test",
            f"{tmp_path}/e",
        )
        report = evaluation.evaluate_per_class(spark, *paths)
        assert json.loads((tmp_path / "e/evaluation.json").read_text()) == report
        assert list(report) == [
            "0",
            "1",
            "macro avg",
            "weighted avg",
            "accuracy",
            "roc_auc",
        ]
