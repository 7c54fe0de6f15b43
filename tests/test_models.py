import math
import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc

from tests import made_up, plain
from tests.compare import assert_same_rows, collect_rows
from tests.event_log import measured
from tests.made_up import frame
from tonemill.models import shards as sharding
from tonemill.models.encoders import HashedEncoder
from tonemill.models.minibatch import (
    Checkpoints,
    Network,
    Schedule,
    evaluate,
    train_in_shards,
    train_synchronously,
)
from tonemill.models.model import Head, Model, load_model, save_model
from tonemill.models.shards import Shards
from tonemill.operators import scoring

TEXTS = ["this movie is good", "", "bad bad cafe!", "sucks"]


def create_features_df(spark, vectors, labels, label_type="bigint"):
    rows = zip(
        range(len(labels)),
        np.asarray(labels).tolist(),
        np.asarray(vectors, float).tolist(),
    )
    return frame(spark, f"id bigint, label {label_type}, features array<double>", rows)


@pytest.fixture(scope="module")
def noisy():
    labels = np.repeat([0, 1], 300)
    return (
        np.random.default_rng(0).normal(size=(600, 3)) + labels[:, None] * [2, 1, 0],
        labels,
    )


def make_encoders():
    mean_encoder = made_up.encoder(max_length=6)
    transformer = made_up.make_transformer(6).with_hidden_layer(np.eye(3), np.ones(3))
    return [
        mean_encoder,
        transformer,
        HashedEncoder.over(mean_encoder.vocabulary, width=3),
    ]


@pytest.mark.parametrize(
    "encoder", make_encoders()[:2], ids=lambda encoder: encoder.kind
)
def test_gradients_match_finite_differences(encoder):
    base_network = Network(made_up.head(), encoder)
    params = np.append(base_network.values, encoder.parameters["embeddings"])
    params += np.random.default_rng(1).normal(0, 0.2, len(params))
    batch = pa.record_batch(
        {"tokens": encoder.encode(pa.array(TEXTS)), "label": [0, 1, 1, 0]}
    )

    def build_network(values):
        network = base_network.with_values(values)
        embeddings = values[len(base_network.values) :].reshape(-1, 3)
        return Network(
            network.head, network.encoder.with_parameters({"embeddings": embeddings})
        )

    def loss(values):
        return build_network(values).tally(batch)[0]

    numerical_grad = [
        (loss(params + d) - loss(params - d)) / 2e-6 for d in 1e-6 * np.eye(len(params))
    ]
    dense_grad, token_ids, token_grads = build_network(params).gradient(batch)
    embedding_grad = np.zeros_like(encoder.parameters["embeddings"])
    embedding_grad[token_ids] = token_grads
    assert np.append(dense_grad, embedding_grad) == pytest.approx(
        numerical_grad, abs=1e-6
    )


@pytest.mark.parametrize("encoder", make_encoders(), ids=lambda encoder: encoder.kind)
def test_copied_model_produces_identical_predictions(spark, tmp_path, encoder):
    model = Model(
        encoder, Head("svm", np.array([[0.1, 1 / 3, -7]]), np.array([0.3]), (-1.5, 0.2))
    )
    save_model(spark, model, str(tmp_path / "saved"))
    loaded = load_model(
        spark, str(shutil.copytree(tmp_path / "saved", tmp_path / "copy"))
    )
    texts_df = frame(spark, "text string", zip([*TEXTS, "good " * 20, None]))
    assert collect_rows(scoring.predict(texts_df, loaded)) == collect_rows(
        scoring.predict(texts_df, model)
    )


@pytest.mark.parametrize("name", ["model.json", "vocabulary.json", "encoder.npz"])
@pytest.mark.parametrize("cut_short", [False, True])
def test_load_model_rejects_missing_or_truncated_files(
    spark, tmp_path, name, cut_short
):
    saved_dir = tmp_path / "saved"
    copy_dir = tmp_path / "copy"
    save_model(spark, made_up.model(), str(saved_dir))
    shutil.copytree(saved_dir, copy_dir, ignore=shutil.ignore_patterns(name, ".*"))
    if cut_short:
        (copy_dir / name).write_bytes((saved_dir / name).read_bytes()[:-9])
    with pytest.raises(ValueError, match="not a complete model"):
        load_model(spark, str(copy_dir))


def test_predicted_label_uses_margin_not_probability(spark):
    head = Head("svm", np.zeros((1, 3)), np.array([0.1]), (-1.0, 1.0))
    predictions_df = scoring.predict(
        frame(spark, "text string", [("ok",)]), Model(made_up.encoder(), head)
    )
    positive_prob = 1 / (1 + math.exp(0.9))
    assert_same_rows(predictions_df, [(0.1, 1 - positive_prob, positive_prob, 1)])


def test_tree_aggregation_sums_across_many_tasks(spark, noisy, monkeypatch):
    monkeypatch.setattr(sharding, "_SHARDS_PER_TASK", 1)
    monkeypatch.setattr(sharding, "_FAN_IN", 3)
    with Shards.deal(create_features_df(spark, *noisy), rows_per_shard=30) as shards:
        total = shards.total(
            lambda s: np.array([1, len(s), sum(s["id"].to_pylist())]), (3,)
        )
    assert total.tolist() == [20, 600, sum(range(600))]


def test_sums_are_deterministic_after_cache_loss_and_task_retry(spark, noisy):
    def flaky_sum(shard):
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return np.cumsum(shard["features"].to_pylist(), axis=0).sum(axis=0)

    with Shards.deal(
        create_features_df(spark, *noisy).repartition(5), rows_per_shard=100
    ) as shards:
        expected = shards.total(flaky_sum, (3,))
        spark.catalog.clearCache()
        assert shards.total(flaky_sum, (3,)).tolist() == expected.tolist()


def test_single_worker_matches_sequential_adam(spark, noisy):
    schedule = Schedule(
        2, 64, learning_rate=0.1, warmup_steps=5, seed=3, workers=1, rounds=1
    )
    batches = []
    for epoch in range(2):
        indices = np.random.default_rng([3, 0, epoch]).permutation(600)
        batches += [
            (noisy[0][i], noisy[1][i]) for i in np.split(indices, range(64, 600, 64))
        ]
    learning_rates = [0.1 * min(t / 5, (20 - t) / 15) for t in range(20)]
    with Shards.deal(create_features_df(spark, *noisy)) as shards:
        network, _ = train_in_shards(shards, Network.untrained(3), schedule)
    expected = plain.run_adam(batches, learning_rates)[-1]
    assert network.head.weights == pytest.approx(np.array(expected["weights"]))


def test_sharded_training_is_independent_of_input_order_and_partitioning(spark, noisy):
    features_df = create_features_df(spark, *noisy)
    schedule = Schedule(8, 8, 0.1, 0)
    networks = []
    for input_df in (features_df, features_df.orderBy(desc("id")).repartition(3)):
        with Shards.deal(input_df, rows_per_shard=100) as shards:
            networks.append(train_in_shards(shards, Network.untrained(3), schedule)[0])
            assert (
                evaluate(networks[-1], shards)["loss"]
                < plain.fit_logistic_regression(*noisy)[1] + 0.02
            )
    assert networks[0].values.tolist() == networks[1].values.tolist()


def test_more_data_reduces_loss_at_low_learning_rate(spark):
    labels = np.arange(16_000) % 2
    vectors = np.random.default_rng(0).normal(np.outer(labels - 0.5, [2, 1, 0]))
    schedule = Schedule(epochs=1, batch_size=4, learning_rate=0.001)
    run_metrics = []
    for n_rows in (4_000, 16_000):
        features_df = create_features_df(spark, vectors[:n_rows], labels[:n_rows])
        with Shards.deal(features_df, rows_per_shard=400) as shards:
            network, _ = train_in_shards(shards, Network.untrained(3), schedule)
        run_metrics.append(
            plain.compute_metrics(
                labels, plain.compute_margins(network.head.to_record(), vectors)
            )
        )
    batches = [(vectors[i : i + 4], labels[i : i + 4]) for i in range(0, 16_000, 4)]
    head = plain.run_adam(
        batches, [schedule.rate(step, 4_000) for step in range(4_000)]
    )[-1]
    sequential_loss = plain.compute_metrics(
        labels, plain.compute_margins(head, vectors)
    )["loss"]
    assert run_metrics[1]["loss"] < min(
        run_metrics[0]["loss"] - 0.05, sequential_loss + 0.05
    )


def test_training_resumes_after_last_completed_epoch(spark, noisy, tmp_path):
    checkpoints = Checkpoints(spark, str(tmp_path))
    initial_network = Network.untrained(3)
    evaluated_networks = []

    def fail_on_third_epoch(network):
        evaluated_networks.append(network)
        if len(evaluated_networks) == 3:
            raise InterruptedError
        return {}

    def train(vectors, labels):
        with Shards.deal(
            create_features_df(spark, vectors, labels), rows_per_shard=200
        ) as shards:
            resumed = train_in_shards(
                shards, initial_network, Schedule(), fail_on_third_epoch, checkpoints
            )
            assert resumed[1] == train_in_shards(shards, initial_network, Schedule())[1]

    with pytest.raises(InterruptedError):
        train(*noisy)
    train(*noisy)
    assert len(evaluated_networks) == 4
    train(noisy[0], 1 - noisy[1])
    assert len(evaluated_networks) == 7


@pytest.mark.parametrize("n_rows", [40, 600])
def test_every_round_uses_all_workers_regardless_of_input_size(spark, noisy, n_rows):
    def count_task_rows(blocks):
        return np.eye(5)[TaskContext.get().partitionId()] * sum(map(len, blocks))

    features_df = create_features_df(spark, noisy[0][:n_rows], noisy[1][:n_rows])
    with Shards.deal(features_df, rows_per_shard=50) as shards, shards.in_rounds(
        5, 2
    ) as rounds:
        row_counts = np.array(
            [
                rounds.total(round_index, count_task_rows, (5,))
                for round_index in range(2)
            ]
        )
    assert row_counts.sum() == n_rows and row_counts.min() > 0.6 * row_counts.mean()


def test_optimizer_steps_on_empty_batch(spark, noisy):
    vectors = noisy[0][298:301]
    labels = noisy[1][298:301]
    schedule = Schedule(epochs=1, learning_rate=0.1, warmup_steps=0, decay=False)
    with Shards.deal(
        create_features_df(spark, vectors, labels), group=col("id")
    ) as shards:
        (network,) = train_synchronously(
            shards, Network.untrained(3), schedule, n_batches=5
        )
    expected = plain.run_adam(
        [(vectors[t::5], labels[t::5]) for t in range(5)], [0.1] * 5
    )[-1]
    assert network.head.weights == pytest.approx(np.array(expected["weights"]))


def test_large_partial_sums_are_merged_before_reaching_driver(spark, tmp_path, noisy):
    width = 300_000
    with Shards.deal(create_features_df(spark, *noisy), rows_per_shard=50) as shards:
        with measured(spark, tmp_path) as job_metrics:
            total = shards.total(lambda shard: len(shard) * np.arange(width), (width,))
    assert np.array_equal(total, 600 * np.arange(width))
    assert job_metrics.bytes_returned < 1.5 * total.nbytes
