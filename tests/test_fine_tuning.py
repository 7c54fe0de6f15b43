"""Tests for the pretrained transformer and for training with parameters stored in a table."""

import json
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests import made_up, plain
from tests.made_up import frame
from tonemill.models.minibatch import Network
from tonemill.models.model import Model, save_model
from tonemill.models.shards import Shards
from tonemill.models.transformer import TransformerEncoder
from tonemill.plans import serving, training
from tonemill.sources.datasets import write_labeled_csv

EXAMPLES = made_up.examples(90)
TOKENS = made_up.encoder().encode(pa.array(text for *_, text in EXAMPLES)).to_pylist()
INITIAL_NETWORK = Network(made_up.head(0.1), made_up.encoder())


def create_shards(spark, rows_per_shard=None):
    rows = [(i, label, tokens) for (i, label, _), tokens in zip(EXAMPLES, TOKENS)]
    examples_df = frame(spark, "id long, label long, tokens array<int>", rows)
    return Shards.deal(examples_df, rows_per_shard=rows_per_shard)


def run_lazy_adam(batches, learning_rate):
    """Return the head and embeddings after lazy Adam, which skips tokens absent from a batch."""
    params = {
        "weights": INITIAL_NETWORK.head.weights,
        "bias": INITIAL_NETWORK.head.bias,
    }
    params |= dict(enumerate(INITIAL_NETWORK.encoder.parameters["embeddings"]))
    moments = dict.fromkeys(params, (0, 0, 0))
    for batch in batches:
        gradients = {}
        for tokens, label in batch:
            vector = np.mean([params[token] for token in tokens], axis=0)
            exp_logits = np.exp(params["weights"] @ vector + params["bias"])
            error = (exp_logits / exp_logits.sum() - np.eye(2)[label]) / len(batch)
            token_grads = [
                (token, error @ params["weights"] / len(tokens)) for token in tokens
            ]
            for name, grad in [
                ("weights", np.outer(error, vector)),
                ("bias", error),
                *token_grads,
            ]:
                gradients[name] = gradients.get(name, 0) + grad
        clip_divisor = max(
            1, np.sqrt(sum((grad**2).sum() for grad in gradients.values()))
        )
        for name, grad in gradients.items():
            m, v, t = moments[name]
            m = 0.9 * m + 0.1 * grad / clip_divisor
            v = 0.999 * v + 0.001 * (grad / clip_divisor) ** 2
            moments[name] = m, v, t + 1
            denominator = np.sqrt(v / (1 - 0.999 ** (t + 1))) + 1e-8
            params[name] = (
                params[name] - learning_rate * m / (1 - 0.9 ** (t + 1)) / denominator
            )
    return params


def test_transformer_matches_reference_implementation():
    encoder = made_up.make_transformer(max_length=6)
    tokens = encoder.encode(pa.array(["this movie is good ok!", "", "bad"]))
    embeddings = encoder.parameters["embeddings"]
    expected = [
        plain.cls_hidden_state(embeddings[t], encoder.modules)
        for t in tokens.to_pylist()
    ]
    assert encoder.embed(tokens) == pytest.approx(np.array(expected), abs=1e-9)


@pytest.mark.parametrize(
    "change", [None, {"bias": [0.0]}, {"weights": [[0.0] * 3, [0.0], []]}]
)
def test_rejects_missing_module_or_invalid_shape(change):
    modules = made_up.make_transformer().modules
    if change:
        modules["layer2.key"] |= change
    else:
        del modules["layer2.key"]
    with pytest.raises(ValueError, match="layer2.key"):
        TransformerEncoder.over(made_up.encoder(), modules)


def test_float32_matches_float64_on_packed_sequences():
    fp64 = made_up.make_transformer().with_hidden_layer(np.eye(3), np.full(3, 9.0))
    fp32 = replace(fp64, precision=np.float32)
    tokens = fp64.encode(
        pa.array(["this movie is good", "", "bad ok " * 300, "sucks"] * 4)
    )
    assert fp32.embed(tokens) == pytest.approx(fp64.embed(tokens), abs=1e-4)
    batch = pa.record_batch({"tokens": tokens, "label": [0, 1] * 8})
    actual, expected = (
        Network(made_up.head(0.1), x).gradient(batch) for x in (fp32, fp64)
    )
    for grad, expected_grad in zip(actual, expected, strict=True):
        assert grad == pytest.approx(
            expected_grad, abs=2e-3 * np.abs(expected_grad).max()
        )


@pytest.mark.parametrize("shift", [-5000, 5000])
def test_attention_is_numerically_stable_for_extreme_scores(shift):
    """Shifting all keys adds a constant to each query's scores, so the softmax is unchanged."""
    encoder = made_up.make_transformer()
    tokens = encoder.encode(pa.array(["this movie is good ok!", "bad"]))
    shifted = encoder.with_parameters({"layer1.key.bias": np.array([shift, 0.0, 0.0])})
    assert shifted.embed(tokens) == pytest.approx(encoder.embed(tokens), abs=1e-9)


def test_transformer_uses_all_cores_for_single_csv_file(spark, tmp_path, monkeypatch):
    parse_once, file_counts = training.parse_once, []

    def parse_once_spy(*args):
        examples_df, invalid_rows = parse_once(*args)
        file_counts.append(len(examples_df.inputFiles()))
        return examples_df, invalid_rows

    monkeypatch.setattr(training, "parse_once", parse_once_spy)
    df = frame(spark, "id long, label long, text string", EXAMPLES)
    path = f"{tmp_path}/train"
    write_labeled_csv(df.coalesce(1), path)
    for encoder in (made_up.make_transformer(), made_up.encoder()):
        with training.frozen_shards(spark, {"train": path}, encoder, str(tmp_path)) as (
            shards,
        ):
            assert shards.n_rows == len(EXAMPLES)
    assert file_counts == [spark.sparkContext.defaultParallelism, 1]


def test_transformer_uses_all_cores_for_single_large_request(spark, tmp_path):
    paths = [
        f"{tmp_path}/{name}"
        for name in ("requests", "model", "responses", "quarantine")
    ]
    texts = [text for *_, text in EXAMPLES]
    model = Model(made_up.make_transformer(), made_up.head())
    request = (1, "application/json", json.dumps(texts))
    frame(
        spark, "request_id long, content_type string, body string", [request]
    ).write.parquet(paths[0])
    save_model(spark, model, paths[1])
    serving.score_requests(spark, *paths)
    responses_df = spark.read.parquet(paths[2])
    assert len(responses_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert [row.scores for row in responses_df.sort("pos").collect()] == model.outputs(
        texts
    ).tolist()


def test_embedding_fine_tuning_scales_workers_with_corpus_size():
    assert [
        training.EMBEDDING_FINETUNE_SCHEDULE.for_rows(n).workers for n in (10**4, 10**6)
    ] == [4, 20]


def test_mean_embedding_gradient_avoids_allocating_row_per_token_occurrence():
    rng, dim = np.random.default_rng(0), 64
    encoder = INITIAL_NETWORK.encoder.with_parameters(
        {"embeddings": rng.normal(size=(50, dim))}
    )
    network = Network(
        replace(INITIAL_NETWORK.head, weights=rng.normal(size=(2, dim))), encoder
    )
    tokens = rng.integers(50, size=(64, 500))
    batch = pa.record_batch({"tokens": tokens.tolist(), "label": [0, 1] * 32})
    tracemalloc.start()
    try:
        network.gradient(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * tokens.size * dim / 4
