"""Training jobs. Each saves a self-contained model and writes its results to an output folder."""

import time
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tonemill.functions.arrays import from_matrix, to_matrix
from tonemill.models import linear
from tonemill.models.encoders import MeanEncoder, TrainableEncoder
from tonemill.models.minibatch import (
    Checkpoints,
    Network,
    Schedule,
    evaluate,
    train_in_shards,
)
from tonemill.models.model import Model, load_model, save_model
from tonemill.models.parameter_table import train_with_table
from tonemill.models.shards import ROWS_PER_SHARD, Shards
from tonemill.models.transformer import TransformerEncoder
from tonemill.operators import encoding
from tonemill.operators.ordering import with_row_number
from tonemill.plans.datasets import QUARANTINE, parse_once, quarantine_invalid_rows
from tonemill.plans.operations import training_metrics
from tonemill.session import run_concurrently
from tonemill.sources.datasets import read_encoded
from tonemill.sources.results import write_results_file
from tonemill.sources.tables import (
    SCHEMAS,
    records_to_dataframe,
    read_with_schema,
    overwrite_table,
)

EVAL_RESULTS = "eval_results.txt"
TRAIN_RESULTS = "train_results.txt"
LOGS = "logs"
SERIES = "series"

WARMUP_DECAY_SCHEDULE = Schedule()
CONSTANT_RATE_SCHEDULE = Schedule(
    batch_size=16,
    learning_rate=0.005,
    warmup_steps=0,
    decay=False,
    shuffle=False,
    max_gradient_norm=0.0,
)
EMBEDDING_FINETUNE_SCHEDULE = Schedule(
    batch_size=64,
    learning_rate=0.03,
    warmup_steps=0,
    stable_rate=0.06,
    rows_per_worker=25_000,
)
TRANSFORMER_FINETUNE_SCHEDULE = Schedule(
    learning_rate=0.0001, stable_rate=0.002, rows_per_worker=8_000
)
EXACT_STEPS_SCHEDULE = Schedule(epochs=3, learning_rate=0.1, warmup_steps=4)
N_EXACT_BATCHES = 8

# A transformer pass costs far more per row than a pass over precomputed embeddings.
_TEXTS_PER_SHARD = 1024
_MAX_TEXTS_IN_DOUBLE_PRECISION = 5_000


def train_classifier(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    model: str,
    output: str,
    schedule: Schedule = WARMUP_DECAY_SCHEDULE,
    encoded: bool = False,
) -> list[dict]:
    """Train a classifier on frozen text embeddings and evaluate it after each epoch.

    TRAIN and TEST are CSV datasets or, with ``encoded``, pre-encoded examples. A rerun resumes
    after the last completed epoch. Returns one record per epoch.
    """
    encoder = load_pretrained_encoder(spark, wordpieces)
    with frozen_shards(
        spark, {"train": train, "test": test}, encoder, output, encoded
    ) as shards:
        return fit_and_save(spark, *shards, encoder, schedule, model, output)


def train_and_chart(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    model: str,
    output: str,
    job_id: int,
    schedule: Schedule = WARMUP_DECAY_SCHEDULE,
    definitions: Mapping[str, str] | None = None,
    period_seconds: int = 1,
) -> list[dict]:
    """Train a classifier, save its logs, and extract metric time series from them for charting.

    OUTPUT/logs uses the ``job_logs`` schema, so any log job can read it. OUTPUT/series contains
    the ten default metrics, or those in ``definitions``. Returns one record per epoch.
    """
    history = train_classifier(spark, train, test, wordpieces, model, output, schedule)
    overwrite_table(_history_to_log_lines(spark, history, job_id), f"{output}/{LOGS}")
    training_metrics(
        spark, f"{output}/{LOGS}", f"{output}/{SERIES}", definitions, period_seconds
    )
    return history


def train_constant_rate(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    model: str,
    output: str,
    schedule: Schedule = CONSTANT_RATE_SCHEDULE,
    do_train: bool = True,
    do_eval: bool = True,
) -> dict:
    """Train at a constant learning rate on fixed batches, and write the history and test results.

    If ``do_train`` is false, the previously saved model is evaluated. Padding is masked out of
    text embeddings, so examples are never padded to a fixed length just to be embedded.
    """
    results = {}
    if do_train:
        encoder = load_pretrained_encoder(spark, wordpieces)
        with frozen_shards(spark, {"train": train}, encoder, output) as (shards,):
            network, history = train_in_shards(
                shards,
                Network.untrained(encoder.width),
                schedule,
                lambda network: {"n_train": shards.n_rows, **evaluate(network, shards)},
                Checkpoints(spark, f"{output}/checkpoints"),
            )
        save_model(spark, Model(encoder, network.head), model)
        curves = {
            name: [epoch[name] for epoch in history] for name in ("loss", "accuracy")
        }
        write_results_file(spark, f"{output}/{TRAIN_RESULTS}", curves)
        results["history"] = history
    if do_eval:
        saved_model = load_model(spark, model)
        with frozen_shards(spark, {"test": test}, saved_model.encoder, output) as (
            shards,
        ):
            results["test"] = evaluate(Network(saved_model.head), shards)
        write_results_file(spark, f"{output}/{EVAL_RESULTS}", results["test"])
    return results


def train_svm(
    spark: SparkSession,
    train: str,
    wordpieces: str,
    model: str,
    output: str,
    c: float = 1.0,
    encoded: bool = False,
    modules: str | None = None,
) -> dict:
    """Fit a linear SVM with calibrated probabilities on frozen text embeddings.

    TRAIN is a CSV dataset or, with ``encoded``, pre-encoded examples. If MODULES is given, each
    text is embedded as that pretrained transformer's hidden state for the first token.
    """
    encoder = load_pretrained_encoder(spark, wordpieces, modules)
    with frozen_shards(spark, {"train": train}, encoder, output, encoded) as (shards,):
        head, objective = linear.fit_svm(shards, encoder.width, c)
    save_model(spark, Model(encoder, head), model)
    results = {"n_train": shards.n_rows, "objective": objective}
    write_results_file(spark, f"{output}/{TRAIN_RESULTS}", results)
    return results


def finetune_encoder(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    model: str,
    output: str,
    schedule: Schedule = EMBEDDING_FINETUNE_SCHEDULE,
) -> list[dict]:
    """Fine-tune the pretrained embeddings jointly with a classifier head on CSV datasets."""
    encoder = load_pretrained_encoder(spark, wordpieces)
    return _finetune(spark, train, test, encoder, model, output, schedule)


def finetune_transformer(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    modules: str,
    model: str,
    output: str,
    schedule: Schedule = TRANSFORMER_FINETUNE_SCHEDULE,
) -> list[dict]:
    """Fine-tune a pretrained transformer's embeddings and MODULES with a two-layer classifier head.

    With more than 5,000 training texts, the layers run in single precision during fine-tuning. The
    weights, the optimiser state and all scores from the saved model stay in double precision.
    """
    encoder = load_pretrained_encoder(spark, wordpieces, modules)
    return _finetune(spark, train, test, encoder, model, output, schedule)


def load_pretrained_encoder(
    spark: SparkSession, wordpieces: str, modules: str | None = None
) -> TrainableEncoder:
    """Load the pretrained mean-pooling encoder, or the transformer if ``modules`` is given."""
    mean_encoder = MeanEncoder.from_table(
        read_with_schema(spark, wordpieces, "wordpieces")
    )
    if not modules:
        return mean_encoder
    return TransformerEncoder.from_table(
        mean_encoder, read_with_schema(spark, modules, "transformer_weights")
    )


def shard_exact_batches(examples: DataFrame, n_batches: int) -> Shards:
    """Assign examples to batches round-robin in ``id`` order; each batch spans all shards."""
    row_numbers = with_row_number(examples.select("id"), [], ["id"], "number")
    batch_id = col("number") % n_batches
    shard_size = n_batches * ROWS_PER_SHARD
    return Shards.deal(
        examples.join(row_numbers, "id"), rows_per_shard=shard_size, group=batch_id
    )


def fit_and_save(
    spark: SparkSession,
    train: Shards,
    test: Shards,
    encoder: TrainableEncoder,
    schedule: Schedule,
    model: str,
    output: str,
    start: Network | None = None,
) -> list[dict]:
    """Train on shards, then save the model and its final test metrics. Returns the history."""

    def evaluate_with_timing(network: Network) -> dict:
        start_time = time.perf_counter()
        metrics = evaluate(network, test, "eval_")
        elapsed = time.perf_counter() - start_time
        return metrics | {
            "eval_runtime": elapsed,
            "eval_samples_per_second": test.n_rows / elapsed,
        }

    def compute_epoch_metrics(network: Network) -> dict:
        train_metrics, test_metrics = run_concurrently(
            spark,
            lambda: evaluate(network, train),
            lambda: evaluate_with_timing(network),
        )
        row_counts = {"n_train": train.n_rows, "n_test": test.n_rows}
        return {
            "loss": train_metrics["loss"],
            **test_metrics,
            **row_counts,
            "time": time.time(),
        }

    checkpoints = Checkpoints(spark, f"{output}/checkpoints")
    start = start or Network.untrained(encoder.width)
    trainer = train_with_table if start.encoder else train_in_shards
    network, history = trainer(
        train, start, schedule, compute_epoch_metrics, checkpoints
    )
    save_model(spark, Model(network.encoder or encoder, network.head), model)
    final_metrics = {
        name: value for name, value in history[-1].items() if name.startswith("eval_")
    }
    write_results_file(
        spark, f"{output}/{EVAL_RESULTS}", final_metrics | {"epoch": len(history)}
    )
    return history


@contextmanager
def frozen_shards(
    spark: SparkSession,
    datasets: dict[str, str],
    encoder: TrainableEncoder,
    output: str,
    encoded: bool = False,
) -> Iterator[list[Shards]]:
    """Embed each named dataset once and cache the embeddings until the context exits."""
    if encoded:
        features = encoding.token_vector(encoder)
    else:
        features = encoding.text_vector("text", encoder)
    with _cached_shards(
        spark, datasets, encoder, features.alias("features"), output, encoded
    ) as shards:
        yield shards


@contextmanager
def _cached_shards(
    spark: SparkSession,
    datasets: dict[str, str],
    encoder: TrainableEncoder,
    inputs: Column,
    output: str,
    encoded: bool = False,
    rows_per_shard: int | None = None,
) -> Iterator[list[Shards]]:
    def encode_texts(df: DataFrame) -> DataFrame:
        return (
            encoding.repartition_for_encoder(df, encoder)
            .select("*", inputs)
            .drop("text")
        )

    def build_shards(name: str) -> Shards:
        if encoded:
            return Shards.deal(
                read_encoded(spark, datasets[name]).select("id", "label", inputs)
            )
        examples, invalid_rows = parse_once(spark, datasets[name], encode_texts)
        shards, _ = run_concurrently(
            spark,
            lambda: Shards.deal(examples, rows_per_shard=rows_per_shard),
            lambda: quarantine_invalid_rows(
                invalid_rows, f"{output}/{QUARANTINE}/{name}"
            ),
        )
        return shards

    with ExitStack() as stack:
        yield run_concurrently(
            spark,
            *(
                lambda name=name: stack.enter_context(build_shards(name))
                for name in datasets
            ),
        )


def _finetune(
    spark: SparkSession,
    train: str,
    test: str,
    encoder: TrainableEncoder,
    model: str,
    output: str,
    schedule: Schedule,
) -> list[dict]:
    tokens = encoding.token_indexes("text", encoder).alias("tokens")
    datasets = {"train": train, "test": test}
    is_transformer = isinstance(encoder, TransformerEncoder)
    shard_size = _TEXTS_PER_SHARD if is_transformer else None
    with _cached_shards(
        spark, datasets, encoder, tokens, output, rows_per_shard=shard_size
    ) as shards:
        if is_transformer and shards[0].n_rows > _MAX_TEXTS_IN_DOUBLE_PRECISION:
            encoder = replace(encoder, precision=np.float32)
        initial_network = _fit_linear_probe(shards[0], encoder)
        return fit_and_save(
            spark, *shards, encoder, schedule, model, output, initial_network
        )


def _fit_linear_probe(train: Shards, encoder: TrainableEncoder) -> Network:
    """Fit a linear head on the frozen encoder and return the initial network for fine-tuning.

    A zero-initialised head would backpropagate uninformative gradients into the pretrained layers
    (Kumar et al., 2022). A transformer's hidden layer is initialised to the identity, with a bias
    that keeps its pre-activations positive.
    """

    def embed_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        embeddings = from_matrix(encoder.embed(shard["tokens"]))
        return shard.drop_columns("tokens").append_column("features", embeddings)

    def compute_moment_sums(shard: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [(to_matrix(shard["features"]) ** power).sum(axis=0) for power in (1, 2)]
        )

    with train.map(embed_shard) as shards:
        if not isinstance(encoder, TransformerEncoder):
            return Network(linear.fit_classifier(shards, encoder.width)[0], encoder)
        # Ridge keeps weights from exploding where normalised hidden states have near-zero variance.
        head, _ = linear.fit_classifier(shards, encoder.width, ridge=1.0)
        mean, mean_square = (
            shards.total(compute_moment_sums, (2, encoder.width)) / shards.n_rows
        )
    shift = 4 * np.sqrt(np.abs(mean_square - mean**2)) - mean
    shifted_encoder = encoder.with_hidden_layer(np.eye(encoder.width), shift)
    return Network(
        replace(head, bias=head.bias - head.weights @ shift), shifted_encoder
    )


def _history_to_log_lines(
    spark: SparkSession, history: list[dict], job_id: int
) -> DataFrame:
    """Build ``job_logs`` rows, hashing job and epoch into ``log_id`` so runs can share a table."""
    records = [
        {"log_id": epoch["epoch"], "job_id": job_id, "line": epoch["line"]}
        | {"logged_at": datetime.fromtimestamp(epoch["time"], UTC)}
        for epoch in history
    ]
    logs_df = records_to_dataframe(spark, records, SCHEMAS["job_logs"])
    return logs_df.withColumn("log_id", xxhash64("job_id", "log_id"))
