"""Mini-batch training of a classifier head with Adam.

Running one Spark job per 32 examples does not scale to a large corpus. There are two alternatives:

* ``train_in_shards`` uses local SGD with small batches (Stich, 2019). Each epoch is split into
  rounds, in which workers train on their own batches in parallel and their results are averaged.
  With one worker this is equivalent to sequential training.
* ``train_synchronously`` distributes large batches across the cluster and takes one step per batch.

Shards contain ``label`` and ``features`` columns. Use ``parameter_table`` to train the encoder too.
"""

import hashlib
import io
import json
import logging
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tonemill.functions.arrays import sum_by_key, to_matrix
from tonemill.models.encoders import Parameters, TrainableEncoder
from tonemill.models.model import CLASSIFIER, Head
from tonemill.models.shards import Rounds, Shards
from tonemill.sources import files

logger = logging.getLogger(__name__)

# Adam's first and second moment decay rates, and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
# Each worker transfers its own copy of the parameters, so higher counts must be set explicitly.
_MAX_AUTOMATIC_WORKERS = 48


@dataclass(frozen=True)
class Schedule:
    """The hyperparameters of a training run.

    The rate warms up to ``learning_rate`` over ``warmup_steps`` and, with ``decay``, decays
    linearly to 0. The default suits a zero-initialised head. Set ``max_gradient_norm`` to 0 to
    disable gradient clipping.

    Regardless of corpus size, ``workers`` tasks train in parallel and are averaged ``rounds`` times
    per epoch. Set ``workers`` to the number of cores to use. Warm-up and decay count batches across
    all workers. The learning rate is scaled by the worker count so that the averaged update matches
    that of one worker processing every batch (Goyal et al., 2017). It rises above ``learning_rate``
    only gradually, since Adam's first steps overshoot, and is never scaled up beyond
    ``stable_rate``.

    If ``rows_per_worker`` is positive, workers are added, up to 48 in total, to stay within that
    limit per round. This depends only on the row count, so results are the same on any cluster.
    """

    epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 0.05
    warmup_steps: int = 500
    decay: bool = True
    shuffle: bool = True
    max_gradient_norm: float = 1.0
    seed: int = 42
    workers: int = 4
    rounds: int = 2
    stable_rate: float = 0.4
    rows_per_worker: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.epochs,
                self.batch_size,
                self.workers,
                self.rounds,
                self.learning_rate,
            )
            <= 0
        ):
            raise ValueError(f"counts and the learning rate must be positive: {self}")

    def for_rows(self, n_rows: int) -> "Schedule":
        """Return the schedule with its worker count scaled for ``n_rows`` examples."""
        if self.rows_per_worker <= 0:
            return self
        n_workers = math.ceil(n_rows / (self.rounds * self.rows_per_worker))
        return replace(
            self, workers=max(self.workers, min(n_workers, _MAX_AUTOMATIC_WORKERS))
        )

    def boosted(self, rate: float, steps: float) -> float:
        """Return a worker's scaled learning rate after ``steps`` local steps."""
        factor = min(max(self.stable_rate / self.learning_rate, 1), self.workers)
        return min(factor * rate, self.learning_rate * math.sqrt(1 + steps))

    def rate(self, step: float, total_steps: int) -> float:
        """Return the learning rate at a zero-based step."""
        if step < self.warmup_steps:
            return self.learning_rate * step / self.warmup_steps
        if self.decay:
            return (
                self.learning_rate
                * (total_steps - step)
                / (total_steps - self.warmup_steps)
            )
        return self.learning_rate


@dataclass(frozen=True)
class TrainingRound:
    """One ``round`` of a run over ``n_rows`` examples, at position ``place`` in its ``epoch``."""

    schedule: Schedule
    n_rows: int
    epoch: int
    place: int
    round: int

    def batches(
        self, blocks: Iterable[pa.RecordBatch], rows_done: int = 0
    ) -> Iterator[tuple[pa.RecordBatch, float, float]]:
        """Yield a worker's mini-batches, each with its prior step count and learning rate."""
        schedule = self.schedule
        for block in blocks:
            seed = [
                schedule.seed,
                block["shard"][0].as_py(),
                self.epoch * schedule.shuffle,
            ]
            shuffled = block.take(np.random.default_rng(seed).permutation(len(block)))
            for start in range(0, len(block), schedule.batch_size):
                steps, rate = self.pace(rows_done + start)
                batch = shuffled.slice(start, schedule.batch_size)
                yield batch, steps, schedule.boosted(rate, steps)
            rows_done += len(block)

    def pace(self, rows_done: float) -> tuple[float, float]:
        """Return a worker's step count and base learning rate ``rows_done`` rows into the round."""
        schedule = self.schedule
        epoch_steps = max(math.ceil(self.n_rows / schedule.batch_size), 1)
        round_steps = math.ceil(epoch_steps / (schedule.workers * schedule.rounds))
        rounds_done = self.epoch * schedule.rounds + self.place
        steps = rounds_done * round_steps + min(
            rows_done / schedule.batch_size, round_steps - 1
        )
        global_step = steps * epoch_steps / (round_steps * schedule.rounds)
        return steps, schedule.rate(global_step, schedule.epochs * epoch_steps)


def epoch_rounds(schedule: Schedule, n_rows: int, epoch: int) -> list[TrainingRound]:
    """Return an epoch's rounds in execution order."""
    rng = np.random.default_rng([schedule.seed, epoch * schedule.shuffle])
    order = enumerate(rng.permutation(schedule.rounds).tolist())
    return [
        TrainingRound(schedule, n_rows, epoch, index, round_id)
        for index, round_id in order
    ]


@dataclass(frozen=True, eq=False)
class Network:
    """The trainable part of a model: a classifier head and, unless it is frozen, the encoder."""

    head: Head
    encoder: TrainableEncoder | None = None

    @classmethod
    def untrained(cls, width: int) -> "Network":
        """Create a network with a zero-initialised two-logit head over frozen features."""
        return cls(Head(CLASSIFIER, np.zeros((2, width)), np.zeros(2)))

    @property
    def values(self) -> np.ndarray:
        """All trainable parameters except the embeddings, flattened into one vector."""
        return self._join(self._parameters)

    def with_values(self, values: np.ndarray) -> "Network":
        """Return a network whose arrays are views of ``values`` and reflect in-place updates."""
        parameters, start = {}, 0
        for name, array in self._parameters.items():
            parameters[name] = values[start : start + array.size].reshape(array.shape)
            start += array.size
        head = replace(
            self.head, weights=parameters["weights"], bias=parameters["bias"]
        )
        return Network(head, self.encoder and self.encoder.with_parameters(parameters))

    def gradient(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the gradient of the batch's summed cross-entropy, flattened like ``values``.

        With an encoder, also return the batch's distinct tokens and their embedding gradients.
        """
        if self.encoder:
            vectors, backward = self.encoder.forward(batch["tokens"])
        else:
            vectors = to_matrix(batch["features"])
            backward = None
        errors = np.exp(self._log_probabilities(vectors))
        errors[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
        head_grads = {"weights": errors.T @ vectors, "bias": errors.sum(axis=0)}
        if not backward:
            return (self._join(head_grads),)
        encoder_grads, token_grads = backward(errors @ self.head.weights)
        tokens = batch["tokens"].flatten().to_numpy()
        return self._join(head_grads | encoder_grads), *sum_by_key(tokens, token_grads)

    def tally(self, shard: pa.RecordBatch) -> np.ndarray:
        """Return a shard's summed loss and confusion matrix as ``[loss, tn, fp, fn, tp]``."""
        if self.encoder:
            vectors = self.encoder.embed(shard["tokens"])
        else:
            vectors = to_matrix(shard["features"])
        labels = shard["label"].to_numpy()
        log_probs = self._log_probabilities(vectors)
        confusion_counts = np.bincount(
            2 * labels + log_probs.argmax(axis=1), minlength=4
        )
        return np.array(
            [-log_probs[np.arange(len(shard)), labels].sum(), *confusion_counts]
        )

    @property
    def _parameters(self) -> Parameters:
        encoder_parameters = self.encoder.dense_parameters if self.encoder else {}
        return {
            "weights": self.head.weights,
            "bias": self.head.bias,
            **encoder_parameters,
        }

    def _join(self, arrays: Parameters) -> np.ndarray:
        return np.concatenate([arrays[name].ravel() for name in self._parameters])

    def _log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = vectors @ self.head.weights.T + self.head.bias
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def evaluate(network: Network, shards: Shards, prefix: str = "") -> dict[str, float]:
    """Compute a network's mean loss, accuracy, precision, recall and F1 in one pass."""
    loss, tn, fp, fn, tp = shards.total(network.tally, (5,)).tolist()
    fractions = {
        "loss": (loss, shards.n_rows),
        "accuracy": (tn + tp, shards.n_rows),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        prefix + name: num / (denom or 1) for name, (num, denom) in fractions.items()
    }


def train_in_shards(
    shards: Shards,
    start: Network,
    schedule: Schedule,
    measure: Callable[[Network], dict] = lambda network: {},
    checkpoints: "Checkpoints | None" = None,
) -> tuple[Network, list[dict]]:
    """Train with small batches, reading every example once per epoch.

    Returns the network and its history. Each entry has the ``epoch``, its last ``learning_rate``,
    the metrics from ``measure``, the corresponding log ``line``, and the head's ``weights`` and
    ``bias``. With ``checkpoints``, a rerun resumes after the last completed epoch.
    """
    state = init_adam_state(start)
    history = []
    schedule = schedule.for_rows(shards.n_rows)
    if checkpoints:
        run_id = run_name(shards, schedule, start)
        state, history = checkpoints.latest(run_id) or (state, history)
    with shards.in_rounds(schedule.workers, schedule.rounds) as rounds:
        for epoch in range(len(history), schedule.epochs):
            for round_ in epoch_rounds(schedule, shards.n_rows, epoch):
                (state,) = train_round(rounds, start, state[None], [round_])
            history.append(evaluate_epoch(start.with_values(state[0]), round_, measure))
            if checkpoints:
                checkpoints.save(run_id, state, history)
    return start.with_values(state[0]), history


def train_round(
    rounds: Rounds, layout: Network, states: np.ndarray, turns: Sequence[TrainingRound]
) -> np.ndarray:
    """Train several runs in one pass over a round's rows. ``turns`` has one entry per run."""

    def train_worker(blocks: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_states, n_rows = states.copy(), 0
        for block in blocks:
            for state, round_ in zip(local_states, turns):
                network = layout.with_values(state[0])
                for batch, steps, rate in round_.batches([block], n_rows):
                    (gradient,) = network.gradient(batch)
                    adam_step(
                        state, gradient / len(batch), steps, rate, round_.schedule
                    )
            n_rows += len(block)
        return np.append(local_states - states, 1) * n_rows

    sums = rounds.total(turns[0].round, train_worker, (states.size + 1,))
    return states + sums[:-1].reshape(states.shape) / max(sums[-1], 1)


def evaluate_epoch(
    network: Network, last: TrainingRound, measure: Callable[[Network], dict]
) -> dict:
    """Compute and log an epoch's metrics, and return its history entry."""
    metrics = {
        **measure(network),
        "learning_rate": last.pace(math.inf)[1],
        "epoch": last.epoch + 1,
    }
    logger.info("%s", metrics)
    return metrics | {"line": str(metrics)} | network.head.to_record()


@dataclass(frozen=True)
class TrainingStep:
    """A synchronous step's pre-update mean ``loss`` (None if no rows) and updated ``network``."""

    number: int
    learning_rate: float
    loss: float | None
    network: Network


def run_synchronous_steps(
    shards: Shards, start: Network, schedule: Schedule, n_batches: int
) -> Iterator[TrainingStep]:
    """Run one optimiser step per shard group in each epoch. Groups are numbered from 0.

    The result matches sequential training regardless of cluster size.
    """
    state = init_adam_state(start)
    total_steps = schedule.epochs * n_batches
    network = start.with_values(state[0])

    def compute_partial_sums(shard: pa.RecordBatch) -> np.ndarray:
        return np.append(
            *network.gradient(shard), [network.tally(shard)[0], len(shard)]
        )

    for step in range(total_steps):
        sums = shards.total(
            compute_partial_sums, (state.shape[1] + 2,), step % n_batches
        )
        (loss, n_rows), rate = sums[-2:].tolist(), schedule.rate(step, total_steps)
        adam_step(state, sums[:-2] / max(n_rows, 1), step, rate, schedule)
        updated_network = start.with_values(state[0].copy())
        yield TrainingStep(
            step, rate, loss / n_rows if n_rows else None, updated_network
        )


def train_synchronously(
    shards: Shards, start: Network, schedule: Schedule, n_batches: int
) -> Iterator[Network]:
    """Yield the network at the end of each epoch of :func:`run_synchronous_steps`."""
    steps = run_synchronous_steps(shards, start, schedule, n_batches)
    return (step.network for step in steps if (step.number + 1) % n_batches == 0)


@dataclass(frozen=True)
class Checkpoints:
    """Stores the optimiser state after each epoch, keyed by a hash of the data and settings."""

    spark: SparkSession
    folder: str

    def new_folder(self, run_id: str) -> str:
        """Return a unique path for a state table. The checkpoint then stores only that path."""
        return f"{self.folder}/{run_id}-tables/{uuid.uuid4().hex}"

    def save(self, run_id: str, state: np.ndarray, history: list[dict]) -> None:
        """Write a checkpoint for the last epoch in ``history``."""
        content = io.BytesIO()
        np.savez(content, state=state, history=json.dumps(history))
        path = f"{self.folder}/{run_id}/epoch-{len(history):05d}.npz"
        files.write_bytes_atomic(self.spark, path, content.getvalue())

    def latest(self, run_id: str) -> tuple[np.ndarray, list[dict]] | None:
        """Return the state and history from the run's latest checkpoint, if one exists."""
        names = files.list_names(self.spark, f"{self.folder}/{run_id}")
        if not names:
            return None
        content = files.read_bytes(self.spark, f"{self.folder}/{run_id}/{names[-1]}")
        checkpoint = np.load(io.BytesIO(content))
        return checkpoint["state"], json.loads(checkpoint["history"].item())


def init_adam_state(network: Network) -> np.ndarray:
    """Return the initial Adam state: the parameters and zeroed first and second moments."""
    return np.pad(network.values[None], ((0, 2), (0, 0)))


def adam_step(
    state: np.ndarray,
    gradient: np.ndarray,
    steps_taken: float | np.ndarray,
    rate: float,
    schedule: Schedule,
) -> None:
    """Apply one Adam update to ``state`` in place."""
    if schedule.max_gradient_norm:
        norm_ratio = np.linalg.norm(gradient) / schedule.max_gradient_norm
        gradient = gradient / norm_ratio if norm_ratio > 1 else gradient
    values, mean, mean_sq = state
    # Reuse one buffer for all terms; allocating one for each costs more than the arithmetic.
    buffer = gradient - mean
    mean += np.multiply(buffer, 1 - _MEAN_DECAY, out=buffer)
    np.subtract(np.square(gradient, out=buffer), mean_sq, out=buffer)
    mean_sq += np.multiply(buffer, 1 - _SQUARE_DECAY, out=buffer)
    np.sqrt(
        np.divide(mean_sq, 1 - _SQUARE_DECAY ** (steps_taken + 1), out=buffer),
        out=buffer,
    )
    np.divide(mean, np.add(buffer, _EPSILON, out=buffer), out=buffer)
    values -= np.multiply(
        buffer, rate / (1 - _MEAN_DECAY ** (steps_taken + 1)), out=buffer
    )


def run_name(shards: Shards, settings: object, start: Network) -> str:
    """Derive a run ID by hashing the examples, settings and initial encoder parameters."""
    digest = hashlib.sha256(repr((shards.fingerprint(), settings)).encode())
    for array in start.encoder.parameters.values() if start.encoder else ():
        digest.update(array.tobytes())
    return digest.hexdigest()[:16]
