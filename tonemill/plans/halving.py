"""Hyperparameter search by successive halving (Jamieson and Talwalkar, 2016).

Reading the examples costs more than updating a linear head, so all active trials train on each
block while it is in memory, and share a single evaluation pass. Sixteen trials over four rounds
therefore take eight passes over the training data, compared with 128 for sixteen full runs.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tonemill.models.minibatch import (
    Checkpoints,
    Network,
    Schedule,
    init_adam_state,
    run_name,
    train_round,
    epoch_rounds,
)
from tonemill.models.model import Head, Model, save_model
from tonemill.models.shards import Shards
from tonemill.plans.training import frozen_shards, load_pretrained_encoder
from tonemill.plans.tuning import TRIALS, SearchSpace
from tonemill.sources.tables import records_to_dataframe, overwrite_table

TRIALS_SCHEMA = (
    "trial int, epochs int, learning_rate double, batch_size int, "
    "weights array<array<double>>, bias array<double>, objective double, kept boolean"
)


def tune_by_halving(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    output: str,
    space: SearchSpace = SearchSpace(),
    n_trials: int = 16,
    n_rounds: int = 4,
    warmup_steps: int = 500,
    workers: int = Schedule.workers,
    seed: int = 42,
) -> dict:
    """Tune hyperparameters on a small budget by pruning the worse half of the trials each round.

    Rounds end after 1, 2, 4, ... epochs, and trials are ranked by their loss on the test CSV
    dataset. Writes one row per trial per completed round to OUTPUT/trials, and the best model to
    OUTPUT/model. A restart resumes after the last completed round. Returns the best trial's
    final row.
    """
    if min(n_trials, n_rounds) < 1:
        raise ValueError("a search needs at least one trial and one round")
    base_schedule = Schedule(
        2 ** (n_rounds - 1), warmup_steps=warmup_steps, seed=seed, workers=workers
    )
    trial_params = {
        trial: space.settings(trial, seed) for trial in range(1, n_trials + 1)
    }
    encoder = load_pretrained_encoder(spark, wordpieces)
    checkpoints = Checkpoints(spark, f"{output}/rounds")
    initial_network = Network.untrained(encoder.width)

    def write_trials(history: list[list[dict]]) -> None:
        rows = [row for ranking in history for row in ranking]
        overwrite_table(
            records_to_dataframe(spark, rows, TRIALS_SCHEMA).coalesce(1),
            f"{output}/{TRIALS}",
        )

    with (
        frozen_shards(spark, {"train": train, "test": test}, encoder, output) as (
            train_shards,
            test_shards,
        ),
        train_shards.in_rounds(
            base_schedule.workers, base_schedule.rounds
        ) as worker_shards,
    ):
        run_id = run_name(
            train_shards,
            (base_schedule, trial_params, test_shards.fingerprint()),
            initial_network,
        )
        initial_states = np.stack([init_adam_state(initial_network)] * n_trials)
        states, history = checkpoints.latest(run_id) or (initial_states, [])
        if history:
            write_trials(history)
        for round_index in range(len(history), n_rounds):
            active_trials = _kept(history[-1]) if history else list(trial_params)
            schedules = [
                replace(base_schedule, **trial_params[trial]) for trial in active_trials
            ]
            for epoch in range(2**round_index // 2, 2**round_index):
                for round_specs in zip(
                    *(
                        epoch_rounds(schedule, train_shards.n_rows, epoch)
                        for schedule in schedules
                    )
                ):
                    states = train_round(
                        worker_shards, initial_network, states, round_specs
                    )
            ranking = _rank_trials(
                active_trials,
                [initial_network.with_values(state[0]) for state in states],
                test_shards,
            )
            epochs = {"epochs": 2**round_index}
            history.append(
                [row | trial_params[row["trial"]] | epochs for row in ranking]
            )
            states = states[np.isin(active_trials, _kept(ranking))]
            checkpoints.save(run_id, states, history)
            write_trials(history)

    best_trial = history[-1][0]
    save_model(spark, Model(encoder, Head.from_record(best_trial)), f"{output}/model")
    return best_trial


def _rank_trials(
    trials: Sequence[int], networks: Sequence[Network], test_shards: Shards
) -> list[dict]:
    """Rank trials by ascending loss, then trial number, and mark the better half as ``kept``."""

    def sum_losses(shard: pa.RecordBatch) -> np.ndarray:
        return np.array([network.tally(shard)[0] for network in networks])

    total_losses = test_shards.total(sum_losses, (len(trials),))
    mean_losses = (total_losses / max(test_shards.n_rows, 1)).tolist()
    return [
        {"trial": trial, "objective": loss, "kept": rank < max(len(trials) // 2, 1)}
        | network.head.to_record()
        for rank, (loss, trial, network) in enumerate(
            sorted(zip(mean_losses, trials, networks))
        )
    ]


def _kept(ranking: list[dict]) -> list[int]:
    return sorted(row["trial"] for row in ranking if row["kept"])
