"""Hyperparameter search with concurrent trials over one cached copy of the examples."""

import math
import random
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import cache, partial
from threading import Lock

from pyspark.sql import SparkSession

from tonemill.models.encoders import MeanEncoder
from tonemill.models.minibatch import Schedule
from tonemill.models.shards import Shards
from tonemill.plans.steps import StepRecorder
from tonemill.plans.training import fit_and_save, frozen_shards
from tonemill.session import run_concurrently
from tonemill.sources.tables import (
    records_to_dataframe,
    read_with_schema,
    overwrite_table,
)

TRIALS = "trials"
TRIALS_SCHEMA = (
    "trial int, learning_rate double, batch_size int, n_train bigint, n_test bigint, "
    "weights array<array<double>>, bias array<double>, objective double, best boolean"
)


@dataclass(frozen=True)
class SearchSpace:
    """A continuous range of learning rates and a discrete set of batch sizes."""

    lowest_rate: float = 0.001
    highest_rate: float = 0.1
    batch_sizes: Sequence[int] = (32, 64)

    def __post_init__(self) -> None:
        if not 0 < self.lowest_rate < self.highest_rate or not self.batch_sizes:
            raise ValueError(f"a range of the search is empty or reversed: {self}")

    def settings(self, trial: int, seed: int) -> dict:
        """Return a trial's hyperparameters, which are independent of the total number of trials.

        Learning rates follow the golden-ratio sequence on a log scale, so any number of trials
        covers the range evenly. Batch sizes are assigned round-robin.
        """
        rng = random.Random(seed)
        fraction = (rng.random() + trial * (math.sqrt(5) - 1) / 2) % 1
        shuffled_sizes = rng.sample(list(self.batch_sizes), len(self.batch_sizes))
        return {
            "learning_rate": self.lowest_rate
            * (self.highest_rate / self.lowest_rate) ** fraction,
            "batch_size": shuffled_sizes[trial % len(shuffled_sizes)],
        }


def tune(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    output: str,
    space: SearchSpace = SearchSpace(),
    n_trials: int = 2,
    at_once: int = 2,
    epochs: int = 1,
    warmup_steps: int = 500,
    seed: int = 42,
    workers: int = Schedule.workers,
) -> dict:
    """Tune the learning rate and batch size to minimise loss on the test CSV dataset.

    Each trial saves OUTPUT/trial-N/model, and the OUTPUT/trials table lists all trials. A restart
    reuses completed trials, even if ``n_trials`` was increased. Returns the best trial.
    """
    if min(n_trials, at_once) < 1:
        raise ValueError("a search needs at least one trial, and one at a time")
    steps = StepRecorder(spark, f"{output}/steps")
    datasets = {"train": train, "test": test}
    base_schedule = Schedule(
        epochs, warmup_steps=warmup_steps, seed=seed, workers=workers
    )
    encoder = MeanEncoder.from_table(read_with_schema(spark, wordpieces, "wordpieces"))

    with ExitStack() as stack:
        shards_lock = Lock()
        load_shards = cache(
            lambda: stack.enter_context(frozen_shards(spark, datasets, encoder, output))
        )

        def get_shards() -> list[Shards]:
            """Load the shared shards lazily, so examples are read only if a trial needs to run."""
            with shards_lock:
                return load_shards()

        def run_trial(trial_id: int) -> dict:
            params = space.settings(trial_id, seed)
            folder = f"{output}/trial-{trial_id}"
            schedule = replace(base_schedule, **params)
            model = f"{folder}/model"
            step = steps.run(
                f"trial-{trial_id}",
                "Training",
                lambda: fit_and_save(
                    spark, *get_shards(), encoder, schedule, model, folder
                )[-1],
                inputs=datasets | {"wordpieces": wordpieces},
                outputs={"model": model},
                parameters=asdict(schedule),
            )
            last_epoch = step["result"]
            return (
                last_epoch
                | params
                | {"trial": trial_id, "objective": last_epoch["eval_loss"]}
            )

        tasks = [partial(run_trial, trial_id) for trial_id in range(1, n_trials + 1)]
        trials = run_concurrently(spark, *tasks, at_once=at_once)

    best = min(trials, key=lambda trial: (trial["objective"], trial["trial"]))
    trials_df = records_to_dataframe(
        spark, [trial | {"best": trial is best} for trial in trials], TRIALS_SCHEMA
    )
    overwrite_table(trials_df, f"{output}/{TRIALS}")
    return best
