"""Run experiments and track each trial's steps, parameters, artifacts and metrics."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonemill.models.minibatch import Schedule
from tonemill.models.model import CLASSIFIER, SVM
from tonemill.plans.workflows import ONE_EPOCH_SCHEDULE, Workflow
from tonemill.session import run_concurrently
from tonemill.sources.ledger import Ledger
from tonemill.sources.tables import records_to_dataframe

# Tracking table name -> DDL for its (key columns, value columns).
_TABLE_SCHEMAS = {
    "components": (
        "component_id string",
        "display_name string, job_id bigint, status string, n_rows bigint, "
        "started_at timestamp, ended_at timestamp",
    ),
    "trial_links": (
        "experiment string, trial string, component_id string",
        "place int",
    ),
    "parameters": ("component_id string, name string", "value string"),
    "artifacts": ("component_id string, direction string, name string", "uri string"),
    "metrics": ("component_id string, metric_name string, step int", "value double"),
}


@dataclass(frozen=True)
class Tracker:
    """Store components, trial links, parameters, artifacts and metrics in keyed tables.

    A component represents one step and is stored once, even if several trials share it.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a tracking table."""
        return self._ledger(name).read()

    def record(
        self,
        experiment: str,
        trials: Mapping[str, Sequence[dict]],
        row_counts: Mapping[str, int],
    ) -> None:
        """Upsert each trial's step records. ``row_counts`` is keyed by step kind."""
        tables = {name: [] for name in _TABLE_SCHEMAS}
        components = {}
        for trial, steps in trials.items():
            for position, step in enumerate(steps):
                component_id = f"{experiment}/{step['step_name']}"
                components[component_id] = step
                link = {"experiment": experiment, "trial": trial, "place": position}
                tables["trial_links"].append(link | {"component_id": component_id})
        for component_id, step in components.items():
            for name, rows in _step_to_rows(step, row_counts[step["kind"]]).items():
                tables[name] += [row | {"component_id": component_id} for row in rows]
        run_concurrently(
            self.spark, *(partial(self._upsert, *table) for table in tables.items())
        )

    def _upsert(self, name: str, rows: list[dict]) -> None:
        ledger = self._ledger(name)
        ledger.commit(
            records_to_dataframe(self.spark, rows, ledger.schema).hint("rebalance")
        )

    def _ledger(self, name: str) -> Ledger:
        key_ddl, value_ddl = _TABLE_SCHEMAS[name]
        key_cols = [column.split()[0] for column in key_ddl.split(", ")]
        return Ledger(
            self.spark, f"{self.folder}/{name}", f"{key_ddl}, {value_ddl}", key_cols
        )


def run_experiment(
    spark: SparkSession,
    name: str,
    raw: str,
    wordpieces: str,
    output: str,
    tracking: str,
    test_share: float = 0.2,
    schedule: Schedule = ONE_EPOCH_SCHEDULE,
) -> None:
    """Train both model families on the same preprocessed data and record every step in TRACKING.

    The classifier is trained and evaluated; the SVM is only trained. Reruns are idempotent: they
    reuse completed steps and do not duplicate experiments, trials or links.
    """
    workflow = Workflow(spark, output, wordpieces)
    preprocess_step = workflow.preprocess(raw, test_share, schedule.seed)

    def run_classifier_trial() -> list[dict]:
        train_step = workflow.train(CLASSIFIER, schedule, after=preprocess_step)
        return [
            preprocess_step,
            train_step,
            workflow.evaluate(CLASSIFIER, after=train_step),
        ]

    def run_svm_trial() -> list[dict]:
        return [preprocess_step, workflow.train(SVM, schedule, after=preprocess_step)]

    trials = dict(
        zip(
            (CLASSIFIER, SVM),
            run_concurrently(spark, run_classifier_trial, run_svm_trial),
        )
    )
    n_train = preprocess_step["result"]["n_train"]
    n_test = preprocess_step["result"]["n_test"]
    row_counts = {
        "Preprocessing": n_train + n_test,
        "Training": n_train,
        "Evaluating": n_test,
    }
    Tracker(spark, tracking).record(name, trials, row_counts)


def _step_to_rows(step: dict, n_rows: int) -> dict[str, list[dict]]:
    timestamps = {
        name: datetime.fromisoformat(step[name]) for name in ("started_at", "ended_at")
    }
    return {
        "components": [
            step | timestamps | {"display_name": step["kind"], "n_rows": n_rows}
        ],
        "parameters": step["parameters"],
        "artifacts": step["artifacts"],
        "metrics": list(_extract_metric_points(step["result"])),
    }


def _extract_metric_points(result: dict | list[dict]) -> Iterator[dict]:
    """Yield a metric row for each numeric value in a step result or list of per-epoch results."""
    for step, metrics in enumerate(
        result if isinstance(result, list) else [result], start=1
    ):
        for name, value in metrics.items():
            if isinstance(value, int | float):
                yield {"metric_name": name, "step": step, "value": float(value)}
