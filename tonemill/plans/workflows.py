"""End-to-end pipelines: preprocess, train, evaluate, check accuracy and register."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from tonemill.functions.keys import INPUT_PREFIX
from tonemill.models.minibatch import Schedule
from tonemill.models.model import (
    CLASSIFIER,
    SVM,
    load_model,
    load_saved_head,
    save_model,
)
from tonemill.operators.registry import APPROVED, PENDING, Registry
from tonemill.operators.reports import reported_value
from tonemill.operators.sampling import SIDES, TEST, TRAIN
from tonemill.plans import datasets, evaluation, serving, training, uploads
from tonemill.plans.steps import StepRecorder
from tonemill.session import run_concurrently
from tonemill.sources import files
from tonemill.sources.objects import ObjectSource, ObjectStore
from tonemill.sources.tables import records_to_dataframe

ONE_EPOCH_SCHEDULE = Schedule(epochs=1, warmup_steps=0)
FINETUNED = "finetuned"

_CANDIDATE_SCHEMA = (
    "model_group string, created_at timestamp, model_name string, job_id bigint, report string, "
    "model_location string, report_location string"
)


@dataclass(frozen=True)
class Workflow:
    """Pipeline steps and output paths shared by workflows and experiments."""

    spark: SparkSession
    folder: str
    wordpieces: str

    @property
    def steps(self) -> StepRecorder:
        """The recorder that tracks each step's status, inputs and outputs."""
        return StepRecorder(self.spark, f"{self.folder}/steps")

    def examples(self, split: str) -> str:
        """Return the path to a split's encoded examples."""
        return f"{self.folder}/examples/{split}"

    def model(self, family: str) -> str:
        """Return the path to a model family's saved model."""
        return f"{self.folder}/{family}/model"

    def report(self, family: str) -> str:
        """Return the path to a model family's evaluation output."""
        return f"{self.folder}/{family}/evaluation"

    def preprocess(self, raw: str, test_share: float, seed: int) -> dict:
        """Split and encode the raw CSV dataset."""
        inputs = {"raw": raw, "vocabulary": self.wordpieces}
        outputs = {name: self.examples(name) for name in (*SIDES, datasets.QUARANTINE)}
        params = {"test_share": test_share, "seed": seed, "padded": False}
        action = partial(
            datasets.prepare_examples, self.spark, **inputs, **outputs, **params
        )
        return self.steps.run(
            "preprocess", "Preprocessing", action, inputs, outputs, params
        )

    def train(self, family: str, schedule: Schedule, after: dict) -> dict:
        """Fit a model of the given family on the train split."""
        inputs = {TRAIN: self.examples(TRAIN), "wordpieces": self.wordpieces}
        outputs = {
            "model": self.model(family),
            "output": f"{self.folder}/{family}/training",
        }
        if family == CLASSIFIER:
            inputs[TEST] = self.examples(TEST)
            job = partial(training.train_classifier, schedule=schedule)
            params = asdict(schedule)
        else:
            job, params = training.train_svm, {"c": 1.0}
        action = partial(job, self.spark, **inputs, **outputs, encoded=True)
        return self.steps.run(
            f"train-{family}", "Training", action, inputs, outputs, params, [after]
        )

    def evaluate(self, family: str, after: dict) -> dict:
        """Evaluate a family's model on the test split and write its report."""
        model = self.model(family)
        test = self.examples(TEST)
        report = self.report(family)
        return self.steps.run(
            f"evaluate-{family}",
            "Evaluating",
            lambda: evaluation.evaluate_model(self.spark, model, test, report),
            inputs={"model": model, TEST: test},
            outputs={"evaluation": report},
            after=[after],
        )

    def finetune(self, train: str, test: str, schedule: Schedule) -> dict:
        """Fine-tune the encoder and head on CSV datasets, then write the evaluation report."""
        inputs = {TRAIN: train, TEST: test, "wordpieces": self.wordpieces}
        model = self.model(FINETUNED)
        report = self.report(FINETUNED)
        outputs = {"model": model, "output": f"{self.folder}/{FINETUNED}/training"}
        fit = partial(
            training.finetune_encoder,
            self.spark,
            **inputs,
            **outputs,
            schedule=schedule,
        )
        training_step = self.steps.run(
            f"train-{FINETUNED}", "Training", fit, inputs, outputs, asdict(schedule)
        )
        return self.steps.run(
            f"evaluate-{FINETUNED}",
            "Evaluating",
            lambda: evaluation.evaluate_on_texts(self.spark, model, test, report),
            inputs={"model": model, TEST: test},
            outputs={"evaluation": report},
            after=[training_step],
        )

    def register(
        self,
        evaluations: dict[str, dict],
        registry: Registry,
        group: str,
        minimum_accuracy: float | None,
        status: str,
    ) -> dict:
        """Register all models whose saved report meets the accuracy threshold in one commit."""

        def register_eligible_models() -> dict[str, dict]:
            candidates = {}
            for family, step in evaluations.items():
                report = evaluation.read_report(self.spark, self.report(family))
                if minimum_accuracy is not None:
                    report = report.filter(
                        reported_value(report.body) >= minimum_accuracy
                    )
                if row := report.first():
                    candidates[family] = self._candidate(family, step, group, row.body)
            return (
                self._add_versions(candidates, registry, group, status)
                if candidates
                else {}
            )

        return self.steps.run(
            "register",
            "Registering",
            register_eligible_models,
            inputs={
                f"evaluation-{family}": self.report(family) for family in evaluations
            },
            outputs={"registry": registry.folder},
            parameters={
                "group": group,
                "minimum_accuracy": minimum_accuracy,
                "status": status,
            },
            after=list(evaluations.values()),
        )

    def _candidate(
        self, family: str, evaluation_step: dict, group: str, report: str
    ) -> dict:
        """Build a candidate record, copying its model and report so reruns don't overwrite them."""
        name = f"{family}-{evaluation_step['job_id']}"
        release_dir = f"{self.folder}/releases/{name}"
        save_model(self.spark, load_model(self.spark, self.model(family)), release_dir)
        files.write_bytes(
            self.spark, f"{release_dir}/{evaluation.REPORT_FILE}", report.encode()
        )
        return {
            "model_group": group,
            "created_at": datetime.now(UTC),
            "model_name": name,
            "job_id": evaluation_step["job_id"],
            "report": report,
            "model_location": files.qualify_path(self.spark, release_dir),
            "report_location": f"{release_dir}/{evaluation.REPORT_FILE}",
        }

    def _add_versions(
        self, candidates: dict[str, dict], registry: Registry, group: str, status: str
    ) -> dict[str, dict]:
        """Register the candidates and return each model family's version and status.

        Heads are committed first so no version references a missing head. Both commits are
        idempotent. The heads table only applies to the frozen encoder, so a fine-tuned model is
        referenced by its location alone.
        """
        heads = {
            candidate["model_name"]: load_saved_head(self.spark, self.model(family))
            for family, candidate in candidates.items()
            if family != FINETUNED
        }
        if heads:
            registry.add_heads(heads)
        candidates_df = records_to_dataframe(
            self.spark, list(candidates.values()), _CANDIDATE_SCHEMA
        )
        registry.register(candidates_df, status)
        family_by_job_id = {
            candidate["job_id"]: family for family, candidate in candidates.items()
        }
        versions = registry.versions_of(group).select("job_id", "version", "status")
        return {
            family_by_job_id[row.job_id]: {"version": row.version, "status": row.status}
            for row in versions.filter(
                versions.job_id.isin(*family_by_job_id)
            ).collect()
        }


def run_workflow(
    spark: SparkSession,
    raw: str,
    wordpieces: str,
    output: str,
    registry: Registry,
    group: str,
    families: Sequence[str] = (CLASSIFIER,),
    minimum_accuracy: float | None = 0.0,
    status: str = PENDING,
    test_share: float = 0.2,
    schedule: Schedule = ONE_EPOCH_SCHEDULE,
) -> dict[str, dict]:
    """Preprocess a raw CSV dataset once, then train, evaluate and register each model family.

    A model below ``minimum_accuracy`` is skipped without raising an error or changing any version.
    A restart reuses completed steps and registers each model only once. Returns the split sizes,
    test metrics and any new version for each family.
    """
    if not families or not set(families) <= {CLASSIFIER, SVM}:
        raise ValueError(
            f"families must be chosen from {CLASSIFIER} and {SVM}, not {families}"
        )
    workflow = Workflow(spark, output, wordpieces)
    preprocess_step = workflow.preprocess(raw, test_share, schedule.seed)

    def train_and_evaluate(family: str) -> dict:
        return workflow.evaluate(
            family, after=workflow.train(family, schedule, after=preprocess_step)
        )

    branches = {family: partial(train_and_evaluate, family) for family in families}
    evaluations = dict(zip(branches, run_concurrently(spark, *branches.values())))
    registered = workflow.register(
        evaluations, registry, group, minimum_accuracy, status
    )["result"]
    return {
        family: preprocess_step["result"]
        | step["result"]
        | {"registered": family in registered}
        | registered.get(family, {})
        for family, step in evaluations.items()
    }


def finetune_and_serve(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    output: str,
    registry: Registry,
    group: str,
    objects: ObjectSource,
    results: ObjectStore,
    minimum_accuracy: float = 0.0,
    status: str = APPROVED,
    prefix: str = INPUT_PREFIX,
    schedule: Schedule = training.EMBEDDING_FINETUNE_SCHEDULE,
) -> dict:
    """Fine-tune the encoder, register the model, and score files with the current serving version.

    The new model is registered only if it meets ``minimum_accuracy``, and is served, with its own
    encoder, only if it is also approved. A restart does not register it again. Returns its test
    metrics and the version that was ``served``.
    """
    workflow = Workflow(spark, output, wordpieces)
    evaluation_step = workflow.finetune(train, test, schedule)
    register_step = workflow.register(
        {FINETUNED: evaluation_step}, registry, group, minimum_accuracy, status
    )
    served = uploads.batch_score_approved(
        spark, registry, group, objects, results, f"{output}/outcomes", prefix
    )
    return evaluation_step["result"] | {
        "registered": bool(register_step["result"]),
        "served": served,
    }


def serve_transformer_svm(
    spark: SparkSession,
    train: str,
    wordpieces: str,
    modules: str,
    requests: str,
    model: str,
    output: str,
    c: float = 1.0,
) -> dict:
    """Fit a calibrated SVM on a frozen transformer's first-token states and score requests with it.

    OUTPUT/responses contains each text's two class probabilities, and OUTPUT/quarantine the
    rejected requests. ``score_requests`` produces both using only the saved MODEL.
    """
    results = training.train_svm(
        spark, train, wordpieces, model, output, c, modules=modules
    )
    serving.score_requests(
        spark, requests, model, f"{output}/responses", f"{output}/quarantine"
    )
    return results
