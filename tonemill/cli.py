"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.registry import Registry
from tonemill.plans import (
    datasets,
    evaluation,
    experiments,
    from_scratch,
    halving,
    operations,
    pipelines,
    serving,
    training,
    tuning,
    uploads,
    workflows,
)
from tonemill.session import start_session
from tonemill.sources.objects import ObjectSource, ObjectStore, ObjectTable
from tonemill.sources.parts import MultipartStore
from tonemill.sources.scratch import temporary_scratch
from tonemill.sources.shelves import ShardedObjectTable
from tonemill.streaming import monitoring, registration, requests, watching
from tonemill.streaming import uploads as arriving


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query by name (e.g. evaluation.roc_curve) and write the result as Parquet."""
    query = pkgutil.resolve_name(f"tonemill.queries.{name}")
    query(spark, data_dir).write.parquet(output)


JOBS = (
    datasets.import_csv,
    datasets.import_columns,
    datasets.export_split_datasets,
    datasets.export_raw_dataset,
    datasets.split_dataset,
    datasets.prepare_examples,
    datasets.build_vocabulary,
    datasets.learn_vocabulary,
    datasets.embed_corpus,
    uploads.ingest_labeled_files,
    training.train_classifier,
    training.train_and_chart,
    training.train_constant_rate,
    training.train_svm,
    training.finetune_encoder,
    training.finetune_transformer,
    from_scratch.train_from_scratch,
    tuning.tune,
    halving.tune_by_halving,
    pipelines.train_pipeline,
    pipelines.export_pipeline,
    pipelines.import_pipeline,
    evaluation.evaluate_model,
    evaluation.evaluate_on_texts,
    evaluation.evaluate_per_class,
    evaluation.write_binary_reports,
    uploads.evaluate_results,
    workflows.run_workflow,
    workflows.finetune_and_serve,
    workflows.serve_transformer_svm,
    experiments.run_experiment,
    operations.training_metrics,
    operations.write_results,
    operations.register_reports,
    operations.set_status,
    operations.compact_table,
    uploads.batch_score,
    uploads.batch_score_approved,
    uploads.batch_score_backlog,
    serving.validate_requests,
    serving.score_requests,
    arriving.stream_score_files,
    arriving.stream_score_approved,
    arriving.stream_retire_inputs,
    requests.stream_score_requests,
    monitoring.stream_metric_series,
    monitoring.stream_eval_metrics,
    monitoring.stream_execution_status,
    registration.stream_register_models,
    watching.train_and_watch,
    watching.watch_log,
    run_query,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Parse ``argv``, run the selected job from ``jobs`` and print its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    job = options["job"]
    spark = SparkSession.getActiveSession() or start_session(job.__name__)
    with temporary_scratch(spark):
        _handle_result(
            job(
                spark,
                **{
                    p.name: _resolve_argument(spark, p, options)
                    for p in _parameters(job)
                },
            )
        )


def _parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonemill", description="Text classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in _parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        vars(parameter.default)[field.name],
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
            if parameter.annotation is ObjectSource:
                subparser.add_argument(
                    "--inventory", help="a Parquet table that lists the objects"
                )
                subparser.add_argument(
                    "--shelves", help="a folder for a table's objects by key hash"
                )
            if parameter.annotation is ObjectStore:
                subparser.add_argument(
                    "--lines-per-part", type=int, help="keep results in parts"
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if type(None) in typing.get_args(annotation):
        annotation = typing.get_args(annotation)[0]
    origin = typing.get_origin(annotation)
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif origin is Sequence:
        kwargs = {"nargs": "+", "type": typing.get_args(annotation)[0]}
    elif origin is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    elif origin is Callable:
        kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    else:
        kwargs = {"type": annotation if annotation in (int, float) else str}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": default, "help": "default: %(default)s"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict
) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        return parameter.annotation(
            **{name: options[name] for name in vars(parameter.default)}
        )
    value = options[parameter.name]
    if parameter.annotation is ObjectSource:
        if options["shelves"]:
            return ShardedObjectTable(spark, value, options["shelves"])
        if value.endswith(".parquet"):
            return ObjectTable(spark, value)
        return ObjectStore(spark, value, options["inventory"])
    if parameter.annotation is ObjectStore and options["lines_per_part"]:
        return MultipartStore(spark, value, options["lines_per_part"])
    if parameter.annotation in (ObjectStore, Registry):
        return parameter.annotation(spark, value)
    return value


def _handle_result(result: Any) -> None:
    match result:
        case (StreamingQuery() as stream) | (StreamingQuery() as stream, _):
            stream.awaitTermination()
        case DataFrame():
            result.show()
        case dict() | list() | int():
            print(json.dumps(result))
