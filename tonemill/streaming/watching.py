"""Monitor a live training run by streaming its log into per-step metric series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tonemill.models.minibatch import Network, Schedule, evaluate, run_synchronous_steps
from tonemill.models.model import Model, save_model
from tonemill.operators.encoding import text_vector
from tonemill.operators.logs import STEP_KEY, step_points
from tonemill.plans import training
from tonemill.plans.datasets import QUARANTINE, parse_once, quarantine_invalid_rows
from tonemill.sources.job_log import JobLog
from tonemill.sources.ledger import Ledger
from tonemill.streaming.runner import TriggerConfig, read_stream, start

_POINT_SCHEMA = "job_id bigint, step int, metric_name string, value double"
_EVAL_METRIC_NAMES = ("eval_loss", "eval_accuracy", "eval_precision")


def step_series(spark: SparkSession, series: str) -> Ledger:
    """Return the table of per-step metric points written by ``watch_log``."""
    return Ledger(spark, f"{series}/points", _POINT_SCHEMA, STEP_KEY)


def snapshots(spark: SparkSession, series: str) -> Ledger:
    """Return the table of end-of-epoch metric snapshots, where ``snapshot`` is the epoch number."""
    return Ledger(spark, f"{series}/snapshots", f"snapshot int, {_POINT_SCHEMA}")


def watch_log(
    spark: SparkSession,
    job_id: int,
    logs: str,
    series: str,
    definitions: Mapping[str, str] | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain one job's per-step metrics from the lines that arrive in a log directory.

    ``definitions`` maps metric names to regexes with one capture group and replaces the defaults.
    Each point keeps its first value across duplicate lines and restarts. Use a separate SERIES
    directory for each job.
    """
    lines = read_stream(spark, logs, "job_logs", pace).filter(col("job_id") == job_id)
    table = step_series(spark, series)
    checkpoint = f"{series}/checkpoint"
    points = step_points(lines, definitions)
    return start(
        points, lambda batch_df, _batch_id: table.commit(batch_df), checkpoint, pace
    )


def train_and_watch(
    spark: SparkSession,
    train: str,
    test: str,
    wordpieces: str,
    output: str,
    job_id: int,
    logs: str,
    series: str,
    definitions: Mapping[str, str] | None = None,
    schedule: Schedule = training.EXACT_STEPS_SCHEDULE,
    n_batches: int = training.N_EXACT_BATCHES,
    poll_seconds: float = 0.1,
) -> DataFrame:
    """Train on distributed batches, logging each step while a streaming query tails the log.

    After each epoch, training waits for the metric series to catch up and snapshots them. If it
    fails, the metrics written so far remain readable. A restart replays the same steps and writes
    only new data. Saves the model to OUTPUT/model and returns the snapshots.
    """
    encoder = training.load_pretrained_encoder(spark, wordpieces)
    log = JobLog(spark, logs, job_id)
    features = text_vector("text", encoder).alias("features")
    examples, invalid_df = parse_once(
        spark, train, lambda df: df.select("*", features).drop("text")
    )
    quarantine_invalid_rows(invalid_df, f"{output}/{QUARANTINE}/train")

    log.print(0, f"Training for {schedule.epochs * n_batches} steps")
    query = watch_log(
        spark,
        job_id,
        logs,
        series,
        definitions,
        TriggerConfig(poll_seconds=poll_seconds),
    )
    try:
        with (
            training.shard_exact_batches(examples, n_batches) as batches,
            training.frozen_shards(spark, {"test": test}, encoder, output) as (
                test_shards,
            ),
        ):
            for step in run_synchronous_steps(
                batches, Network.untrained(encoder.width), schedule, n_batches
            ):
                completed_epochs, steps_into_epoch = divmod(step.number + 1, n_batches)
                step_metrics = {
                    "step": step.number,
                    "learning_rate": step.learning_rate,
                }
                if step.loss is not None:
                    step_metrics["loss"] = step.loss
                if not steps_into_epoch and test_shards.n_rows:
                    eval_metrics = evaluate(step.network, test_shards, "eval_")
                    step_metrics |= {
                        name: eval_metrics[name] for name in _EVAL_METRIC_NAMES
                    }
                log.print(step.number + 1, str(step_metrics))
                if not steps_into_epoch:
                    _take_snapshot(spark, query, series, completed_epochs)
    finally:
        query.stop()
    save_model(spark, Model(encoder, step.network.head), f"{output}/model")
    return snapshots(spark, series).read()


def _take_snapshot(
    spark: SparkSession, query: StreamingQuery, series: str, epoch: int
) -> None:
    snapshot_table = snapshots(spark, series)
    if snapshot_table.next_number() < epoch:
        # Wait twice: the first call may rely on a file listing started before the last log write.
        for _ in range(2):
            query.processAllAvailable()
        points = step_series(spark, series).read()
        snapshot_table.commit(points.withColumn("snapshot", lit(epoch)), epoch - 1)
