"""Queries over tracked jobs: hyperparameter searches, experiments, executions and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tonemill.operators import lineage, runs
from tonemill.plans.evaluation import REPORT_FILE
from tonemill.sources.ledger import Ledger
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import read_table, read_tables


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial with the lowest validation loss in each hyperparameter search."""
    return runs.select_best_trials(
        *read_tables(spark, data_dir, "job_runs", "job_logs")
    )


def experiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a comparison table with one wide row per experiment component."""
    return runs.build_experiment_table(
        *read_tables(spark, data_dir, "job_runs", "job_logs")
    )


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's trials by the accuracy of their latest evaluation."""
    tables = read_tables(spark, data_dir, "job_runs", "eval_reports", "eval_outputs")
    return runs.rank_trials(*tables)


def upsert_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert parameters in two batches: each job's first three logging calls, then the rest."""
    table_dir = scratch_folder(spark, "parameters")
    table = Ledger(spark, table_dir, runs.PARAMETERS_SCHEMA, runs.PARAMETERS_KEY)
    parameters_df = runs.explode_parameters(read_table(spark, data_dir, "job_runs"))
    is_first_batch = col("call_no") < 3
    for batch_filter in (is_first_batch, ~is_first_batch):
        runs.upsert_parameters(table, parameters_df.filter(batch_filter))
    return table.read()


def latest_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and steps of each workflow's latest execution."""
    return runs.get_latest_executions(
        *read_tables(spark, data_dir, "workflow_polls", "job_runs")
    )


def lineage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artifacts of every workflow step, with the job that produced each input."""
    return lineage.lineage_table(read_table(spark, data_dir, "job_runs"))


def lookup_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output URIs of each job's training data, test data and evaluation report."""
    report_dir = lineage.output_uri("evaluation", last=False)
    uri_cols = {
        "train_uri": lineage.output_uri("train"),
        "test_uri": lineage.output_uri("test"),
        "report_uri": concat(report_dir, lit(f"/{REPORT_FILE}")),
    }
    outputs_df = (
        read_table(spark, data_dir, "job_runs")
        .withColumns(uri_cols)
        .select("job_id", *uri_cols)
    )
    return outputs_df.dropna(how="all", subset=list(uri_cols))


def model_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upstream jobs of each registered version, with their shortest lineage distance."""
    return lineage.model_ancestry(
        *read_tables(spark, data_dir, "model_versions", "job_runs")
    )
