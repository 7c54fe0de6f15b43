"""Query tracked jobs and their parameters, searches, experiments and executions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tonemill.operators import metrics
from tonemill.operators.joins import salted_join
from tonemill.operators.logs import final_metrics, metric_summaries
from tonemill.operators.ordering import (
    Stripes,
    last_row_per_group,
    running_max,
    running_sum,
)
from tonemill.operators.reports import reported_accuracies
from tonemill.sources.ledger import Ledger

COMPLETED = "Completed"
PARAMETERS_KEY = ("job_id", "name")
PARAMETERS_SCHEMA = "job_id bigint, name string, value string"

# Column names for commonly logged parameters.
TUNED_PARAMETERS = {"learning_rate": "learning_rate", "batch_size": "train-batch-size"}
COMMON_PARAMETERS = {"epochs": "epochs", **TUNED_PARAMETERS}


def get_parameter(name: str) -> Column:
    """Return the last logged value of a job parameter, even if it is null."""
    entries = F.filter("parameters", lambda entry: entry["name"] == name)
    return try_element_at(entries, lit(-1))["value"]


def explode_parameters(runs: DataFrame) -> DataFrame:
    """Explode logged parameters into ``job_id, call_no, name, value`` rows, dropping null names."""
    calls = runs.select("job_id", posexplode("parameters").alias("call_no", "call"))
    return calls.select("job_id", "call_no", "call.*").filter(col("name").isNotNull())


def upsert_parameters(table: Ledger, updates: DataFrame) -> None:
    """Upsert the latest value per ``job_id, name`` in a batch, leaving other keys unchanged."""
    table.commit(
        updates.groupBy(*PARAMETERS_KEY).agg(max_by("value", "call_no").alias("value"))
    )


def select_best_trials(
    runs: DataFrame,
    logs: DataFrame,
    objective: str = "eval_loss",
    minimize: bool = True,
    parameters: Mapping[str, str] = TUNED_PARAMETERS,
) -> DataFrame:
    """Select the completed trial with the best final objective value in each search.

    Ties are broken by the lowest ``job_id``.
    """
    trials = runs.filter(col("search_id").isNotNull()).select(
        "search_id", "job_id", "status", *_parameter_columns(parameters)
    )
    value = col(objective)
    candidate = when(
        (col("status") == COMPLETED) & value.isNotNull(),
        struct(
            (value if minimize else -value).alias("_cost"),
            col("job_id").alias("best_job_id"),
            value.alias("objective"),
            *parameters,
        ),
    )
    return (
        trials.join(final_metrics(logs, [objective]), "job_id", "left")
        .groupBy("search_id")
        .agg(
            count("*").alias("n_trials"),
            count(candidate).alias("n_scored"),
            F.min(candidate).alias("winner"),
        )
        .select("search_id", "n_trials", "n_scored", "winner.*")
        .drop("_cost")
    )


def build_experiment_table(
    runs: DataFrame,
    logs: DataFrame,
    metric_names: Sequence[str] = ("loss", "eval_accuracy"),
    parameters: Mapping[str, str] = COMMON_PARAMETERS,
) -> DataFrame:
    """Build one wide row per experiment job with its trials, parameters and metric summaries."""
    jobs = runs.filter(col("experiment").isNotNull()).select(
        "job_id",
        "experiment",
        "kind",
        _distinct_trials().alias("trials"),
        *_parameter_columns(parameters),
    )
    table = jobs.join(metric_summaries(logs, metric_names), "job_id", "left")
    return table.fillna(0, [f"{name}_count" for name in metric_names])


def rank_trials(runs: DataFrame, reports: DataFrame, outputs: DataFrame) -> DataFrame:
    """Rank each experiment's trials by the accuracy of their latest completed evaluation.

    Use the reported accuracy if available, otherwise compute it from the job's outputs. Tied
    trials share a rank (``place``): a running maximum forward-fills the first one's row number.
    """
    computed_accuracies = metrics.compute_metrics(
        metrics.valid_outputs(outputs), ["job_id"], {"measured": metrics.accuracy()}
    )
    evaluations = (
        runs.filter(
            f"kind = 'Evaluating' AND status = '{COMPLETED}' AND experiment IS NOT NULL"
        )
        .join(reported_accuracies(reports), "job_id", "left")
        .join(computed_accuracies, "job_id", "left")
        .withColumn("accuracy", coalesce("reported_accuracy", "measured"))
        .filter(col("accuracy").isNotNull())
        .withColumn("trial", explode(_distinct_trials()))
        .select("experiment", "trial", "started_at", "job_id", "accuracy")
    )
    latest = last_row_per_group(
        evaluations, ["experiment", "trial"], ["started_at", "job_id"]
    )
    sort_key = -col("accuracy")
    ranked = (
        Stripes.cut(latest, ["experiment"], [sort_key, "trial"])
        .with_columns(number=running_sum(lit(1)))
        .with_columns(
            first=running_max(struct(sort_key, (-col("number")).alias("negated")))
        )
    )
    rank = (-col("first.negated")).alias("place")
    return ranked.rows.select("experiment", "trial", "job_id", "accuracy", rank)


def get_execution_status(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each execution, with a ``finished`` flag.

    Duplicate and out-of-order polls do not affect the result. Supports batch and streaming input.
    """
    latest = last_row_per_group(polls, ["execution_id"], ["polled_at", "poll_id"]).drop(
        "poll_id"
    )
    return latest.withColumn("finished", col("status") != "Executing")


def get_latest_executions(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each workflow's latest execution, with its steps as arrays ordered by start time."""
    executions = get_execution_status(polls).select(
        "workflow", "execution_id", "started_at", "status"
    )
    latest = last_row_per_group(
        executions, ["workflow"], ["started_at", "execution_id"]
    )
    step = struct("started_at", "job_id", "step_name", "status").alias("step")
    jobs = runs.dropna(subset=["execution_id"]).select("execution_id", "job_id", step)
    # Filter to the latest executions first so that steps of large older ones are never collected.
    steps = (
        salted_join(
            jobs, latest.select("execution_id", "workflow"), "execution_id", "job_id"
        )
        .dropna(subset=["workflow"])
        .groupBy("workflow")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    return (
        latest.join(steps, "workflow", "left")
        .withColumn("steps", coalesce("steps", array()))
        .select(
            *latest.columns,
            col("steps.job_id").alias("step_job_ids"),
            col("steps.step_name").alias("step_names"),
            col("steps.status").alias("step_statuses"),
        )
    )


def _parameter_columns(parameters: Mapping[str, str]) -> list[Column]:
    return [get_parameter(name).alias(column) for column, name in parameters.items()]


def _distinct_trials() -> Column:
    """Return a job's distinct trials in code point order, or an empty array if it has none."""
    return sort_array(array_distinct(array_compact(coalesce("trials", array()))))
