"""DuckDB reference SQL for the job tracking queries."""

from tonemill.queries.evaluation_sql import VALID_OUTPUTS_CTE
from tonemill.queries.logs_sql import LAST_VALUE, POINTS_CTE
from tonemill.queries.registry_sql import REPORTS_CTE

_ARTIFACT_ENTRIES_CTE = """
listed AS (
    SELECT *, unnest(artifacts) AS entry, generate_subscripts(artifacts, 1) - 1 AS pos FROM job_runs
),
entries AS (
    SELECT job_id, pos::INT AS pos, execution_id, step_name, job_ref,
           entry.direction, entry.name, entry.uri
    FROM listed WHERE entry IS NOT NULL
)"""


def _parameter_sql(name: str) -> str:
    return f"[p.value FOR p IN parameters IF p.name = '{name}'][-1]"


def _output_uris_sql(name: str) -> str:
    predicate = f"a.direction = 'Output' AND a.name = '{name}' AND a.uri IS NOT NULL"
    return f"[a.uri FOR a IN artifacts IF {predicate}]"


def _metric_summary_sql(name: str) -> str:
    filter_clause = f"FILTER (metric_name = '{name}')"
    return f"""
        count(value) {filter_clause} AS {name}_count, min(value) {filter_clause} AS {name}_min,
        max(value) {filter_clause} AS {name}_max, avg(value) {filter_clause} AS {name}_avg,
        stddev_samp(value) {filter_clause} AS {name}_std, {LAST_VALUE} {filter_clause} AS {name}_last"""


BEST_TRIAL = f"""
WITH {POINTS_CTE},
objectives AS (
    SELECT job_id, {LAST_VALUE} AS objective
    FROM points WHERE metric_name = 'eval_loss' GROUP BY ALL
),
winners AS (
    SELECT search_id, count(*) OVER (PARTITION BY search_id) AS n_scored, job_id AS best_job_id,
           objective, {_parameter_sql("learning_rate")} AS learning_rate,
           {_parameter_sql("train-batch-size")} AS batch_size
    FROM job_runs JOIN objectives USING (job_id) WHERE status = 'Completed'
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY objective, job_id) = 1
),
searches AS (
    SELECT search_id, count(*) AS n_trials FROM job_runs WHERE search_id IS NOT NULL GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_scored, 0) AS n_scored)
FROM searches LEFT JOIN winners USING (search_id)
"""

EXPERIMENT_TABLE = f"""
WITH {POINTS_CTE},
components AS (
    SELECT job_id, experiment, kind, list_sort(list_distinct(coalesce(trials, []))) AS trials,
           {_parameter_sql("epochs")} AS epochs, {_parameter_sql("learning_rate")} AS learning_rate,
           {_parameter_sql("train-batch-size")} AS batch_size
    FROM job_runs WHERE experiment IS NOT NULL
)
SELECT components.*, {_metric_summary_sql("loss")}, {_metric_summary_sql("eval_accuracy")}
FROM components LEFT JOIN points USING (job_id) GROUP BY ALL
"""

RANK_TRIALS = f"""
WITH {REPORTS_CTE}, {VALID_OUTPUTS_CTE},
measured AS (
    SELECT job_id, count_if(label = prediction) / count(*) AS share FROM usable GROUP BY ALL
),
evaluations AS (
    SELECT experiment, unnest(list_distinct(trials)) AS trial, job_id, started_at,
           coalesce(reported_accuracy, share) AS accuracy
    FROM job_runs LEFT JOIN reports USING (job_id) LEFT JOIN measured USING (job_id)
    WHERE kind = 'Evaluating' AND status = 'Completed' AND experiment IS NOT NULL
),
latest AS (
    SELECT experiment, trial, job_id, accuracy FROM evaluations WHERE accuracy IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY experiment, trial ORDER BY started_at DESC, job_id DESC)
)
SELECT *, rank() OVER (PARTITION BY experiment ORDER BY accuracy DESC) AS place FROM latest
"""

CURRENT_PARAMETERS = """
WITH calls AS (
    SELECT job_id, unnest(parameters) AS entry, generate_subscripts(parameters, 1) AS call_no
    FROM job_runs
)
SELECT job_id, entry.name, entry.value FROM calls WHERE entry.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id, entry.name ORDER BY call_no DESC) = 1
"""

EXECUTION_STATUS = """
SELECT execution_id, workflow, started_at, status, polled_at, status <> 'Executing' AS finished
FROM workflow_polls
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY polled_at DESC, poll_id DESC) = 1
"""

LATEST_EXECUTIONS = f"""
WITH latest AS (
    SELECT workflow, execution_id, started_at, status FROM ({EXECUTION_STATUS})
    QUALIFY 1 = row_number()
        OVER (PARTITION BY workflow ORDER BY started_at DESC, execution_id DESC)
),
steps AS (
    SELECT execution_id, list(job_id ORDER BY started_at, job_id) AS ids,
           list(step_name ORDER BY started_at, job_id) AS names,
           list(status ORDER BY started_at, job_id) AS statuses
    FROM job_runs GROUP BY execution_id
)
SELECT latest.*, coalesce(ids, []) AS step_job_ids, coalesce(names, []) AS step_names,
       coalesce(statuses, []) AS step_statuses
FROM latest LEFT JOIN steps USING (execution_id)
"""

LINEAGE_TABLE = f"""
WITH {_ARTIFACT_ENTRIES_CTE}
SELECT job_id, pos, execution_id, step_name, string_split(job_ref, '/')[-1] AS job_name,
       direction, name, uri,
       (SELECT min(writer.job_id) FROM entries AS writer
        WHERE writer.direction = 'Output' AND writer.uri = reader.uri
          AND reader.direction = 'Input' AND writer.job_id <> reader.job_id) AS producer_job_id
FROM entries AS reader WHERE execution_id IS NOT NULL
"""

LOOKUP_OUTPUTS = f"""
SELECT job_id, {_output_uris_sql("train")}[-1] AS train_uri, {_output_uris_sql("test")}[-1] AS test_uri,
       {_output_uris_sql("evaluation")}[1] || '/evaluation.json' AS report_uri
FROM job_runs WHERE coalesce(train_uri, test_uri, report_uri) IS NOT NULL
"""

MODEL_ANCESTRY = f"""
WITH RECURSIVE {_ARTIFACT_ENTRIES_CTE},
feeds AS (
    SELECT DISTINCT writer.job_id AS parent, reader.job_id AS child
    FROM entries AS writer JOIN entries AS reader USING (uri)
    WHERE writer.direction = 'Output' AND reader.direction = 'Input'
),
paths AS (
    SELECT package_id, job_id, [job_id] AS path FROM model_versions
    UNION ALL
    SELECT package_id, parent, list_append(path, parent)
    FROM paths JOIN feeds ON child = job_id WHERE NOT list_contains(path, parent)
)
SELECT package_id, job_id AS ancestor_job_id, kind, (min(len(path)) - 1)::INT AS distance
FROM paths JOIN job_runs USING (job_id) GROUP BY ALL
"""
