"""DuckDB reference SQL for the ``job_logs`` queries."""

POINTS_CTE = r"""
lines AS (SELECT DISTINCT * FROM job_logs),
candidates AS (
    SELECT *, unnest([
        'loss', 'learning_rate', 'eval_loss', 'eval_accuracy', 'eval_f1', 'eval_precision',
        'eval_recall', 'eval_runtime', 'eval_samples_per_second', 'epoch'
    ]) AS metric_name
    FROM lines
),
points AS (
    SELECT log_id, metric_name, job_id, logged_at, try_cast(regexp_extract(
        line, '''' || metric_name || ''': (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)', 1
    ) AS DOUBLE) AS value
    FROM candidates
    WHERE contains(line, metric_name) AND isfinite(value)
)"""

_POINTS_BY_EPOCH_CTE = f"""
{POINTS_CTE},
by_epoch AS (
    SELECT points.*, clock.value AS exact_epoch
    FROM points JOIN points AS clock USING (log_id) WHERE clock.metric_name = 'epoch'
)"""

LAST_VALUE = "last(value ORDER BY logged_at, log_id)"

EXTRACT_METRICS = f"WITH {POINTS_CTE} SELECT * FROM points"

EXTRACT_METRICS_CUSTOM = r"""
WITH candidates AS (
    SELECT *, unnest(['training:loss', 'validation:loss', 'learning_rate']) AS metric_name,
           unnest(['loss', 'eval_loss', 'learning_rate']) AS printed_as
    FROM (SELECT DISTINCT * FROM job_logs)
),
captures AS (
    SELECT log_id, metric_name, job_id,
           regexp_extract(line, '''' || printed_as || ''': ([0-9]+(.|e\-)[0-9]+),?', 1) AS captured,
           try_cast(captured AS DOUBLE) AS number
    FROM candidates
)
SELECT log_id, metric_name, job_id, captured,
       if(regexp_full_match(captured, '[0-9.eE-]+') AND isfinite(number), number, NULL) AS value
FROM captures WHERE captured <> ''
"""

HEAD_METRICS = f"""
WITH {POINTS_CTE}
SELECT job_id,
       row_number() OVER (PARTITION BY job_id ORDER BY logged_at, log_id, metric_name)::INT
           AS place,
       logged_at, metric_name, value
FROM points QUALIFY place <= 10
"""

LOG_EPOCH_HISTORY = f"""
WITH {_POINTS_BY_EPOCH_CTE}
SELECT job_id, ceil(exact_epoch)::BIGINT AS epoch,
       {LAST_VALUE} FILTER (metric_name = 'loss') AS loss,
       {LAST_VALUE} FILTER (metric_name = 'learning_rate') AS learning_rate,
       {LAST_VALUE} FILTER (metric_name = 'eval_loss') AS eval_loss,
       {LAST_VALUE} FILTER (metric_name = 'eval_accuracy') AS eval_accuracy,
       {LAST_VALUE} FILTER (metric_name = 'eval_f1') AS eval_f1
FROM by_epoch WHERE exact_epoch BETWEEN 0 AND 1000000 GROUP BY ALL
"""

METRIC_SERIES = f"""
WITH {POINTS_CTE}
SELECT job_id, metric_name, date_trunc('minute', logged_at) AS minute_start,
       avg(value) AS value, count(*) AS n_points
FROM points GROUP BY ALL
"""

CHARTED_SERIES = f"""
SELECT job_id, metric_name, minute_start,
       if(metric_name IN ('loss', 'eval_loss'), 'losses', 'evals') AS panel, value, n_points
FROM ({METRIC_SERIES})
WHERE metric_name IN ('loss', 'eval_loss', 'eval_accuracy', 'eval_precision')
"""

RESULT_LINES = f"""
WITH {_POINTS_BY_EPOCH_CTE},
epoch_losses AS (
    SELECT job_id, ceil(exact_epoch) AS epoch, {LAST_VALUE} AS loss
    FROM by_epoch WHERE metric_name = 'loss' GROUP BY ALL
),
results AS (
    SELECT job_id, 'eval_results' AS file, metric_name AS name, [{LAST_VALUE}] AS numbers
    FROM points WHERE starts_with(metric_name, 'eval_') GROUP BY job_id, metric_name
    UNION ALL
    SELECT job_id, 'train_results', 'loss', list(loss ORDER BY epoch)
    FROM epoch_losses GROUP BY job_id
)
SELECT job_id, file, row_number() OVER (PARTITION BY job_id, file ORDER BY name)::INT AS line_no,
       name, numbers
FROM results
"""
