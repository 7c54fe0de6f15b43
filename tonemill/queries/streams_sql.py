"""DuckDB reference SQL for the final state of the tables maintained by streaming jobs."""

from tonemill.queries import logs_sql, tracking_sql
from tonemill.queries.evaluation_sql import CONFUSION_COUNTS, VALID_OUTPUTS_CTE

METRIC_SERIES = logs_sql.METRIC_SERIES

EXECUTION_STATUS = tracking_sql.EXECUTION_STATUS

EVAL_METRICS = f"""
WITH {VALID_OUTPUTS_CTE}, counts AS (SELECT job_id, {CONFUSION_COUNTS}, avg(loss) AS loss FROM usable GROUP BY job_id)
SELECT job_id, tn, fp, fn, tp, (tn + tp) / n AS accuracy, loss FROM counts
"""
