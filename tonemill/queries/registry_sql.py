"""DuckDB reference SQL for the evaluation report and model version queries."""

_BINARY_METRICS_PATH = "$.binary_classification_metrics"


def _json_number_sql(path: str) -> str:
    value = f"try_cast(report ->> '{path}' AS DOUBLE)"
    is_numeric = f"json_type(report, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def _metric_sql(name: str, per_class_path: str) -> str:
    return f"""CASE layout WHEN 'binary' THEN {_json_number_sql(f"{_BINARY_METRICS_PATH}.{name}.value")}
        WHEN 'per_class' THEN {_json_number_sql(per_class_path)} END AS "{name}" """


def _confusion_count_sql(predicted: int, actual: int) -> str:
    path = f'{_BINARY_METRICS_PATH}.confusion_matrix."{predicted}"."{actual}"'
    is_integer = f"json_type(report, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(report ->> '{path}' AS BIGINT), NULL)"


REPORTS_CTE = f"""
bodies AS (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS report FROM eval_reports),
reports AS (SELECT *, {_json_number_sql(f"{_BINARY_METRICS_PATH}.accuracy.value")} AS reported_accuracy FROM bodies)"""

READ_REPORTS = f"""
WITH {REPORTS_CTE}
SELECT job_id,
       CASE WHEN json_type(report, '{_BINARY_METRICS_PATH}') = 'OBJECT' THEN 'binary'
            WHEN json_type(report, '$."1"') = 'OBJECT' THEN 'per_class'
            ELSE 'unreadable' END AS layout,
       {_metric_sql("accuracy", "$.accuracy")},
       {_metric_sql("roc_auc", "$.roc_auc")},
       {_metric_sql("f1", '$."1"."f1-score"')},
       {_metric_sql("precision", '$."1".precision')},
       {_metric_sql("recall", '$."1".recall')},
       {_confusion_count_sql(0, 0)} AS tn, {_confusion_count_sql(1, 0)} AS fp, {_confusion_count_sql(0, 1)} AS fn, {_confusion_count_sql(1, 1)} AS tp
FROM reports
"""

QUALITY_GATE = f"""
WITH {REPORTS_CTE}
SELECT 'default' AS gate, job_id, model_group, model_name, reported_accuracy AS accuracy
FROM reports WHERE reported_accuracy >= 0
UNION ALL
SELECT 'strict', job_id, model_group, model_name, reported_accuracy
FROM reports WHERE reported_accuracy >= 0.7
"""

REGISTER_MODELS = f"""
WITH {REPORTS_CTE},
highest AS (SELECT model_group, max(version) AS version FROM model_versions GROUP BY model_group)
SELECT model_group, version, created_at, status, model_name, job_id, false AS is_new
FROM model_versions
UNION ALL
SELECT model_group,
       coalesce(version, 0)
           + row_number() OVER (PARTITION BY model_group ORDER BY written_at, job_id),
       written_at, 'PendingManualApproval', model_name, job_id, true
FROM reports ANTI JOIN model_versions USING (job_id) LEFT JOIN highest USING (model_group)
WHERE model_group IS NOT NULL
"""

LATEST_APPROVED = """
SELECT model_group, version, package_id, created_at, model_name
FROM model_versions WHERE status = 'Approved'
QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY created_at DESC, version DESC) = 1
"""
