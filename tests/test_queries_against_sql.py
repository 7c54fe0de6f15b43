"""Compare query results with equivalent SQL run in DuckDB on the same tables."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tonemill.queries import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    logs,
    logs_sql,
    registry,
    registry_sql,
    streams,
    streams_sql,
    tracking,
    tracking_sql,
)
from tonemill.sources.tables import SCHEMAS, table_path

SQL = {
    datasets.load_splits: datasets_sql.LOAD_SPLITS,
    datasets.labeled_corpus: datasets_sql.LABELED_CORPUS,
    datasets.assign_batches: datasets_sql.ASSIGN_BATCHES,
    evaluation.softmax_and_argmax: evaluation_sql.SOFTMAX_AND_ARGMAX,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.binary_metrics: evaluation_sql.BINARY_METRICS,
    evaluation.cross_entropy: evaluation_sql.CROSS_ENTROPY,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.custom_metrics_by_film: evaluation_sql.CUSTOM_METRICS_BY_FILM,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.score_auc: evaluation_sql.SCORE_AUC,
    evaluation.binary_reports: evaluation_sql.BINARY_REPORTS,
    logs.extract_metrics: logs_sql.EXTRACT_METRICS,
    logs.extract_metrics_custom: logs_sql.EXTRACT_METRICS_CUSTOM,
    logs.head_metrics: logs_sql.HEAD_METRICS,
    logs.log_epoch_history: logs_sql.LOG_EPOCH_HISTORY,
    logs.training_metrics_job: logs_sql.CHARTED_SERIES,
    logs.write_results: logs_sql.RESULT_LINES,
    tracking.best_trial: tracking_sql.BEST_TRIAL,
    tracking.experiment_table: tracking_sql.EXPERIMENT_TABLE,
    tracking.rank_trials: tracking_sql.RANK_TRIALS,
    tracking.upsert_parameters: tracking_sql.CURRENT_PARAMETERS,
    tracking.latest_executions: tracking_sql.LATEST_EXECUTIONS,
    tracking.lineage_table: tracking_sql.LINEAGE_TABLE,
    tracking.lookup_outputs: tracking_sql.LOOKUP_OUTPUTS,
    tracking.model_ancestry: tracking_sql.MODEL_ANCESTRY,
    registry.read_reports: registry_sql.READ_REPORTS,
    registry.quality_gate: registry_sql.QUALITY_GATE,
    registry.register_models: registry_sql.REGISTER_MODELS,
    registry.latest_approved: registry_sql.LATEST_APPROVED,
    streams.stream_metric_series: streams_sql.METRIC_SERIES,
    streams.stream_eval_metrics: streams_sql.EVAL_METRICS,
    streams.stream_execution_status: streams_sql.EXECUTION_STATUS,
}


@pytest.fixture(scope="module")
def duck(data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        yield connection


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, duck, like_a_cluster, query):
    expected = duck.sql(SQL[query])
    actual_df = query(spark, data_dir)
    expected_rows = expected.fetchall()
    assert expected_rows
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected_rows)
