"""Queries that decode, validate and score captured endpoint requests."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import encoding, requests
from tonemill.plans import serving
from tonemill.queries import inputs
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import read_table, repartition_small_scan, table_path


def decode_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid JSON request into its texts, in payload order."""
    return requests.decode_requests(
        _read_captured_requests(spark, data_dir), [requests.JSON]
    )


def decode_csv_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid headerless CSV request into its texts, in payload order."""
    return requests.decode_requests(
        _read_captured_requests(spark, data_dir), [requests.CSV]
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected requests and return each request's outcome and text count."""
    source_path = table_path(data_dir, "endpoint_requests")
    output_dir = scratch_folder(spark, "requests")
    serving.validate_requests(
        spark,
        source_path,
        f"{output_dir}/quarantine",
        outcomes=f"{output_dir}/outcomes",
    )
    return spark.read.parquet(f"{output_dir}/outcomes")


def encode_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each accepted request as a batch of token IDs, padded to its longest sequence."""
    routed_df = requests.route_requests(
        requests.deduplicate_requests(_read_captured_requests(spark, data_dir))
    )
    padded_df = encoding.encode_batches(routed_df, inputs.vocabulary(spark, data_dir))
    return padded_df.select("request_id", "pos", "input_ids", "attention_mask")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all accepted requests with the main classifier and return the stored responses."""
    output_dir = scratch_folder(spark, "requests")
    serving.score_requests(
        spark,
        table_path(data_dir, "endpoint_requests"),
        inputs.export_model(spark, data_dir, inputs.MAIN_CLASSIFIER),
        responses=f"{output_dir}/responses",
        quarantine=f"{output_dir}/quarantine",
    )
    responses_df = spark.read.schema(serving.RESPONSES_SCHEMA).parquet(
        f"{output_dir}/responses"
    )
    return responses_df.selectExpr(
        "request_id", "pos", "scores[0] AS logit_0", "scores[1] AS logit_1"
    )


def _read_captured_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "endpoint_requests"), "request_id"
    )
