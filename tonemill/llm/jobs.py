"""Parquet-to-Parquet jobs for the corpus operators. Rerunning a job overwrites its output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from tonemill.llm import (
    importance,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    personal_data,
    pieces,
    prefix_trie,
    quality_ranker,
    quality_rules,
    secret_scan,
    spans,
    spot_signatures,
)
from tonemill.llm.importance import SamplingConfig, HashedNgrams
from tonemill.llm.mixing import MixConfig
from tonemill.llm.neighbours import GraphIndexConfig
from tonemill.llm.order_minhash import OrderMinHash
from tonemill.llm.quality_ranker import Training
from tonemill.sources.tables import (
    records_to_dataframe,
    overwrite_table,
    repartition_small_scan,
)


def keep_prose(
    spark: SparkSession, documents: str, output: str, trusted: str | None = None
) -> None:
    """Keep the documents that pass the quality rules.

    TRUSTED is a high-quality reference corpus with a lang column, used to fit language profiles.
    """
    profiles = quality_rules.PROFILES
    if trusted:
        profiles = quality_rules.fit_profiles(spark.read.parquet(trusted))
    overwrite_table(
        quality_rules.filter_by_quality(_read(spark, documents), profiles=profiles),
        output,
    )


def score_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    label_column: str = "label",
    quantile: float | None = None,
    training: Training = Training(),
) -> None:
    """Train a quality ranker on the documents labelled 0 or 1 in LABELS, then score all documents."""
    labels_df = spark.read.parquet(labels).select(
        "doc_id", col(label_column).alias("label")
    )
    docs = _read(spark, documents)
    overwrite_table(
        quality_ranker.classify_quality(docs, labels_df, quantile, training=training),
        output,
    )


def drop_common_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_documents: int = 10,
    fold_copies: bool = True,
) -> None:
    """Remove lines shared by many documents, unless those documents are duplicates of one text."""
    docs = _read(spark, documents)
    overwrite_table(
        line_dedup.remove_common_lines(docs, min_documents, 1, fold_copies), output
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    method: OrderMinHash = OrderMinHash(),
) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    overwrite_table(
        near_dedup.drop_near_duplicates(_read(spark, documents), method), output
    )


def match_fingerprints(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.8
) -> None:
    """Cluster documents with matching prose content, using SpotSigs fingerprints."""
    method = spot_signatures.SpotSigs(threshold)
    overwrite_table(
        spot_signatures.matching_classes(_read(spark, documents), method), output
    )


def scan_licenses(
    spark: SparkSession, documents: str, output: str, min_coverage: float = 0.8
) -> None:
    """List the license notices in each document."""
    notices = licenses.scan_licenses(_read(spark, documents), min_coverage=min_coverage)
    overwrite_table(notices, output)


def redact(spark: SparkSession, documents: str, output: str, mask: str = "*") -> None:
    """Mask secrets and personal data (PII). The PII classifier is fitted on the input corpus."""
    docs = _read(spark, documents)
    text = col("text")
    candidates = personal_data.find_candidate_spans(text)
    classifier = personal_data.fit_span_classifier(
        docs.select(candidates.alias("candidates"))
    )
    secrets = secret_scan.secret_spans(text, secret_scan.default_model(spark))
    sensitive_spans = concat(classifier.spans(candidates), secrets)
    overwrite_table(
        docs.withColumn("text", spans.redact(text, sensitive_spans, mask)), output
    )


def mix_sources(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: Mapping[str, float],
    recipe: MixConfig = MixConfig(),
) -> None:
    """Upsample or downsample documents so that the sources in WEIGHTS meet their targets."""
    rows = [
        {"source": source, "weight": float(weight)}
        for source, weight in weights.items()
    ]
    weights_df = records_to_dataframe(spark, rows, "source string, weight double")
    overwrite_table(
        mixing.mix_corpus(_read(spark, documents), weights_df, recipe), output
    )


def encode(
    spark: SparkSession, documents: str, output: str, model: str | None = None
) -> None:
    """Encode each document as SentencePiece token ids."""
    overwrite_table(
        pieces.encode(_read(spark, documents), pieces.read_model(spark, model)), output
    )


def decode(
    spark: SparkSession, encoded: str, output: str, model: str | None = None
) -> None:
    """Decode stored SentencePiece token ids back into documents."""
    overwrite_table(
        pieces.decode(_read(spark, encoded), pieces.read_model(spark, model)), output
    )


def resample(
    spark: SparkSession,
    documents: str,
    target: str,
    output: str,
    features: HashedNgrams = HashedNgrams(),
    draw: SamplingConfig = SamplingConfig(),
) -> None:
    """Sample a fraction of the documents, weighted towards the n-gram distribution of TARGET."""
    docs = _read(spark, documents)
    overwrite_table(
        importance.resample(docs, spark.read.parquet(target), features, draw), output
    )


def index_vectors(
    spark: SparkSession,
    vectors: str,
    output: str,
    shape: GraphIndexConfig = GraphIndexConfig(),
) -> None:
    """Build a nearest-neighbour index from (vec_id, embedding) rows."""
    overwrite_table(neighbours.build_index(spark.read.parquet(vectors), shape), output)


def search_vectors(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    k: int = 5,
    beam: int = 160,
) -> None:
    """Find nearest neighbours by cosine similarity for each (vec_id, embedding) row in QUERIES."""
    index_df = spark.read.parquet(index)
    queries_df = spark.read.parquet(queries)
    overwrite_table(neighbours.nearest(index_df, queries_df, k, beam), output)


def build_prefix_trie(spark: SparkSession, conversations: str, output: str) -> None:
    """Write a trie of shared conversation prefixes to OUTPUT/nodes and OUTPUT/endings."""
    for name, table in vars(
        prefix_trie.build_trie(spark.read.parquet(conversations))
    ).items():
        overwrite_table(table, f"{output}/{name}")


JOBS = (
    keep_prose,
    score_quality,
    drop_common_lines,
    drop_near_duplicates,
    match_fingerprints,
    scan_licenses,
    redact,
    mix_sources,
    encode,
    decode,
    resample,
    index_vectors,
    search_vectors,
    build_prefix_trie,
)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(path), "doc_id")
