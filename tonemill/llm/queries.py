"""Predefined queries that run each corpus operator on a full table in a data directory."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, inline_outer, sha2

from tonemill.llm import (
    importance,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    personal_data,
    pieces,
    quality_ranker,
    quality_rules,
    secret_scan,
    spans,
    spot_signatures,
)
from tonemill.llm.expressions import or_empty
from tonemill.llm.personal_patterns import HIGH_CONFIDENCE_KINDS
from tonemill.llm.tables import broadcast_if_small, materialize_with_cleanup
from tonemill.sources.scratch import materialize, temporary_scratch
from tonemill.sources.tables import read_table, repartition_small_scan, table_path

SOURCE_WEIGHTS = (3, 1, 2)
RECIPE = mixing.MixConfig(scale=1.5, max_epochs=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice with its coverage and span.

    A document without a notice gets a single row with null match fields.
    """
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", inline_outer("matches"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels in the 20% ``held_out`` split are not trained on."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    train_labels = labels.withColumnRenamed("quality", "label").filter(
        "label IN (0, 1)"
    )
    negative_rate = train_labels.agg(avg(1 - col("label"))).first()[0] or 0.0
    scored = quality_ranker.classify_quality(
        read_documents(spark, data_dir), train_labels, negative_rate, 0.3
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "merit"
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    return pieces.encode(
        read_documents(spark, data_dir), pieces.read_model(spark), verify=True
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its minimum ``doc_id``."""
    return near_dedup.find_duplicate_clusters(read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def match_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that contain the same prose in any order, using SpotSigs fingerprints."""
    return spot_signatures.matching_classes(read_documents(spark, data_dir))


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules.

    Language profiles are fitted on documents labelled as good, excluding the 20% held-out split.
    """
    positive_labels = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~_is_held_out()
    )
    with temporary_scratch(spark):
        trusted_ids = broadcast_if_small(materialize(positive_labels.select("doc_id")))
        trusted_docs = read_documents(spark, data_dir).join(
            trusted_ids, "doc_id", "left_semi"
        )
        profiles = quality_rules.PROFILES | quality_rules.fit_profiles(trusted_docs)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    detail_cols = ["reason", "language", "character_distance", "word_distance"]
    assessed = quality_rules.assess_documents(
        read_documents(spark, data_dir), profiles=profiles
    )
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", *detail_cols)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    deduped = line_dedup.dedup_lines(read_documents(spark, data_dir))
    text_hash = sha2(or_empty("text"), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", text_hash)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each document's contribution to a mix of 150% of the corpus, capped at two epochs."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_weights_round_robin(docs, SOURCE_WEIGHTS), RECIPE
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a hash of known-pattern matches."""
    return _span_report(
        secret_scan.scan_secrets(read_documents(spark, data_dir)), secret_scan.PATTERNS
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a hash of the high-confidence kinds."""
    return _span_report(
        personal_data.find_personal_data(read_documents(spark, data_dir)),
        HIGH_CONFIDENCE_KINDS,
    )


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document importance weights from benchmark unigrams and rank the sampled 10%."""
    benchmark = spark.read.schema("text string").parquet(
        table_path(data_dir, "benchmark")
    )
    unigrams = importance.HashedNgrams(longest=1)
    return importance.rank_by_importance(
        read_documents(spark, data_dir), benchmark, unigrams
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest to each vector whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))

    def index_and_search() -> DataFrame:
        index = materialize(neighbours.build_index(vectors))
        return neighbours.nearest(index, vectors.filter("vec_id % 50 = 0"), k=5)

    return materialize_with_cleanup(spark, index_and_search)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _span_report(scanned: DataFrame, base_kinds: Collection[str]) -> DataFrame:
    all_spans = col("spans")
    base_spans = F.filter(all_spans, lambda span: span.kind.isin(*base_kinds))
    return scanned.select(
        "doc_id",
        *(spans.count_spans(all_spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )
