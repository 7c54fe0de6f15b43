"""Cluster similar documents. Texts are deduplicated first, so exact copies are never compared."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    monotonically_increasing_id,
)

from tonemill.llm.expressions import digest, or_empty, record
from tonemill.llm.linking import SUMMARY_COLUMNS, Similarity, link_similar
from tonemill.llm.tables import left_join_skewed, broadcast_if_small
from tonemill.sources.scratch import materialize


def cluster_documents(
    docs: DataFrame,
    sketch: Column,
    assign_buckets: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``digest``, with its cluster's ``first`` and ``n_rows``.

    ``sketch`` is a struct computed from the text, with at least the ``SUMMARY_COLUMNS`` fields.
    ``assign_buckets`` receives the sketch fields and a ``node`` id for each distinct text. It returns
    the candidate nodes to compare, each with a ``buckets`` array of ``bucket_size`` and ``bucket``.
    """
    sketched = docs.select(
        "doc_id", digest("text").alias("digest"), sketch.alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "digest", "sketch.*"))
    sketch_columns = [
        name for name in sketches.columns if name not in ("doc_id", "digest")
    ]
    distinct_sketches = materialize(
        sketches.groupBy("digest")
        .agg(*(first(name).alias(name) for name in sketch_columns))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = materialize(
        assign_buckets(distinct_sketches).join(
            distinct_sketches.select("node", "digest", *SUMMARY_COLUMNS), "node"
        )
    )
    roots = link_similar(
        candidates,
        _materialize_candidate_texts(candidates, docs),
        similarity,
        block_size,
    )

    labels = materialize(
        distinct_sketches.join(broadcast_if_small(roots), "node", "left").select(
            "digest", coalesce("root", "node").alias("root")
        )
    )
    labelled = left_join_skewed(
        sketches.select("doc_id", "digest"), labels, "digest", spread_by="doc_id"
    )
    sort_key = record(
        no_id=isnull("doc_id"), doc_id=col("doc_id"), digest=col("digest")
    )
    cluster_stats = materialize(
        labelled.groupBy("root").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    return left_join_skewed(labelled, cluster_stats, "root", spread_by="doc_id").drop(
        "root"
    )


def to_cluster_membership(clustered: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` (row count)."""
    return clustered.select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        col("n_rows").alias("class_size"),
    )


def _materialize_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize each candidate's text so that later steps do not rescan the corpus."""
    hashed_docs = docs.select(
        "doc_id", or_empty("text").alias("text"), digest("text").alias("digest")
    )
    joined = left_join_skewed(
        hashed_docs, candidates.select("digest", "node"), "digest", spread_by="doc_id"
    )
    return materialize(joined.select("node", "text").dropna().dropDuplicates(["node"]))
