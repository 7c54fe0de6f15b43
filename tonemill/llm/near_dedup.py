"""Near-duplicate detection using Order MinHash, with every match verified by alignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    floor,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from tonemill.llm.classes import to_cluster_membership, cluster_documents
from tonemill.llm.expressions import digest, record
from tonemill.llm.linking import BLOCK_SIZE
from tonemill.llm.order_minhash import NUM_PARTS, OrderMinHash
from tonemill.llm.tables import (
    broadcast_if_small,
    materialize_with_cleanup,
    filter_duplicate_keys,
)

_MIN_SPAN_PROBABILITY = 0.002


def find_duplicate_clusters(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each input row.

    A cluster is a connected component of similar texts. Its id is its minimum ``doc_id``, or null
    if it has none, and its size is its row count. Identical texts always share a cluster, as do
    all texts with no words, including nulls. Duplicate rows are preserved. Other columns are
    ignored, and empty input returns no rows. The result doesn't depend on partitioning or
    ``block_size``.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: to_cluster_membership(
            _cluster_near_duplicates(docs, minhash, block_size)
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_duplicate_clusters` cluster.

    The row with the smallest id is kept. Null ids sort last and ties are broken by text digest.
    Among rows with the same id and text, an arbitrary one is kept.
    """

    def find_duplicate_keys() -> DataFrame:
        """Return the keys of dropped documents, and of retained ones that have duplicate rows."""
        row_key = struct("doc_id", "digest")
        is_canonical = row_key == struct("first.doc_id", "first.digest")
        clustered = _cluster_near_duplicates(docs, minhash, block_size).filter(
            "n_rows > 1"
        )
        counts = clustered.groupBy(
            row_key.alias("document"), is_canonical.alias("stays")
        ).count()
        return counts.filter("NOT stays OR count > 1")

    duplicate_keys = materialize_with_cleanup(docs.sparkSession, find_duplicate_keys)
    doc_key = record(doc_id=col("doc_id"), digest=digest("text"))
    rows = docs.select(struct("*").alias("row"), doc_key.alias("document"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), "document", "left_anti"
    )
    if not (canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        canonical_rows = rows.join(
            broadcast_if_small(canonical_keys), "document", "left_semi"
        )
        deduplicated = deduplicated.union(canonical_rows.dropDuplicates(["document"]))
    return deduplicated.select("row.*")


def _cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash, block_size: int
) -> DataFrame:
    def select_rarest_buckets(sketched: DataFrame) -> DataFrame:
        """Apply prefix filtering by dropping each text's k - 1 most common buckets.

        Texts with k matching sketches still share a bucket. The dropped buckets are the ones
        caused by boilerplate, so most texts end up in no bucket at all.
        """
        entries = inline(arrays_zip("sketches", "extents")).alias("bucket", "extent")
        n_parts = (
            F.max(col("extent") % NUM_PARTS) - floor(F.min("extent") / NUM_PARTS) + 1
        )
        prefix_length = size("buckets") - (minhash.min_agreeing - 1)
        n_samples = minhash.sample_size * size("buckets")
        probability = _span_probability(col("span") / minhash.threshold, n_samples)
        return (
            filter_duplicate_keys(
                sketched.select("node", entries), "bucket", "bucket_size", "node"
            )
            .groupBy("node")
            .agg(
                sort_array(collect_list(struct("bucket_size", "bucket"))).alias(
                    "buckets"
                ),
                (n_parts / NUM_PARTS).alias("span"),
            )
            .filter((prefix_length > 0) & (probability >= _MIN_SPAN_PROBABILITY))
            .select("node", F.slice("buckets", 1, prefix_length).alias("buckets"))
        )

    return cluster_documents(
        docs, minhash.sketch(col("text")), select_rarest_buckets, minhash, block_size
    )


def _span_probability(fraction: Column, n: Column) -> Column:
    """Return the probability that ``n`` uniform points span at most ``fraction`` of their range.

    A near-duplicate's shared samples are spread over most of its text. If a text shares only one
    passage, they are concentrated in one place and it is rejected as a candidate.
    """
    clamped = least(fraction, lit(1.0))
    return n * F.pow(clamped, n - 1) - (n - 1) * F.pow(clamped, n)
