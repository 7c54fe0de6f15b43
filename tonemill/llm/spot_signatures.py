"""Document fingerprinting with SpotSigs (Theobald et al., 2008).

Stop words are frequent in prose but rare in menus and advertisements. A signature is a stop word
(the anchor) plus the chain of content words after it. A fingerprint is a text's set of signatures.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tonemill.functions.binding import computed_once
from tonemill.llm import hashed_words, parity
from tonemill.llm.classes import to_cluster_membership, cluster_documents
from tonemill.llm.common_words import ALL_COMMON_WORDS
from tonemill.llm.linking import BLOCK_SIZE
from tonemill.llm.tables import materialize_with_cleanup, filter_duplicate_keys
from tonemill.sources.scratch import materialize


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction settings and the Jaccard threshold for matching fingerprints.

    Words are case-insensitive runs of letters and digits. A chain takes every ``spacing``-th
    content word after its anchor, up to ``chain_length`` words or the end of the text. So that
    lists and unknown languages also produce signatures, a text's first word is an anchor too, as
    is every word more than ``max_gap`` words after the last regular anchor.
    """

    threshold: float = 0.8
    anchors: tuple[str, ...] = tuple(ALL_COMMON_WORDS)
    chain_length: int = 2
    spacing: int = 1
    max_gap: int = 24

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1:
            raise ValueError("threshold must be from 0.5 to 1")

    def elements(self, text: Column | str) -> Column:
        """Return the full text's fingerprint as sorted hashes, empty if the text has no words."""
        return hashed_words.map_texts(text, self._fingerprints, "array<bigint>")

    @property
    def least_jaccard(self) -> float:
        """The minimum Jaccard similarity of matching fingerprints."""
        return self.threshold

    def covered(self, is_shared: np.ndarray) -> int:
        """Count the shared signatures."""
        return int(is_shared.sum())

    def needed(self, size: Column, min_size: Column) -> Column:
        """Return the overlap needed to match a fingerprint of at least ``min_size`` signatures."""
        t = self.threshold
        return t / (1 + t) * (size + greatest(min_size, t * size))

    def similar(self, left: Column, right: Column) -> Column:
        """Return whether the fingerprints of two texts match."""
        return jaccard(self.elements(left), self.elements(right), self.threshold) > 0

    def sketch(self, text: Column) -> Column:
        """Return a struct with the fingerprint's ``signatures``, ``size`` and ``parity``."""

        def sketch_batch(texts: list[str]) -> pa.Array:
            fingerprints = self._fingerprints(texts)
            fields = {
                "size": pa.array(map(len, fingerprints), pa.int32()),
                "parity": pa.array(
                    [
                        parity.build_parity_bitmap(x.view(np.uint64))
                        for x in fingerprints
                    ]
                ),
                "outline": pa.array([b""] * len(fingerprints)),
                "signatures": pa.array(fingerprints, pa.list_(pa.int64())),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return_type = "struct<size: int, parity: binary, outline: binary, signatures: array<bigint>>"
        return hashed_words.map_texts(text, sketch_batch, return_type)

    def _fingerprints(self, texts: list[str]) -> list[np.ndarray]:
        words = hashed_words.hash_words(texts)
        text_indices = words.owners
        positions = np.arange(len(words.hashes))
        is_stop_word = np.isin(
            words.hashes, hashed_words.hash_words(self.anchors).hashes
        )
        is_anchor = is_stop_word | (positions == words.bounds[text_indices])
        gaps = positions - np.maximum.accumulate(np.where(is_anchor, positions, 0))
        anchors = np.flatnonzero(is_anchor | (gaps > self.max_gap))

        content_positions = np.append(np.flatnonzero(~is_stop_word), len(positions))
        content_offsets = np.cumsum(~is_stop_word)[anchors]
        text_ends = words.bounds[text_indices[anchors] + 1]
        chain = [words.hashes[anchors]]
        for step in range(1, self.chain_length + 1):
            indices = content_positions.take(
                content_offsets + step * self.spacing - 1, mode="clip"
            )
            chain.append(
                words.hashes.take(indices, mode="clip") * (indices < text_ends)
            )
        signatures = hashed_words.combine(*chain).view(np.int64)
        signatures_by_text = np.split(
            signatures, np.searchsorted(anchors, words.bounds[1:-1])
        )
        return [_sorted_unique(hashes) for hashes in signatures_by_text]


def jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    The intersection is skipped if the set sizes rule out a match. Two empty sets have similarity 1.
    """
    sizes = F.size(left), F.size(right)
    exact_similarity = computed_once(
        array(F.size(array_intersect(left, right)), sizes[0] + sizes[1]),
        lambda n: coalesce(try_divide(n[0], n[1] - n[0]), lit(1.0)),
    )
    passes_size_filter = least(*sizes) >= (threshold - 1e-9) * greatest(*sizes)
    thresholded = computed_once(
        exact_similarity, lambda similarity: when(similarity >= threshold, similarity)
    )
    return coalesce(when(passes_size_filter, thresholded), lit(0.0))


def matching_classes(
    docs: DataFrame, method: SpotSigs = SpotSigs(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id`` and ``class_size`` per input row.

    Clusters are the connected components of matching fingerprints, and no match is missed. A
    cluster's id is its minimum ``doc_id``, and its size is its row count, including duplicates.
    A text without words matches only exact duplicates; null is treated as empty. Null ids are
    kept, other columns are ignored, and empty input returns no rows.
    """

    def compute_clusters() -> DataFrame:
        sketch = method.sketch(col("text"))
        clusters = cluster_documents(
            docs,
            sketch,
            lambda x: _build_prefix_index(x, method.threshold),
            method,
            block_size,
        )
        return to_cluster_membership(clusters)

    return materialize_with_cleanup(docs.sparkSession, compute_clusters)


def _build_prefix_index(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in the size partitions where it may match.

    This is prefix filtering: a match shares at least ``ceil(threshold * size)`` of each set, so
    the sets still share a signature after each drops one fewer than that of its most frequent ones.
    """
    threshold -= 1e-9
    postings = fingerprints.select(
        "node", "size", explode("signatures").alias("signature")
    )
    prefix_length = F.size("ranked") - ceil(threshold * col("size")).cast("int") + 1
    prefixes = (
        filter_duplicate_keys(postings, "signature", "frequency", spread_by="node")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("frequency", "signature"))).alias("ranked"))
        .filter(prefix_length > 0)
        .select("node", "size", inline(F.slice("ranked", 1, prefix_length)))
    )
    # Partition by log2(size). A set is also indexed in the partition of its largest possible match.
    partition_bounds = [floor(log2(col("size") / ratio)) for ratio in (1, threshold)]
    bucketed = prefixes.withColumn(
        "partition", explode(sequence(*partition_bounds))
    ).select("node", xxhash64("signature", "partition").alias("bucket"))
    return (
        filter_duplicate_keys(
            materialize(bucketed), "bucket", "bucket_size", spread_by="node"
        )
        .groupBy("node")
        .agg(collect_list(struct("bucket_size", "bucket")).alias("buckets"))
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
