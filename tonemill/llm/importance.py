"""Importance resampling towards a target distribution of hashed n-grams (Xie et al., 2023).

The corpus and target are each aggregated into counts over a fixed number of hash buckets. A
document's weight is the mean log-ratio of its features' buckets. Adding Gumbel noise and taking the
top scores gives a weighted sample without replacement. Logarithms are stored as fixed-point integers
(thousandths), so sums do not depend on aggregation order.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    floor,
    isnull,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from tonemill.functions.arrays import split_by_lengths, flatten_with_lengths
from tonemill.llm.expressions import or_empty
from tonemill.llm.tables import materialize_with_cleanup
from tonemill.operators.ordering import with_row_number
from tonemill.session import run_concurrently
from tonemill.sources.scratch import materialize

MAX_BUCKETS = 1 << 22

_WEIGHT_SCALE = 1000
# Lowercase A-Z and replace non-alphanumeric ASCII with spaces. Non-ASCII bytes are unchanged.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class HashedNgrams:
    """N-gram features of ``shortest`` to ``longest`` words, hashed into buckets with CRC-32."""

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"lengths must ascend from 1, with up to {MAX_BUCKETS:,} buckets"
            )

    def histogram(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``n_words``, distinct ``buckets`` and ``counts``."""
        ngram_sizes = range(self.shortest, self.longest + 1)
        patterns = [regex.compile(_ngram_pattern(size)) for size in ngram_sizes]

        @arrow_udf("struct<n_words: bigint, buckets: array<int>, counts: array<int>>")
        def count_features(texts: pa.Array) -> pa.Array:
            histograms = (
                self._scan(raw.as_py() or b"", patterns)
                for raw in texts.cast(pa.binary())
            )
            n_words, buckets, counts = zip(*histograms)
            lengths = np.array([len(doc_buckets) for doc_buckets in buckets])
            fields = {
                "n_words": pa.array(n_words, pa.int64()),
                "buckets": split_by_lengths(
                    np.concatenate(buckets).astype(np.int32), lengths
                ),
                "counts": split_by_lengths(
                    np.concatenate(counts).astype(np.int32), lengths
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return count_features(text)

    def _scan(self, text: bytes, patterns: list) -> tuple[int, np.ndarray, np.ndarray]:
        """Count words and hashed n-grams. Collapsing whitespace makes each n-gram a substring."""
        normalized = b" ".join(text.translate(_NORMALIZATION_TABLE).split())
        matches = (
            match
            for pattern in patterns
            for match in pattern.finditer(normalized, overlapped=True)
        )
        checksums = np.fromiter((zlib.crc32(match[0]) for match in matches), np.uint32)
        n_words = normalized.count(b" ") + bool(normalized)
        return n_words, *np.unique(checksums % self.n_buckets, return_counts=True)


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` of the documents with at least ``min_words``, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must be from 0 to 100, not {self.percent}")


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each input row.

    ``target`` needs only a ``text`` column. Sampled rows are ranked from 1 by descending score, and
    the rest have a null rank. Ties are broken by ascending id, nulls last; a null id is treated as
    an empty string when generating noise. Null or empty text has no features and a weight of 0.
    Duplicate rows are all counted and get consecutive ranks. Other columns are ignored. An empty
    corpus yields no rows, and an empty target is treated as a uniform distribution.

    Each text is scanned once, and only its histogram is kept.
    """
    ranked = materialize_with_cleanup(
        docs.sparkSession, lambda: _rank_documents(docs, target, features, config)
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows whose id is sampled by :func:`rank_by_importance`, keeping all columns."""
    sampled = rank_by_importance(docs, target, features, config).dropna(subset=["rank"])
    return docs.join(sampled, docs["doc_id"].eqNullSafe(sampled["doc_id"]), "left_semi")


def _rank_documents(
    docs: DataFrame, target: DataFrame, features: HashedNgrams, config: SamplingConfig
) -> DataFrame:
    histogram = features.histogram("text").alias("histogram")
    doc_histograms, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: materialize(
            docs.select("doc_id", histogram).select("doc_id", "histogram.*")
        ),
        lambda: _bucket_totals(
            target.select(histogram).select("histogram.*"), features.n_buckets
        ),
    )
    log_ratios = _compute_log_ratios(
        _bucket_totals(doc_histograms, features.n_buckets), target_counts
    )
    scored = materialize(
        doc_histograms.select(
            "doc_id", "n_words", _importance_weight(log_ratios).alias("weighed")
        )
        .select(
            "doc_id",
            (col("n_words") >= config.min_words).alias("eligible"),
            "weighed.*",
        )
        .withColumn("score", col("weight") + _gumbel_noise(config.seed))
        .withColumn("row", monotonically_increasing_id())
    )
    eligible = scored.filter("eligible")
    sample_size = config.percent * eligible.count() // 100
    numbered = with_row_number(
        eligible, [], [-col("score"), isnull("doc_id"), "doc_id", "row"], "place"
    )
    ranked = numbered.withColumn(
        "rank", when(col("place") < sample_size, col("place") + 1)
    )
    all_docs = ranked.unionByName(
        scored.filter("NOT eligible"), allowMissingColumns=True
    )
    return all_docs.drop("eligible", "row", "place")


def _ngram_pattern(n_words: int) -> bytes:
    return rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * (n_words - 1) + rb"(?![^ ])"


def _bucket_totals(histograms: DataFrame, n_buckets: int) -> np.ndarray:
    """Sum counts by bucket. Each task pre-aggregates, so it emits at most one row per bucket."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_buckets, np.int64)
        for batch in batches:
            buckets, counts = (column.flatten().to_numpy() for column in batch.columns)
            sums += np.bincount(buckets, counts, n_buckets).astype(np.int64)
        yield pa.record_batch({"bucket": np.flatnonzero(sums), "count": sums[sums > 0]})

    partial_counts = histograms.select("buckets", "counts").mapInArrow(
        aggregate_partition, "bucket long, count long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def _compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's target-to-corpus log probability ratio, with add-one smoothing."""
    corpus = corpus_counts + 1
    target = target_counts + 1
    ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.floor(_WEIGHT_SCALE * np.log(ratios)).astype(np.int64)


def _importance_weight(log_ratios: np.ndarray) -> Column:
    @arrow_udf("struct<n_features: bigint, weight: bigint>")
    def compute_mean_log_ratio(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        flat_counts, lengths = flatten_with_lengths(counts)
        end_offsets = np.cumsum(lengths)

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return np.diff(
                np.append(0, np.cumsum(values, dtype=np.int64))[end_offsets], prepend=0
            )

        n_features = sum_per_document(flat_counts)
        log_ratio_sums = sum_per_document(
            flat_counts * log_ratios[buckets.flatten().to_numpy()]
        )
        fields = [n_features, log_ratio_sums // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays(fields, ["n_features", "weight"])

    return compute_mean_log_ratio("buckets", "counts")


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and id, so task retries and reruns are deterministic."""
    digest = sha2(concat(lit(f"{seed}:"), or_empty(col("doc_id").cast("string"))), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-_WEIGHT_SCALE * ln(-ln(uniform)))
