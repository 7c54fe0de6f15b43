"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A text's raw score (``merit``) is linear in its features, and the log-odds that one text is
preferred to another equal the difference of their raw scores. Raw scores only define a ranking, so
the decision threshold is set at a quantile of the raw scores over the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, exp, floor, lit, xxhash64

from tonemill.functions.arrays import from_matrix, to_matrix
from tonemill.llm.hashed_words import map_texts
from tonemill.llm.logistic import fit_logistic
from tonemill.llm.tables import materialize_with_cleanup
from tonemill.llm.text_features import (
    MAX_WORD_LENGTH,
    N_FEATURES,
    N_STYLE_FEATURES,
    text_features,
)
from tonemill.sources.scratch import materialize

# Raw scores are clipped and binned, which bounds the histogram size for any corpus.
_MAX_RAW_SCORE = 100.0
_BIN_WIDTH = 0.01
_MIN_STD = 0.01


@dataclass(frozen=True)
class Training:
    """Ranker training settings. ``max_pairs`` caps the seeded sample of preference pairs.

    Word lengths are capped at ``max_word_length`` characters so that one outlier cannot dominate a
    text's mean. Raw scores are clipped to +/- ``max_merit``, well past the point where the final
    scores saturate at 0 or 1.
    """

    max_pairs: int = 20_000
    ridge: float = 1e-3
    seed: int = 42
    max_word_length: int = MAX_WORD_LENGTH
    max_merit: float = _MAX_RAW_SCORE


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model: one weight per text feature, plus its training settings."""

    weights: tuple[float, ...]
    training: Training = Training()

    def merit(self, text: Column | str) -> Column:
        """Compute the full text's raw score. Null counts as empty; equal texts score equally."""
        weights = np.array(self.weights)
        training = self.training

        def score_batch(texts: list[str]) -> pa.Array:
            # Avoid a matrix product, whose rounding would depend on the other rows in the batch.
            raw_scores = (text_features(texts, training.max_word_length) * weights).sum(
                axis=1
            )
            return pa.array(raw_scores.clip(-training.max_merit, training.max_merit))

        return map_texts(text, score_batch, "double")


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    min_score: float = 0.5,
    training: Training = Training(),
) -> DataFrame:
    """Classify each input row, returning ``doc_id``, ``score``, ``predicted`` and ``merit``.

    ``labels`` has ``doc_id`` and ``label``; documents labeled 1 are preferred to those labeled 0.
    The threshold is set at ``quantile`` of all raw scores or, if that is omitted, chosen to
    misclassify the fewest labeled documents. ``score`` ranges from 0 to 1, increases with ``merit``
    and equals ``min_score`` at the threshold. ``predicted`` is 1 at or above the threshold. Scoring
    uses only the text, and tied texts get the same prediction.

    Null texts are scored as empty. Duplicate rows and null ids are scored normally. Labels that are
    null, not 0 or 1, or have no matching document are skipped; if either class is missing, all
    texts get the same score. Other columns are ignored, and empty input returns no rows.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _classify(docs, labels, quantile, min_score, training),
    )


def _classify(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None,
    min_score: float,
    training: Training,
) -> DataFrame:
    valid_labels = labels.filter(col("label").isin(0, 1)).select("doc_id", "label")
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    ranker = fit_ranker(
        docs, sample_preference_pairs(matched_labels, training), training
    )
    raw_scores = materialize(docs.select("doc_id", ranker.merit("text").alias("merit")))
    if quantile is None:
        threshold = _fit_threshold(raw_scores.join(matched_labels, "doc_id", "left"))
    else:
        threshold = threshold_at_quantile(raw_scores, quantile)
    score = 1 / (1 + exp(threshold - col("merit")) * (1 - min_score) / min_score)
    scored = raw_scores.withColumn("score", score)
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "merit")


def sample_preference_pairs(
    labels: DataFrame, training: Training = Training()
) -> DataFrame:
    """Sample up to ``max_pairs`` id pairs of ``preferred`` (label 1) and ``other`` (label 0).

    Seeded samples of both classes are paired round-robin, so the documents in each sample appear
    about equally often.
    """

    def sample_ids(label: int) -> np.ndarray:
        ids = (
            labels.filter(col("label") == label)
            .select(col("doc_id").cast("long"))
            .dropna()
        )
        sampled = ids.orderBy(xxhash64(lit(training.seed), "doc_id")).limit(
            training.max_pairs
        )
        return sampled.toArrow()["doc_id"].to_numpy()

    positives = sample_ids(1)
    negatives = sample_ids(0)
    indices = np.arange(min(training.max_pairs, len(positives) * len(negatives)))
    # Shift one side after each full cycle to avoid duplicate pairs.
    shifted = indices + indices // max(math.lcm(len(positives), len(negatives)), 1)
    pairs = {
        "preferred": positives.take(indices, mode="wrap"),
        "other": negatives.take(shifted, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, training: Training = Training()
) -> Ranker:
    """Fit a logistic regression on the feature differences of ``preferred``/``other`` pairs.

    Pairs with a null or unknown id are skipped. An id with several texts uses the lexicographically
    smallest of their feature vectors. If no pairs remain, all weights are zero.
    """
    sort_key = xxhash64(lit(training.seed), "preferred", "other")
    sampled = (
        pairs.select("preferred", "other")
        .dropna()
        .orderBy(sort_key)
        .limit(training.max_pairs)
    )
    pair_ids = np.column_stack(
        [column.to_numpy() for column in sampled.toArrow().columns]
    )
    ids, features = _collect_features(
        docs, np.unique(pair_ids), training.max_word_length
    )
    pair_indices = np.searchsorted(ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)])
    if not len(pair_indices):
        return Ranker((0.0,) * N_FEATURES, training)
    # Leave word frequencies unscaled so the ridge penalty suppresses them unless evidence is strong.
    scale = np.ones(N_FEATURES)
    scale[:N_STYLE_FEATURES] = np.maximum(
        features[:, :N_STYLE_FEATURES].std(axis=0), _MIN_STD
    )
    differences = (features[pair_indices[:, 0]] - features[pair_indices[:, 1]]) / scale
    ones = np.ones(len(pair_indices))
    weights = (
        fit_logistic(differences, ones, ones / len(pair_indices), training.ridge)
        / scale
    )
    return Ranker(tuple(weights.tolist()), training)


def threshold_at_quantile(raw_scores: DataFrame, quantile: float) -> float:
    """Return the threshold whose fraction of lower ``merit`` values is closest to ``quantile``."""
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must be from 0 to 1")
    thresholds, (n_below,) = _cumulative_counts(raw_scores, F.count("*"))
    return float(thresholds[np.abs(n_below - quantile * n_below[-1]).argmin()])


def _fit_threshold(raw_scores: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications; ties go to their middle quantile."""
    count_exprs = F.count("*"), count_if(col("label") == 1), count_if(col("label") == 0)
    thresholds, (n_below, positives_below, negatives_below) = _cumulative_counts(
        raw_scores, *count_exprs
    )
    errors = positives_below - negatives_below
    best_indices = np.flatnonzero(errors == errors.min())
    midpoint = (n_below[best_indices[0]] + n_below[best_indices[-1]]) / 2
    return float(
        thresholds[best_indices[np.abs(n_below[best_indices] - midpoint).argmin()]]
    )


def _cumulative_counts(
    raw_scores: DataFrame, *count_exprs: Column
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return candidate thresholds around the non-empty score bins, and the counts below each."""
    score_bin = floor(col("merit") / _BIN_WIDTH).alias("step")
    histogram = (
        raw_scores.groupBy(score_bin).agg(*count_exprs).toArrow().sort_by("step")
    )
    bins, *counts = (column.to_numpy() for column in histogram.columns)
    padded_bins = (
        np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2])
        if len(bins)
        else np.zeros(2)
    )
    thresholds = (padded_bins[:-1] + padded_bins[1:] + 1) / 2 * _BIN_WIDTH
    return thresholds, [np.concatenate([[0], np.cumsum(count)]) for count in counts]


def _collect_features(
    docs: DataFrame, ids: np.ndarray, max_word_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ``ids`` found in ``docs``, and their feature matrix, to the driver."""

    def featurize_batch(texts: list[str]) -> pa.Array:
        return from_matrix(text_features(texts, max_word_length).astype(np.float32))

    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    feature_table = (
        docs.join(broadcast(ids_df), "doc_id", "left_semi")
        .select(
            "doc_id",
            map_texts("text", featurize_batch, "array<float>").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(feature_table):
        return ids[:0], np.zeros((0, N_FEATURES))
    return feature_table["doc_id"].to_numpy(), to_matrix(
        feature_table["features"].combine_chunks()
    )
