"""Detect personal data (PII) using weak supervision, without hand-labelled spans.

Labelers vote on every candidate span in the corpus. Spark counts the vote patterns, the label
model converts each pattern to a probability, and a classifier is trained on those probabilities.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, inline, lit, sort_array, zip_with

from tonemill.functions.binding import computed_once
from tonemill.llm.expressions import numeric_array_literal, record, total
from tonemill.llm.hashed_words import map_texts
from tonemill.llm.label_model import estimate_reliabilities, log_odds
from tonemill.llm.logistic import fit_logistic, sigmoid
from tonemill.llm.personal_labelers import (
    CONTEXT_CHARACTERS,
    LABELERS,
    FEATURE_EXTRACTORS,
    extract_mention,
)
from tonemill.llm.personal_patterns import HIGH_CONFIDENCE_KINDS, KINDS, candidate_spans
from tonemill.llm.tables import materialize_with_cleanup
from tonemill.sources.scratch import materialize

# Prior probability that a span of each kind is personal data.
_PRIORS = (
    dict.fromkeys(KINDS, 0.25)
    | dict.fromkeys(HIGH_CONFIDENCE_KINDS, 0.9)
    | {"name": 0.08}
)
# Regularization towards the label model scales with corpus size, so one very frequent pattern
# cannot override the predictions for rare ones.
_RIDGE_PER_SPAN = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """Per-kind biases, per-feature weights, and the labeler reliabilities used to fit them."""

    biases: tuple[float, ...]
    weights: tuple[float, ...]
    reliabilities: dict[str, float]

    def spans(self, candidates: Column) -> Column:
        """Return high-confidence and accepted candidates as spans, sorted by kind, then start."""
        biases, weights = (
            numeric_array_literal(x, "double") for x in (self.biases, self.weights)
        )

        def is_accepted(span: Column) -> Column:
            score = total(
                zip_with(span.evidence, weights, lambda x, weight: x * weight)
            )
            return (span.kind < len(HIGH_CONFIDENCE_KINDS)) | (
                biases[span.kind] + score > 0
            )

        def merge_spans(first: Column, last: Column) -> Column:
            return record(
                kind=lit(list(KINDS))[first.kind], start=first.start, end=last.end
            )

        sorted_spans = sort_array(F.filter(candidates, is_accepted))
        return computed_once(
            sorted_spans,
            lambda spans: zip_with(*_overlap_run_boundaries(spans), merge_spans),
        )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    context_chars: int = CONTEXT_CHARACTERS,
) -> DataFrame:
    """Return each input row's ``doc_id`` and the personal data ``spans`` in its full text.

    Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are
    always reported. Names, addresses, other numbers and dates of birth are reported if the
    classifier accepts them. If ``classifier`` is None, one is fitted on all candidates in this
    corpus. The texts are read once either way. Labelers see the ``context_chars`` characters
    before a span.

    Null and empty texts have no spans. Duplicate rows and null ids are scanned like any others,
    and other columns are ignored. A candidate with a probability of exactly 0.5 is rejected, and
    overlapping spans of the same kind are merged. Empty input returns no rows.
    """
    candidates = docs.select(
        "doc_id", find_candidate_spans("text", context_chars).alias("candidates")
    )

    def classify(df: DataFrame, model: SpanClassifier) -> DataFrame:
        return df.select("doc_id", model.spans(col("candidates")).alias("spans"))

    def fit_and_classify() -> DataFrame:
        materialized = materialize(candidates)
        return classify(materialized, fit_span_classifier(materialized))

    if classifier is None:
        return materialize_with_cleanup(docs.sparkSession, fit_and_classify)
    return classify(candidates, classifier)


def find_candidate_spans(
    text: Column | str, context_chars: int = CONTEXT_CHARACTERS
) -> Column:
    """Return candidate spans, each with its labeler votes and features as ``evidence``."""
    extractors = [*LABELERS.values(), *FEATURE_EXTRACTORS.values()]

    def extract_candidates(text: str) -> list[tuple]:
        mentions = (
            (span, extract_mention(text, span, context_chars))
            for span in candidate_spans(text)
        )
        return [
            (
                KINDS.index(span.kind),
                span.start,
                span.end,
                [int(fn(mention)) for fn in extractors],
            )
            for span, mention in mentions
        ]

    schema = "array<struct<kind: int, start: int, end: int, evidence: array<tinyint>>>"
    return map_texts(
        text, lambda texts: [extract_candidates(text) for text in texts], schema
    )


def fit_span_classifier(df: DataFrame) -> SpanClassifier:
    """Fit the label model on the ``candidates`` column, then train a classifier on its labels."""
    # Safe to collect: the possible kinds and evidence values allow only tens of thousands of rows.
    patterns = (
        df.select(inline("candidates")).groupBy("kind", "evidence").count().collect()
    )
    patterns.sort()
    kinds = np.array([row["kind"] for row in patterns], np.intp)
    counts = np.array([row["count"] for row in patterns], float)
    evidence = np.array([row["evidence"] for row in patterns], float)
    evidence = evidence.reshape(len(patterns), len(LABELERS) + len(FEATURE_EXTRACTORS))

    priors = np.array([_PRIORS[kind] for kind in KINDS])
    reliabilities = estimate_reliabilities(
        evidence[:, : len(LABELERS)], priors[kinds], counts
    )
    label_model_weights = np.concatenate(
        [log_odds(priors), log_odds(reliabilities), np.zeros(len(FEATURE_EXTRACTORS))]
    )
    features = np.column_stack([np.eye(len(KINDS))[kinds], evidence])
    # Train on each pattern's most likely label, weighted by label model confidence. Feature weights
    # learned from confident patterns then resolve the spans whose votes are inconclusive.
    probabilities = sigmoid(features @ label_model_weights)
    sample_weights = counts * np.abs(2 * probabilities - 1)
    ridge = _RIDGE_PER_SPAN * (counts.sum() + 100)
    coefficients = fit_logistic(
        features, probabilities.round(), sample_weights, ridge, label_model_weights
    )
    return SpanClassifier(
        tuple(coefficients[: len(KINDS)].tolist()),
        tuple(coefficients[len(KINDS) :].tolist()),
        dict(zip(LABELERS, reliabilities.tolist())),
    )


def _overlap_run_boundaries(spans: Column) -> tuple[Column, Column]:
    """Return the first and last span in each run of sorted, overlapping spans of the same kind."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~coalesce(
            (left.kind == right.kind) & (right.start < left.end), lit(False)
        )

    first_spans = F.filter(spans, lambda span, i: is_boundary(get(spans, i - 1), span))
    return first_spans, F.filter(
        spans, lambda span, i: is_boundary(span, get(spans, i + 1))
    )
