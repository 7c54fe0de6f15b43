"""Secret scanning: detect known credential patterns and other random-looking tokens."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    sort_array,
    transform,
    when,
)

from tonemill.functions.binding import computed_once
from tonemill.llm.expressions import expand_struct, or_empty, record, prefix_scan
from tonemill.llm.markov import (
    RandomnessModel,
    fit_randomness_model,
    generate_default_samples,
)
from tonemill.llm.spans import matches

# Known secret patterns. Their order breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
# Long ordinary tokens outnumber secrets by thousands to one; the score must overcome that prior.
MIN_BITS = 13.0
# Shorter tokens have too few characters to classify reliably.
MIN_LENGTH = 16

_MIN_ASSIGNED_LENGTH = 6
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_bits: float = MIN_BITS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row, with spans sorted by start, then kind.

    Matches of :data:`PATTERNS` are always reported. An assignment span starts at the key name and
    requires a value of at least six characters. A token of at least ``min_length`` characters that
    no match contains is reported as ``random`` if its log-likelihood ratio reaches ``min_bits``.

    If ``model`` is omitted, one is fitted on the default samples. The corpus is never used for
    training, since the model would then treat its secrets as ordinary words.

    Null and empty texts have no spans. Duplicate rows and null ids get no special handling.
    Other columns are ignored, and empty input returns no rows.
    """
    model = model or default_model(docs.sparkSession)
    result = record(spans=secret_spans(col("text"), model, min_bits, min_length))
    return docs.select("doc_id", expand_struct(result))


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    min_length: int = MIN_LENGTH,
) -> Column:
    """Return a column expression for the spans that :func:`scan_secrets` reports for a text."""
    return computed_once(
        _find_candidates(text, min_length),
        lambda candidates: _classify_candidates(candidates, model, min_bits),
    )


def default_model(spark: SparkSession) -> RandomnessModel:
    """Fit a randomness model on the library's built-in labelled samples."""
    return fit_randomness_model(generate_default_samples(spark))


def _find_candidates(text: Column, min_length: int) -> Column:
    non_null_text = or_empty(text)
    return computed_once(
        _match_known_patterns(non_null_text),
        lambda known_spans: record(
            known=known_spans,
            tokens=_unmatched_tokens(non_null_text, known_spans, min_length),
        ),
    )


def _classify_candidates(
    candidates: Column, model: RandomnessModel, min_bits: float
) -> Column:
    random_tokens = F.filter(
        candidates.tokens, lambda token: model.log_ratio(token.value) >= min_bits
    )
    sorted_spans = sort_array(
        concat(candidates.known, _with_kind(random_tokens, RANDOM))
    )
    return transform(
        sorted_spans, lambda x: record(kind=x.kind, start=x.start, end=x.end)
    )


def _match_known_patterns(text: Column) -> Column:
    matches_by_kind = {
        kind: matches(text, pattern) for kind, pattern in PATTERNS.items()
    }

    def has_min_value_length(match: Column) -> Column:
        assigned_value = regexp_extract(match.value, PATTERNS["assign"], 2)
        return length(assigned_value) >= _MIN_ASSIGNED_LENGTH

    matches_by_kind["assign"] = F.filter(
        matches_by_kind["assign"], has_min_value_length
    )
    return concat(*(_with_kind(spans, kind) for kind, spans in matches_by_kind.items()))


def _unmatched_tokens(text: Column, known_spans: Column, min_length: int) -> Column:
    """Return the tokens that are not fully contained in any known span."""

    def filter_uncovered(sorted_spans: Column) -> Column:
        ends = transform(
            sorted_spans, lambda span: when(span.value.isNull(), span.end).otherwise(0)
        )
        return computed_once(
            prefix_scan(ends, greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.end > max_ends[i]
            ),
        )

    # Nulls sort first, so known spans precede tokens with the same start offset.
    tokens = transform(
        matches(text, f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{min_length},}}"),
        lambda span: record(start=span.start, value=span.value, end=span.end),
    )
    known_intervals = transform(
        known_spans,
        lambda span: record(
            start=span.start, value=lit(None).cast("string"), end=span.end
        ),
    )
    return computed_once(sort_array(concat(known_intervals, tokens)), filter_uncovered)


def _with_kind(spans: Column, kind: str) -> Column:
    rank = lit([*PATTERNS, RANDOM].index(kind))
    return transform(
        spans,
        lambda match: record(
            start=match.start, rank=rank, end=match.end, kind=lit(kind)
        ),
    )
