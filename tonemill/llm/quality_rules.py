"""Rule-based quality filter: reject texts that are too short, repetitive, or unlike prose.

Each language has a typical distribution of character classes and of common words. A text's two
histograms are compared with every language profile by Jensen-Shannon distance, and the minimum
is used. The filter is a single column expression, so it needs no shuffle and no Python UDF.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    create_map,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_concat,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from tonemill.functions.binding import computed_once
from tonemill.llm.common_words import COMMON_WORDS
from tonemill.llm.expressions import (
    expand_struct,
    pipe,
    numeric_array_literal,
    or_empty,
    record,
    total,
    words,
)
from tonemill.llm.repetition import count_duplicate_lines, count_repeated_words
from tonemill.operators.ordering import head
from tonemill.sources.scratch import materialize, temporary_scratch

# Language code for multilingual text. Its profile is the unweighted mean of the other profiles.
MULTILINGUAL = "mul"

_SYMBOL = r"[#*$%&|<>]"
# Stripping common ASCII characters first reduces the input to the slower Unicode class patterns.
_ASCII_LOWERCASE_OR_SPACE = "[a-z ]+"
_LOWERCASE_OR_SPACE = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_RARE_CHAR_CLASSES = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "punctuation": r"""[.,;:!?¡¿'"()\p{Pd}\p{Pi}\p{Pf}]""",
}
_OTHER_WORDS_KEY = ""
_MAX_LANGUAGES = 1_000

# Typical character class frequencies in Latin-script prose.
_LATIN_CHAR_DISTRIBUTION = {
    "small": 0.775,
    "space": 0.155,
    "capital": 0.028,
    "digit": 0.008,
    "punctuation": 0.033,
    "symbol": 0.001,
}
# Fraction of all word occurrences covered by a language's twenty most frequent words.
_COMMON_WORD_FRACTION = 0.3


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes and common words in a language's prose."""

    characters: Mapping[str, float]
    common_words: Mapping[str, float]


def _zipf_frequencies(ranked: Sequence[str]) -> dict[str, float]:
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        word: _COMMON_WORD_FRACTION / (rank * harmonic)
        for rank, word in enumerate(ranked, 1)
    }


# Approximate default profiles, for languages with no trusted texts to fit on.
PROFILES = {
    lang: LanguageProfile(_LATIN_CHAR_DISTRIBUTION, _zipf_frequencies(ranked))
    for lang, ranked in COMMON_WORDS.items()
}


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum distance between a histogram and the nearest language profile.

    Texts shorter than ``min_words`` are exempt. Longer texts get a tolerance for sampling noise:
    the squared distance of a sample from its source distribution decays as ``noise / words``.
    """

    distance: float
    min_words: int
    noise: float

    def exceeded_by(self, distance: Column, n_words: Column) -> Column:
        max_squared_distance = self.distance**2 + self.noise / greatest(n_words, lit(1))
        return (n_words >= self.min_words) & (
            distance * distance > max_squared_distance
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter."""

    min_words: int = 20
    max_repeated_percent: int = 30
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.15, min_words=20, noise=2.5
    )
    common_words: DistanceThreshold = DistanceThreshold(
        distance=0.3, min_words=50, noise=6.0
    )


def assess_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] = PROFILES,
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`assess_text` for each input row.

    Duplicate rows and null ids get no special handling. Other columns are ignored, and empty
    input returns no rows.
    """
    return docs.select(
        "doc_id", expand_struct(assess_text(col("text"), rules, profiles))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] = PROFILES,
) -> DataFrame:
    """Return the rows that pass the rules, including duplicates, with all columns unchanged."""
    # A plain filter would be pushed down below a repartition and run in the scan's few tasks.
    decision = expand_struct(
        record(kept=assess_text(col("text"), rules, profiles).kept)
    )
    return (
        docs.select(struct("*").alias("row"), decision).filter("kept").select("row.*")
    )


def assess_text(
    text: Column,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] = PROFILES,
) -> Column:
    """Return a struct of full-text metrics and the filter decision. Null is treated as empty.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are counts.
    - ``character_distance`` and ``word_distance`` are distances (0 to 1) to the nearest profile.
      ``language`` is the nearest by word distance, with ties broken by name.
    - ``base_failed`` is true if the text is too short (including empty) or too repetitive.
    - ``kept`` is true if all rules pass. Otherwise ``reason`` names the first failed rule.
    """
    if not profiles:
        raise ValueError("at least one language profile is needed")
    return pipe(
        _parse_text(text),
        lambda parts: _compute_text_metrics(parts, profiles),
        lambda metrics: _with_decision(metrics, rules),
    )


def fit_profiles(
    trusted_docs: DataFrame, n_common_words: int = 20, min_words: int = 1_000
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` on all texts of a trusted corpus.

    Rows with a null language are skipped, as are languages with fewer than ``min_words`` in total,
    whose frequencies would be mostly noise. Duplicate rows are all counted, and ties between words
    are broken by code point. Empty input returns no profiles.
    """
    texts = trusted_docs.filter(col("lang").isNotNull() & col("text").rlike(r"\S"))
    class_counts = (
        texts.select(
            "lang", explode(computed_once(_parse_text(col("text")), _char_class_counts))
        )
        .groupBy("lang", "key")
        .agg(F.sum("value").alias("count"))
    )
    tokens = texts.select("lang", explode(words(lower("text"))).alias("key"))
    with temporary_scratch(trusted_docs.sparkSession):
        char_freqs = _top_frequencies(
            class_counts, len(_LATIN_CHAR_DISTRIBUTION), min_words
        )
        word_freqs = _top_frequencies(
            tokens.groupBy("lang", "key").count(), n_common_words, min_words
        )
    return {
        lang: LanguageProfile(char_freqs[lang], word_freqs[lang])
        for lang in sorted(word_freqs)
    }


def jensen_shannon(observed: Column, expected: Mapping[str, float]) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) from a frequency map to a fixed distribution."""
    expected_map = map_from_arrays(
        lit(list(expected)), numeric_array_literal(expected.values(), "double")
    )

    # Disjoint histograms have a divergence of one bit. Only bins nonzero in both reduce it.
    def overlap_term(_: Column, p: Column, q: Column) -> Column:
        return when((p > 0) & (q > 0), p * log2(p / (p + q)) + q * log2(q / (p + q)))

    divergence = (
        1 + total(map_values(map_zip_with(observed, expected_map, overlap_term))) / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _parse_text(text: Column) -> Column:
    """Return a struct of the text, its words, and its non-lowercase, non-whitespace characters."""
    non_null_text = or_empty(text)
    return computed_once(
        words(non_null_text),
        lambda tokens: record(
            text=non_null_text,
            words=tokens,
            word_chars=length(array_join(tokens, "")),
            rarer=regexp_replace(
                regexp_replace(non_null_text, _ASCII_LOWERCASE_OR_SPACE, ""),
                _LOWERCASE_OR_SPACE,
                "",
            ),
        ),
    )


def _compute_text_metrics(
    parts: Column, profiles: Mapping[str, LanguageProfile]
) -> Column:
    return record(
        n_words=size(parts.words).cast("long"),
        word_chars=parts.word_chars.cast("long"),
        n_symbols=regexp_count(parts.rarer, lit(_SYMBOL)).cast("long"),
        n_dup_lines=count_duplicate_lines(parts.text),
        n_repeat_words=count_repeated_words(parts.words),
        character_distance=_character_distance(parts, profiles),
        nearest=_nearest_language(parts.words, profiles),
    )


def _with_decision(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics.n_words
    nearest = metrics.nearest
    too_short = n_words < rules.min_words
    repetitive = 100 * metrics.n_repeat_words > rules.max_repeated_percent * n_words
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            rules.characters.exceeded_by(metrics.character_distance, n_words),
            "odd_characters",
        )
        .when(rules.common_words.exceeded_by(nearest.distance, n_words), "odd_words")
    )
    return (
        metrics.dropFields("nearest")
        .withField("word_distance", nearest.distance)
        .withField("language", nearest.language)
        .withField("base_failed", too_short | repetitive)
        .withField("kept", reason.isNull())
        .withField("reason", reason)
    )


def _char_class_counts(parts: Column) -> Column:
    counts = {
        name: regexp_count(parts.rarer, lit(pattern))
        for name, pattern in _RARE_CHAR_CLASSES.items()
    }
    counts["symbol"] = length(parts.rarer) - sum(counts.values())
    counts["small"] = parts.word_chars - length(parts.rarer)
    counts["space"] = length(parts.text) - parts.word_chars
    return map_from_arrays(lit(list(counts)), array(*counts.values()))


def _character_distance(
    parts: Column, profiles: Mapping[str, LanguageProfile]
) -> Column:
    return pipe(
        _char_class_counts(parts),
        lambda counts: transform_values(
            counts, lambda _, n: try_divide(n, total(map_values(counts)))
        ),
        lambda freqs: array_min(
            array(*(jensen_shannon(freqs, p.characters) for p in profiles.values()))
        ),
    )


def _nearest_language(
    tokens: Column, profiles: Mapping[str, LanguageProfile]
) -> Column:
    expected = {lang: profile.common_words for lang, profile in profiles.items()}
    vocab = sorted({word for freqs in expected.values() for word in freqs})
    case_variants = vocab + [word.capitalize() for word in vocab]
    if len(profiles) > 1:
        expected[MULTILINGUAL] = {
            w: fmean(x.get(w, 0) for x in expected.values()) for w in vocab
        }

    def find_nearest(freqs: Column) -> Column:
        candidates = []
        for lang, lang_freqs in expected.items():
            distance = jensen_shannon(
                freqs, {**lang_freqs, _OTHER_WORDS_KEY: 1 - sum(lang_freqs.values())}
            )
            candidates.append(record(distance=distance, language=lit(lang)))
        return array_min(array(*candidates))

    return pipe(
        F.filter(tokens, lambda word: word.isin(case_variants)),
        lambda matched: _value_counts(words(lower(array_join(matched, " ")))),
        lambda counts: transform_values(counts, lambda _, count: count / size(tokens)),
        lambda freqs: map_concat(
            freqs, create_map(lit(_OTHER_WORDS_KEY), 1 - total(map_values(freqs)))
        ),
        find_nearest,
    )


def _value_counts(values: Column) -> Column:
    """Map each array value to its count by run-length encoding the sorted array."""

    def find_run_ends(ordered: Column) -> Column:
        ends = transform(
            ordered, lambda x, i: when(~x.eqNullSafe(get(ordered, i + 1)), i)
        )
        return record(ordered=ordered, ends=F.filter(ends, lambda end: end.isNotNull()))

    def compute_run_lengths(runs: Column) -> Column:
        def to_entry(end: Column, i: Column) -> Column:
            return struct(
                runs.ordered[end], end - coalesce(get(runs.ends, i - 1), lit(-1))
            )

        return map_from_entries(transform(runs.ends, to_entry))

    return pipe(sort_array(values), find_run_ends, compute_run_lengths)


def _top_frequencies(
    counts: DataFrame, n: int, min_total: int
) -> dict[str, dict[str, float]]:
    """Return each language's top ``n`` keys, with frequencies relative to its total count."""
    counts = materialize(counts)
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    top_keys = head(counts, ["lang"], [-col("count"), "key"], n).join(totals, "lang")
    rows = top_keys.filter(col("total") >= min_total).take(n * _MAX_LANGUAGES + 1)
    if len(rows) > n * _MAX_LANGUAGES:
        raise ValueError(f"there are more than {_MAX_LANGUAGES} languages")
    freqs: dict[str, dict[str, float]] = {}
    for row in sorted(rows):
        freqs.setdefault(row["lang"], {})[row["key"]] = row["count"] / row["total"]
    return freqs
