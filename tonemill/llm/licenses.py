"""Licence detection: find the notices in a document, with their offsets and template coverage.

Templates are indexed by word trigram fingerprints selected by winnowing (Schleimer et al., 2003).
Each index hit identifies a template and a diagonal. A banded local alignment around that diagonal
then finds matches despite rewrapped lines, comment markers and changed words. The band is wide
enough to contain any alignment with a positive score, so banding loses no matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tonemill.llm.alignment import align_locally
from tonemill.llm.hashed_words import hash_ngrams, hash_words, map_texts
from tonemill.llm.license_templates import TEMPLATES, LicenseTemplate

_NGRAM_SIZE = 3
# Any _NGRAM_SIZE + _WINDOW_SIZE - 1 consecutive words of a long template produce a hit. That is
# too strict for short templates, so the window is capped at the trigram count // _NGRAMS_PER_WINDOW.
_WINDOW_SIZE = 4
_NGRAMS_PER_WINDOW = 8
_FILTER_BITS = 1 << 20
_MAX_TEMPLATE_CHARACTERS = 16 << 20

_MATCH_SCHEMA = "struct<license: string, coverage: double, matched_words: int, start: int, end: int>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and the ``matches`` from :func:`find_license_matches` for each input row.

    Duplicate rows and null ids are scanned like any others. Other columns are ignored, and empty
    input returns no rows.
    """
    matches = find_license_matches(col("text"), templates, min_coverage)
    return docs.select("doc_id", matches.alias("matches"))


def find_license_matches(
    text: Column,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> Column:
    """Find all licence notices in a text, ordered by position. Null or empty text has no matches.

    Each match has its ``license``, the number of ``matched_words``, the fraction of the template
    matched as ``coverage``, and ``start`` and ``end`` offsets in code points. Case and punctuation
    are ignored. Overlaps are resolved by alignment score, then coverage, then template order.
    """
    index = _FingerprintIndex(templates)

    def match_batch(texts: list[str]) -> list[list[dict]]:
        words = hash_words(texts)
        trigrams = hash_ngrams(words.hashes, _NGRAM_SIZE)
        hits = np.flatnonzero(index.may_hold(trigrams))
        results: list[list[dict]] = [[] for _ in texts]
        hit_bounds = np.searchsorted(hits, words.bounds)
        for text_idx in np.flatnonzero(np.diff(hit_bounds)):
            start, stop = words.bounds[text_idx : text_idx + 2]
            text_hits = hits[hit_bounds[text_idx] : hit_bounds[text_idx + 1]]
            matches = index.align(
                words.hashes[start:stop],
                text_hits - start,
                trigrams[text_hits],
                min_coverage,
            )
            results[text_idx] = [
                {
                    "license": templates[match.template].license,
                    "coverage": match.coverage,
                    "matched_words": match.n_words,
                    "start": words.starts[start + match.first],
                    "end": words.ends[start + match.last],
                }
                for match in _select_non_overlapping(matches, stop - start)
            ]
        return results

    return map_texts(text, match_batch, f"array<{_MATCH_SCHEMA}>")


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, taking the rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


@dataclass(frozen=True)
class _Match:
    template: int
    score: int
    coverage: float
    n_words: int
    first: int
    last: int


class _FingerprintIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= _MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                "there must be templates, and few enough to send to every task"
            )
        self._words = hash_words([template.text for template in templates]).per_text()
        required = hash_words([template.required for template in templates]).per_text()
        self._required = [set(words.tolist()) for words in required]
        names = hash_words([template.name for template in templates]).per_text()
        self._names = list(map(_find_name_span, names, self._words))
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for template_idx, words in enumerate(self._words):
            if len(words) < _NGRAM_SIZE:
                raise ValueError(
                    f"a template needs {_NGRAM_SIZE} words: {templates[template_idx].text!r}"
                )
            trigrams = hash_ngrams(words, _NGRAM_SIZE)
            window = min(max(len(trigrams) // _NGRAMS_PER_WINDOW, 1), _WINDOW_SIZE)
            for position in winnow(trigrams, window).tolist():
                self._postings.setdefault(int(trigrams[position]), []).append(
                    (template_idx, position)
                )
        self._filter = np.zeros(_FILTER_BITS // 8, np.uint8)
        for fingerprint in self._postings:
            self._filter[fingerprint % _FILTER_BITS // 8] |= 1 << fingerprint % 8

    def may_hold(self, trigrams: np.ndarray) -> np.ndarray:
        """Test each trigram against the bitmap filter. Zero means it is definitely not indexed."""
        bits = (trigrams & np.uint64(_FILTER_BITS - 1)).astype(np.int32)
        return (self._filter[bits >> 3] >> (bits & 7)) & 1

    def align(
        self,
        text: np.ndarray,
        positions: np.ndarray,
        trigrams: np.ndarray,
        min_coverage: float,
    ) -> Iterator[_Match]:
        """Align a text with every template found by looking up its ``trigrams`` at ``positions``."""
        diagonals: dict[int, set[int]] = defaultdict(set)
        for position, trigram in zip(positions.tolist(), trigrams.tolist()):
            for template_idx, offset in self._postings.get(trigram, ()):
                diagonals[template_idx].add(position - offset)
        for template_idx, hit_diagonals in diagonals.items():
            for band in _group_into_bands(
                sorted(hit_diagonals), margin=2 * len(self._words[template_idx])
            ):
                yield from self._matches_in(text, template_idx, *band, min_coverage)

    def _matches_in(
        self,
        text: np.ndarray,
        template_idx: int,
        min_diagonal: int,
        max_diagonal: int,
        min_coverage: float,
    ) -> Iterator[_Match]:
        """Yield a band's matches, masking each best alignment in turn until too few words remain."""
        pattern = self._words[template_idx]
        required = self._required[template_idx]
        name_span = self._names[template_idx]
        start = max(min_diagonal, 0)
        remaining = text[start : max_diagonal + len(pattern)].copy()
        while (
            required.issubset(remaining.tolist())
            and np.isin(pattern, remaining).mean() >= min_coverage
        ):
            score, matched = align_locally(
                pattern, remaining, min_diagonal - start, max_diagonal - start
            )
            if not matched:
                return
            coverage = len(matched) / len(pattern)
            first = matched[0][1]
            last = matched[-1][1]
            matched_hashes = {int(pattern[i]) for i, _ in matched}
            name_positions = [position for i, position in matched if i in name_span]
            is_name_contiguous = all(
                current == previous + 1
                for previous, current in pairwise(name_positions)
            )
            if (
                coverage >= min_coverage
                and required <= matched_hashes
                and is_name_contiguous
            ):
                yield _Match(
                    template_idx,
                    score,
                    coverage,
                    len(matched),
                    start + first,
                    start + last,
                )
            remaining[first : last + 1] = 0


def _find_name_span(name: np.ndarray, words: np.ndarray) -> range:
    """Return the range of word positions that the licence name occupies in a template."""
    for start in range(len(words)):
        if np.array_equal(words[start : start + len(name)], name):
            return range(start, start + len(name))
    raise ValueError("a template's name must be a part of its text")


def _group_into_bands(diagonals: list[int], margin: int) -> Iterator[tuple[int, int]]:
    """Group nearby diagonals into bands of bounded width, padded by ``margin`` on both sides."""
    band_start = previous = diagonals[0]
    for diagonal in diagonals[1:]:
        if diagonal - previous > margin or diagonal - band_start > 8 * margin:
            yield band_start - margin, previous + margin
            band_start = diagonal
        previous = diagonal
    yield band_start - margin, previous + margin


def _select_non_overlapping(matches: Iterator[_Match], n_words: int) -> list[_Match]:
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first)
    ):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
