"""Order MinHash (Marçais et al., 2019): sketches that match when texts align well.

Similarity is the fraction of the longer text's words matched by an alignment. Only words inside a
shared shingle can match, so common words never align by chance. A changed word therefore costs
about one word, rather than every shingle that contains it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest

from tonemill.llm import hashed_words, parity
from tonemill.llm.alignment import isin, has_common_subsequence

NUM_PARTS = 128

_MAX_CELLS = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and candidate generation for near-duplicate detection.

    Words are split on whitespace and compared case-insensitively. A text with fewer than
    ``shingle_words`` words is a single shingle. Each of the ``n_sketches`` sketches holds
    ``sample_size`` shingles in text order. For texts whose shingles have Jaccard similarity s, a
    sketch matches with probability about ``s ** sample_size``. Candidate pairs need
    ``min_agreeing`` matching sketches. With the defaults, about 1% of pairs are missed when 10%
    of the words are changed at random, and almost none at 5%.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sample_size: int = 2
    n_sketches: int = 48
    min_agreeing: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0.7 <= self.threshold <= 1:
            raise ValueError("threshold must be from 0.7 to 1")
        if not 1 <= self.min_agreeing <= self.n_sketches:
            raise ValueError("min_agreeing must be from 1 to n_sketches")

    @property
    def least_jaccard(self) -> float:
        """Lower bound on the bag-of-words Jaccard similarity of similar texts."""
        return self.threshold / (2 - self.threshold)

    def sketch(self, text: Column) -> Column:
        """Return a struct with the word count (``size``), ``parity`` bitmap and ``sketches``.

        ``extents`` encodes the first and last of the text's ``NUM_PARTS`` parts covered by each
        sketch, as two digits in that base. ``outline`` holds a 16-bit tag for each permutation's
        minimum shingle, in text order.
        """
        width = self.shingle_words

        def sketch_words(words: np.ndarray, multipliers: np.ndarray) -> tuple:
            elements = _label_occurrences(hashed_words.hash_ngrams(words, width))
            positions = self._sample(elements, multipliers)
            outline = elements[np.unique(positions[0])].astype(np.uint16).tobytes()
            positions.sort(axis=0)
            first, last = (
                pos * NUM_PARTS // len(words)
                for pos in (positions[0], positions[-1] + width - 1)
            )
            sketches = hashed_words.combine(*elements[positions], multipliers).view(
                np.int64
            )
            bits = parity.build_parity_bitmap(_label_occurrences(words))
            return (
                len(words),
                bits,
                outline,
                sketches,
                (first * NUM_PARTS + last).astype(np.int16),
            )

        def sketch_batch(texts: list[str]) -> list[tuple]:
            indexes = np.arange(self.n_sketches, dtype=np.uint64)
            multipliers = (
                hashed_words.combine(np.full_like(indexes, self.seed), indexes + 1) | 1
            )
            return [sketch_words(words, multipliers) for words in self._words(texts)]

        summary_fields = "size int, parity binary, outline binary"
        schema = f"{summary_fields}, sketches array<bigint>, extents array<smallint>"
        return hashed_words.map_texts(text, sketch_batch, schema)

    def elements(self, text: Column) -> Column:
        """Return a text's shingle hashes, in order."""

        def shingle_batch(texts: list[str]) -> list[np.ndarray]:
            width = self.shingle_words
            return [
                hashed_words.hash_ngrams(words, width).view(np.int64)
                for words in self._words(texts)
            ]

        return hashed_words.map_texts(text, shingle_batch, "array<bigint>")

    def covered(self, is_shared: np.ndarray) -> int:
        """Count the words covered by the shared shingles."""
        return int(self._in_shingles(is_shared).sum())

    def needed(self, size: Column, min_size: Column) -> Column:
        """Return how many words must match against a text of at least ``min_size`` words."""
        return self.threshold * greatest(size, min_size)

    def similar(self, left_text: Column, right_text: Column) -> Column:
        """Check whether a banded alignment of two full texts meets the threshold."""

        def align(left: pa.Array, right: pa.Array) -> pa.Array:
            is_similar = []
            for rows in hashed_words.slice_texts(left):
                tokenized = (
                    self._words(hashed_words.as_strings(x[rows])) for x in (left, right)
                )
                is_similar += map(self._aligns, *tokenized)
            return pa.array(is_similar, pa.bool_())

        return arrow_udf(align, "boolean")(left_text, right_text)

    def _aligns(self, a: np.ndarray, b: np.ndarray) -> bool:
        a_shingles, b_shingles = (
            hashed_words.hash_ngrams(words, self.shingle_words) for words in (a, b)
        )
        min_matches = math.ceil(self.threshold * max(len(a), len(b)) - 1e-9)
        covered_words = []
        for words, shingles, other in (
            (a, a_shingles, b_shingles),
            (b, b_shingles, a_shingles),
        ):
            covered_words.append(words[self._in_shingles(isin(shingles, other))])
            if len(covered_words[-1]) < min_matches:
                return False
        return has_common_subsequence(*covered_words, min_matches)

    def _in_shingles(self, shingle_mask: np.ndarray) -> np.ndarray:
        return np.convolve(shingle_mask, np.ones(self.shingle_words, bool))

    def _words(self, texts: list[str]) -> list[np.ndarray]:
        width = self.shingle_words
        word_hashes = hashed_words.hash_words(texts, hashed_words.not_space).per_text()
        return [
            words if len(words) >= width else _pad_words(words, width)
            for words in word_hashes
        ]

    def _sample(self, elements: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return positions of the smallest elements, smallest first, one column per permutation."""
        n_samples = min(self.sample_size, len(elements))
        positions = np.zeros((self.sample_size, len(multipliers)), np.intp)
        batch_size = max(_MAX_CELLS // len(elements), 1)
        for start in range(0, len(multipliers), batch_size):
            # Multiplying by an odd number permutes the 64-bit values.
            ranks = multipliers[start : start + batch_size, None] * elements
            rows = np.arange(len(ranks))
            for i in range(n_samples):
                positions[i, start : start + batch_size] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[rows, min_positions] = np.iinfo(np.uint64).max
        return positions


def _pad_words(words: np.ndarray, width: int) -> np.ndarray:
    return np.pad(words, (0, width - len(words)))


def _label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make repeated hashes distinct by combining each repeat with its occurrence index."""
    sorted_hashes = np.sort(hashes)
    is_repeat = np.concatenate([[False], sorted_hashes[1:] == sorted_hashes[:-1]])
    if not is_repeat.any():
        return hashes
    ranks = np.arange(len(sorted_hashes), dtype=np.uint64)
    occurrence = ranks - np.maximum.accumulate(np.where(is_repeat, 0, ranks))
    labelled = np.empty_like(hashes)
    order = np.argsort(hashes, kind="stable")
    labelled[order] = np.where(
        is_repeat, hashed_words.combine(sorted_hashes, occurrence), sorted_hashes
    )
    return labelled
