"""Text features for the quality ranker. Every feature covers the full text and is bounded."""

import unicodedata

import numpy as np

from tonemill.llm.common_words import ALL_COMMON_WORDS
from tonemill.llm.hashed_words import (
    HashedWords,
    code_points,
    hash_ngrams,
    hash_words,
    map_characters,
)

_CHAR_CLASSES = (
    "small",
    "capital",
    "digit",
    "space",
    "newline",
    "pause",
    "shout",
    "other",
)
_WORD_BUCKETS = 128

MAX_WORD_LENGTH = 20
N_STYLE_FEATURES = len(_CHAR_CLASSES) + 8
N_FEATURES = N_STYLE_FEATURES + _WORD_BUCKETS


def text_features(
    texts: list[str], max_word_length: int = MAX_WORD_LENGTH
) -> np.ndarray:
    """Return one row per text: style and repetition features, then hashed word frequencies."""
    n, words = len(texts), hash_words(texts)
    text_ids = words.owners
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, word_values, n) / n_words

    lengths = np.minimum(words.ends - words.starts, max_word_length)
    style_features = [
        np.minimum(np.log1p(words.counts) / 10, 1),
        1 / n_words,
        mean_per_text(lengths) / max_word_length,
        mean_per_text(lengths <= 3),
        mean_per_text(np.isin(words.hashes, hash_words(ALL_COMMON_WORDS).hashes)),
        mean_per_text(_equals_previous(words)),
        _count_repeated_ngrams(words, 1) / n_words,
        _count_repeated_ngrams(words, 3) / n_words,
    ]
    char_classes = map_characters(code_points("".join(texts)), _character_class)
    char_text_ids = np.repeat(np.arange(n), [len(text) for text in texts])
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.intp)
    return np.column_stack(
        [
            np.sqrt(
                _normalized_histograms(
                    char_text_ids, char_classes, n, len(_CHAR_CLASSES)
                )
            ),
            *style_features,
            _normalized_histograms(text_ids, buckets, n, _WORD_BUCKETS),
        ]
    )


def _character_class(character: str) -> int:
    if character.isalpha() or unicodedata.combining(character):
        name = "capital" if character.isupper() else "small"
    elif character.isspace():
        name = "newline" if character == "\n" else "space"
    elif character.isdigit():
        name = "digit"
    else:
        name = (
            "pause"
            if character in ".,;:"
            else "shout" if character in "!?" else "other"
        )
    return _CHAR_CLASSES.index(name)


def _normalized_histograms(
    row_ids: np.ndarray, bins: np.ndarray, n: int, width: int
) -> np.ndarray:
    counts = np.bincount(row_ids * width + bins, minlength=n * width).reshape(n, width)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _equals_previous(words: HashedWords) -> np.ndarray:
    is_first = np.arange(len(words.hashes)) == words.bounds[words.owners]
    return (words.hashes == np.roll(words.hashes, 1)) & ~is_first


def _count_repeated_ngrams(words: HashedWords, n: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one in the same text."""
    ngrams = hash_ngrams(words.hashes, n)
    ids = words.owners
    within_text = ids[: len(ngrams)] == ids[n - 1 :]
    # Pack the text ID into the high bits so that one sort groups each text's duplicate n-grams.
    hash_bits = np.uint64(40)
    keys = ids[: len(ngrams)].astype(np.uint64) << hash_bits | ngrams >> (
        np.uint64(64) - hash_bits
    )
    keys = np.sort(keys[within_text])
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicates >> hash_bits).astype(np.intp), minlength=len(words.counts)
    )
