"""Banded LCS and Smith-Waterman alignment of hash sequences. Both search only near one diagonal."""

from collections import defaultdict

import numpy as np

_STRIP = 2_048
_MATCH, _MISMATCH, _GAP = 2, -1, -1


def isin(elements: np.ndarray, test_elements: np.ndarray) -> np.ndarray:
    """Return a mask of elements in ``test_elements``. Much faster than ``np.isin`` on short arrays."""
    if not len(test_elements):
        return np.zeros(len(elements), bool)
    sorted_values = np.sort(test_elements)
    return (
        sorted_values.take(sorted_values.searchsorted(elements), mode="clip")
        == elements
    )


def has_common_subsequence(a: np.ndarray, b: np.ndarray, min_length: int) -> bool:
    """Check whether the sequences have a common subsequence of at least ``min_length`` symbols."""
    # Symbols missing from the other sequence never match; common prefixes and suffixes always do.
    a, b = a[isin(a, b)], b[isin(b, a)]
    for _ in ("front", "back"):
        shorter_length = min(len(a), len(b))
        prefix_length = int(
            np.argmax(np.append(a[:shorter_length] != b[:shorter_length], True))
        )
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
        min_length = min_length - prefix_length
    if min_length <= 0 or min(len(a), len(b)) < min_length:
        return min_length <= 0
    return (
        _banded_lcs_length(
            a.tolist(), b.tolist(), len(a) - min_length, len(b) - min_length
        )
        >= min_length
    )


def _banded_lcs_length(
    a: list[int], b: list[int], max_skips_a: int, max_skips_b: int
) -> int:
    """Return the longest common subsequence length, exact if it stays within the skip limits.

    Each row of the DP table is an integer bit vector (Crochemore et al., 2001). The table is split
    into column strips, which keeps the integers small and skips rows outside the band.
    """
    carries, lcs_length = bytearray(len(a)), 0
    for start in range(0, len(b), _STRIP):
        strip = b[start : start + _STRIP]
        match_masks: dict[int, int] = defaultdict(int)
        for column, symbol in enumerate(strip):
            match_masks[symbol] |= 1 << column
        width = len(strip)
        row = full_mask = (1 << width) - 1
        for i in range(
            max(start - max_skips_b, 0), min(start + width + max_skips_a, len(a))
        ):
            matches = row & match_masks.get(a[i], 0)
            sum_with_carry = row + matches + carries[i]
            carries[i] = sum_with_carry >> width
            row = (sum_with_carry | (row - matches)) & full_mask
        lcs_length += width - row.bit_count()
    return lcs_length


def align_locally(
    pattern: np.ndarray, text: np.ndarray, min_diagonal: int, max_diagonal: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and matched (pattern, text) positions of the best Smith-Waterman alignment.

    Only cells whose diagonal (text position minus pattern position) is between ``min_diagonal``
    and ``max_diagonal``, inclusive, are considered.
    """
    width = max_diagonal - min_diagonal + 1
    text_positions = np.arange(len(pattern))[:, None] + np.arange(
        min_diagonal, max_diagonal + 1
    )
    in_bounds = (text_positions >= 0) & (text_positions < len(text))
    is_match = in_bounds & (text.take(text_positions, mode="clip") == pattern[:, None])
    match_scores = np.where(is_match, _MATCH, _MISMATCH).astype(np.int32)
    gap_penalties = _GAP * np.arange(width, dtype=np.int32)

    # Each column is a diagonal. Moving down aligns two symbols, down-left skips a pattern symbol,
    # and right skips a text symbol.
    scores = np.zeros((len(pattern) + 1, width + 1), np.int32)
    for i, match_row in enumerate(match_scores):
        candidate_scores = np.maximum(
            np.maximum(scores[i, :-1] + match_row, scores[i, 1:] + _GAP), 0
        )
        scores[i + 1, :-1] = (
            np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        )

    i, k = divmod(int(scores.argmax()), width + 1)
    best_score, matches = int(scores[i, k]), []
    while scores[i, k] > 0:
        if scores[i, k] == scores[i - 1, k] + match_scores[i - 1, k]:
            i -= 1
            if is_match[i, k]:
                matches.append((i, i + min_diagonal + k))
        elif scores[i, k] == scores[i - 1, k + 1] + _GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return best_score, matches[::-1]
