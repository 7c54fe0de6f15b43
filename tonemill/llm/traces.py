"""Traces: signatures of two bytes per element that upper-bound the overlap of a pair of texts.

A text may share nearly all its elements with a large group, yet too few with any single member.
A trace stores one hash tag per element, in order, with zero for elements found in no other group.
Equal elements get equal tags, so collisions can cause false positives but never false negatives.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tonemill.llm.alignment import isin

_N_TAGS = np.iinfo(np.uint16).max


class Trace(NamedTuple):
    """A text's optional ``tags`` and the minimum overlap ``needed`` to match it."""

    tags: bytes | None
    needed: float


def compute_tags(elements: np.ndarray, is_shared: np.ndarray) -> bytes:
    """Return a 16-bit tag per element, with zero for elements not shared with another group."""
    return np.where(is_shared, elements % _N_TAGS + 1, 0).astype(np.uint16).tobytes()


def may_overlap(a: Trace, b: Trace, coverage_fn: Callable[[np.ndarray], int]) -> bool:
    """Return False only if the overlap is guaranteed to be below the threshold for either text."""
    if a.tags is None or b.tags is None:
        return True
    min_overlap = max(a.needed, b.needed) * (1 - 1e-9)
    pair = sorted(
        (np.frombuffer(x.tags, np.uint16) for x in (a, b)), key=np.count_nonzero
    )
    overlaps = (
        coverage_fn(isin(tags, other) & (tags > 0))
        for tags, other in (pair, pair[::-1])
    )
    return all(overlap >= min_overlap for overlap in overlaps)
