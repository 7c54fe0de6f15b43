"""Parity bitmap filter that prunes most dissimilar set pairs using a few bits per element.

Each element flips one bit. Shared elements cancel out, so the Hamming distance between two bitmaps
is a lower bound on the size of the sets' symmetric difference (Sandes et al., 2020).
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

_MIN_BITS = 64
_MAX_BITS = 1 << 17
_MIN_ORDERED_FRACTION = 0.65


class BucketMember(NamedTuple):
    """A set in a bucket. Members of the same ``group`` are already known to share a cluster."""

    node: int
    group: int
    size: int
    width: int
    bits: int
    folded: int
    outline: bytes


def build_parity_bitmap(elements: np.ndarray) -> bytes:
    """Build a bitmap of distinct hashes, with a power-of-two width of two to four bits per hash."""
    width = min(max(1 << (2 * len(elements)).bit_length(), _MIN_BITS), _MAX_BITS)
    flip_counts = np.bincount(
        (elements & np.uint64(width - 1)).astype(np.intp), minlength=width
    )
    return np.packbits(flip_counts & 1, bitorder="little").tobytes()


def unpack_member(
    node: int, group: int, size: int, parity: bytes, outline: bytes = b""
) -> BucketMember:
    """Unpack a bitmap and XOR-fold it to get the same set's bitmap at half the width."""
    bits = int.from_bytes(parity, "little")
    half_width = 4 * len(parity)
    folded = (bits >> half_width) ^ (bits & ((1 << half_width) - 1))
    return BucketMember(node, group, size, 2 * half_width, bits, folded, outline)


def may_align(a: BucketMember, b: BucketMember) -> bool:
    """Return False if too many shared outline samples are out of order, as in reordered text."""
    b_positions = {
        tag: position for position, tag in enumerate(memoryview(b.outline).cast("H"))
    }
    shared = [
        b_positions[tag]
        for tag in memoryview(a.outline).cast("H")
        if tag in b_positions
    ]
    subsequence_tails: list[int] = []
    for position in shared:
        index = bisect_left(subsequence_tails, position)
        subsequence_tails[index : index + 1] = [position]
    return len(subsequence_tails) + 1 >= _MIN_ORDERED_FRACTION * len(shared)


def find_candidate_pairs(
    left: list[BucketMember], right: list[BucketMember] | None, threshold: float
) -> Iterator[tuple[float, BucketMember, BucketMember]]:
    """Yield pairs from different groups whose Jaccard similarity may reach ``threshold``.

    If ``right`` is None, pairs are formed within ``left``. Each pair comes with a lower bound on
    the fraction of its elements that differ. The threshold must be at least 0.5.
    """
    max_distance = (1 - threshold) / (1 + threshold) + 1e-12
    for a, b in combinations(left, 2) if right is None else product(left, right):
        if a.group == b.group:
            continue
        total_size = a.size + b.size
        if abs(a.size - b.size) > max_distance * total_size:
            continue
        a_bits = a.folded if a.width > b.width else a.bits
        b_bits = b.folded if b.width > a.width else b.bits
        distance = (a_bits ^ b_bits).bit_count() / total_size
        if distance <= max_distance:
            yield distance, a, b


def select_spanning_pairs(
    pairs: Iterable[tuple[float, BucketMember, BucketMember]],
) -> Iterator[tuple[float, BucketMember, BucketMember]]:
    """Yield a minimum spanning forest of the groups, using pairs that pass :func:`may_align`."""
    parents: dict[int, int] = {}

    def find_root(group: int) -> int:
        while (parent := parents.get(group, group)) != group:
            parents[group] = group = parents.get(parent, parent)
        return group

    for pair in sorted(pairs):
        left_root = find_root(pair[1].group)
        right_root = find_root(pair[2].group)
        if left_root != right_root and may_align(*pair[1:]):
            parents[left_root] = right_root
            yield pair
