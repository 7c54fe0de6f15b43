"""Segment words into SentencePiece pieces with a Viterbi search that reuses common prefixes.

The best segmentation of a prefix doesn't depend on what follows it. Processing words in sorted
order is a depth-first traversal of their trie, so each word reuses the forward scores of the prefix
it shares with the previous word and computes only the rest.

A unigram model scores a path by the sum of its pieces' scores. In a BPE model the scores are merge
ranks, so their sum is meaningless. Instead, a transition scores 0 if running BPE on the text of the
two adjacent pieces reproduces exactly those pieces, and is disallowed otherwise. The only valid
path is the BPE encoding (Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from weakref import WeakMethod

_MAX_CACHE_SIZE = 500_000
# In a unigram model, an out-of-vocabulary character scores this much below the lowest piece score.
_UNKNOWN_PENALTY = 10.0


class _BoundedCache(dict):
    """A dict that memoizes a bound method and is cleared when it reaches the size limit."""

    def __init__(self, method) -> None:
        super().__init__()
        # A reference cycle would keep the cache and its owner alive in a reused worker long after
        # the task ends.
        self._compute = WeakMethod(method)

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = value = self._compute()(key)
        return value


class Lattice:
    """Viterbi segmenter for a vocabulary given as a mapping from piece to score."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores = scores
        self._by_merges = by_merges
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:n] for piece in scores for n in range(len(piece) + 1)
        } | {""}
        self._endings = _BoundedCache(self._pieces_ending)
        self._step_scores = _BoundedCache(self._step_score)

    def cut(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Words may come in any order, but sorted is fastest.

        An out-of-vocabulary character is returned as its own piece.
        """
        suffix_cache = self._endings
        transition_scores = self._step_scores
        is_bpe = self._by_merges
        # For each prefix of the current word: its active suffix, best score, and last piece.
        path: list[tuple[str, float, str]] = [("", 0.0, "")]
        prev_word = ""
        for word in words:
            prefix_len = min(len(prev_word), len(word))
            for i, (prev_char, curr_char) in enumerate(zip(prev_word, word)):
                if prev_char != curr_char:
                    prefix_len = i
                    break
            del path[prefix_len + 1 :]
            suffix = path[-1][0]
            for char in word[prefix_len:]:
                suffix, candidates = suffix_cache[suffix + char]
                best_score, last_piece = -math.inf, char
                for piece in candidates:
                    _, score, prev_piece = path[-len(piece)]
                    score += transition_scores[prev_piece, piece]
                    if score > best_score:
                        best_score, last_piece = score, piece
                        if is_bpe:
                            break
                path.append((suffix, best_score, last_piece))
            pieces, end = [], len(word)
            while end:
                pieces.append(last_piece := path[end][2])
                end -= len(last_piece)
            pieces.reverse()
            yield pieces
            prev_word = word

    def _pieces_ending(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a prefix of a piece, and the candidate last pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        active_suffix = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        return active_suffix, [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]

    def _step_score(self, transition: tuple[str, str]) -> float:
        prev_piece, piece = transition
        if not self._by_merges:
            return self._scores.get(piece, self._unknown_score)
        is_valid = self._merged(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )
        return 0.0 if is_valid else -math.inf

    def _merged(self, text: str) -> list[str]:
        """Apply BPE: repeatedly merge the highest-scoring adjacent pair, leftmost first on ties."""
        parts = list(text)
        while len(parts) > 1:
            pair_scores = [
                self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            best_score = max(pair_scores)
            if best_score == -math.inf:
                break
            i = pair_scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts
