"""A subword vocabulary with greedy longest-match (WordPiece) tokenization."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonemill.functions.arrays import (
    flat_map,
    split_by_lengths,
    positions_in_lists,
    flatten_with_lengths,
)
from tonemill.functions.text import split_words
from tonemill.sources.tables import collect_bounded

# Padding, unknown word, start of text and end of text.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
CONTINUATION = "##"
MAX_WORD_LENGTH = 100
MAX_LENGTH = 512
MAX_WORDS = 1_000_000

# The vocabulary is copied to every task. This limit fits all of Unicode twice plus MAX_WORDS words.
_MAX_BYTES = 96 << 20
_MIN_BYTES_PER_TOKEN = 12

_TokensByLength = list[tuple[int, pa.Array, np.ndarray]]


class Vocabulary:
    """A mapping between tokens and their ids.

    Ids need not be contiguous, so the methods identify a token by its *index*: its position when
    tokens are sorted by id. An index is also the token's row in an embedding matrix.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by("token_id")
        self.ids = table["token_id"].to_numpy()
        self.tokens = table["token"].combine_chunks().cast(pa.string())
        if len(self.tokens.unique()) < len(table) or len(np.unique(self.ids)) < len(
            table
        ):
            raise ValueError("the vocabulary lists a token or an id twice")
        special = pc.index_in(pa.array(SPECIAL_TOKENS), self.tokens).to_pylist()
        if None in special:
            raise ValueError(
                f"the vocabulary lacks {SPECIAL_TOKENS[special.index(None)]}"
            )
        _, self._unknown, self._start, self._end = special
        self.pad_id, self.unknown_id, self.start_id, self.end_id = self.ids[
            special
        ].tolist()

        suffix_indexes = np.flatnonzero(pc.starts_with(self.tokens, CONTINUATION))
        suffixes = pc.utf8_slice_codeunits(
            self.tokens.take(suffix_indexes), len(CONTINUATION)
        )
        self._openings = _group_by_length(self.tokens, np.arange(len(self.tokens)))
        self._continuations = _group_by_length(suffixes, suffix_indexes)

    @classmethod
    def from_table(cls, tokens: DataFrame) -> "Vocabulary":
        """Load ``token_id, token`` rows, enforcing a size limit because every task gets a copy."""
        df = tokens.select("token_id", "token")
        table = collect_bounded(df, _MAX_BYTES // _MIN_BYTES_PER_TOKEN, "tokens")
        if table.nbytes > _MAX_BYTES:
            raise ValueError(f"the vocabulary takes more than {_MAX_BYTES:,} bytes")
        return cls(table)

    def __len__(self) -> int:
        return len(self.ids)

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize each text into token indexes, without truncation. Null texts yield no tokens."""
        split_texts = pc.split_pattern(texts, " ")
        return flat_map(
            split_texts, lambda chunks: flat_map(split_words(chunks), self._cut)
        )

    def frame(self, tokens: pa.ListArray, max_length: int) -> pa.ListArray:
        """Add ``[CLS]`` and ``[SEP]``, truncating each sequence to fit in ``max_length``."""
        indexes, lengths = flatten_with_lengths(tokens)
        max_tokens = max_length - 2
        output_lengths = np.minimum(lengths, max_tokens) + 2
        ends = np.cumsum(output_lengths)
        output = np.full(output_lengths.sum(), -1, np.int32)
        output[ends - output_lengths] = self._start
        output[ends - 1] = self._end
        output[output < 0] = indexes[positions_in_lists(lengths) < max_tokens]
        return split_by_lengths(output, output_lengths)

    def indexes_of(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Convert lists of stored token ids back to indexes."""
        ids, lengths = flatten_with_lengths(token_ids)
        indexes = pc.index_in(pa.array(ids, pa.int64()), pa.array(self.ids, pa.int64()))
        if indexes.null_count:
            raise ValueError(
                "the examples hold token ids that this vocabulary does not have"
            )
        return split_by_lengths(indexes, lengths)

    def _cut(self, words: pa.Array) -> pa.ListArray:
        """Split words into subwords, matching one subword per word in each vectorized iteration."""
        is_unknown = pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH
        word_ids = np.flatnonzero(~is_unknown)
        remainders = words.take(word_ids)
        candidates = self._openings
        matches = [np.empty((2, 0), np.int64)]
        while len(remainders):
            matched, indexes, remainders = _match_longest_prefix(remainders, candidates)
            is_unknown[np.delete(word_ids, matched)] = True
            matches.append(np.stack([word_ids[matched], indexes]))
            has_more = pc.binary_length(remainders).to_numpy() > 0
            word_ids = word_ids[matched][has_more]
            remainders = remainders.filter(has_more)
            candidates = self._continuations

        word_ids, indexes = np.concatenate(matches, axis=1)
        is_known = ~is_unknown[word_ids]
        indexes = np.append(indexes[is_known], np.full(is_unknown.sum(), self._unknown))
        word_ids = np.append(word_ids[is_known], np.flatnonzero(is_unknown))
        ordered_indexes = indexes[np.argsort(word_ids, kind="stable")].astype(np.int32)
        return split_by_lengths(
            ordered_indexes, np.bincount(word_ids, minlength=len(words))
        )


def _group_by_length(tokens: pa.Array, indexes: np.ndarray) -> _TokensByLength:
    """Group tokens and their indexes by length in characters, longest first."""
    lengths = pc.utf8_length(tokens).to_numpy()
    return [
        (length, tokens.filter(lengths == length), indexes[lengths == length])
        for length in sorted(set(lengths.tolist()) - {0}, reverse=True)
    ]


def _match_longest_prefix(
    texts: pa.Array, tokens_by_length: _TokensByLength
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the position, longest-prefix token index and remainder of each text with a match."""
    unmatched = np.arange(len(texts))
    positions = [unmatched[:0]]
    tokens = [unmatched[:0]]
    remainders = [texts[:0]]
    for length, candidates, indexes in tokens_by_length:
        matches = pc.index_in(pc.utf8_slice_codeunits(texts, 0, length), candidates)
        if matches.null_count == len(matches):
            continue
        is_match = matches.is_valid().to_numpy(zero_copy_only=False)
        positions.append(unmatched[is_match])
        tokens.append(indexes[matches.drop_null().to_numpy()])
        remainders.append(pc.utf8_slice_codeunits(texts.filter(is_match), length))
        texts = texts.filter(~is_match)
        unmatched = unmatched[~is_match]
    return (
        np.concatenate(positions),
        np.concatenate(tokens),
        pa.concat_arrays(remainders),
    )
