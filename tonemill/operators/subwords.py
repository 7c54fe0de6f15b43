"""Learn a subword vocabulary with byte-pair encoding (BPE; Sennrich et al., 2016).

The corpus is scanned once to compute word counts. Each iteration then runs a distributed count of
adjacent subword pairs over the distinct words and merges the most frequent. A single merge per
iteration would cost one Spark job per token, so merges are applied in batches that grow with the
vocabulary.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    concat,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    regexp_extract_all,
    transform,
    when,
    zeroifnull,
)

from tonemill.functions.arrays import split_by_lengths, filter_values
from tonemill.models.vocabulary import (
    CONTINUATION,
    MAX_WORD_LENGTH,
    MAX_WORDS,
    SPECIAL_TOKENS,
    Vocabulary,
)
from tonemill.operators.encoding import token_ids
from tonemill.operators.word_counts import word_counts
from tonemill.session import run_concurrently
from tonemill.sources.scratch import materialize

GROWTH_RATE = 0.5

# Lower bound on the merge batch size, as a fraction of growth * size, so that batches do not
# become tiny as the vocabulary fills up.
_MIN_PASS_FRACTION = 0.02


def learn_subwords(
    texts: DataFrame, size: int = 8000, growth: float = GROWTH_RATE
) -> DataFrame:
    """Return up to ``size`` rows ``token_id, token``: special tokens, characters, then subwords.

    The number of merges per iteration is ``growth`` times the current vocabulary size or the
    remaining capacity, whichever is smaller. The iteration count is therefore logarithmic in
    ``size``, with the smallest batches at the start and end. A ``growth`` of 0 gives sequential
    BPE. Ties are broken by code point order, comparing the left subword first.

    Raises ``ValueError`` if ``size`` cannot fit every character in plain and continuation form.
    """
    if not (len(SPECIAL_TOKENS) <= size <= MAX_WORDS and 0 <= growth <= 1):
        raise ValueError(
            f"size must be from 4 to {MAX_WORDS:,}, and growth from 0 to 1"
        )
    characters = regexp_extract_all("word", lit("(?s)."), 0).alias("letters")
    word_chars = materialize(word_counts(texts).select(characters, "occurrences"))
    tokens = dict.fromkeys(_base_tokens(word_chars, size))

    def add_continuation_prefix(char: Column, index: Column) -> Column:
        return when(index == 0, char).otherwise(concat(lit(CONTINUATION), char))

    words = word_chars.filter(F.size("letters").between(2, MAX_WORD_LENGTH)).select(
        transform("letters", add_continuation_prefix).alias("pieces"), "occurrences"
    )
    pairs = _most_frequent_pairs(words, size - len(tokens))
    while pairs and (n_remaining := size - len(tokens)):
        n_merges = int(
            growth * max(min(len(tokens), n_remaining), _MIN_PASS_FRACTION * size)
        )
        merges = pairs[: min(max(n_merges, 1), n_remaining)]
        mergeable_words = words.filter(F.size("pieces") > 1)
        words = materialize(
            mergeable_words.withColumn("pieces", _joined("pieces", merges))
        )
        used_pieces, pairs = run_concurrently(
            texts.sparkSession,
            lambda: _distinct_pieces(words),
            lambda: _most_frequent_pairs(words, n_remaining),
        )
        # Skip pairs whose occurrences were all consumed by more frequent overlapping pairs.
        tokens |= dict.fromkeys(
            token for token in map(_merge_pair, merges) if token in used_pieces
        )
    table = pa.table({"token_id": range(len(tokens)), "token": list(tokens)})
    return texts.sparkSession.createDataFrame(table)


def count_token_usage(texts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each token with its ``occurrences`` in the tokenized, untruncated texts."""
    ids = token_ids("text", Vocabulary.from_table(tokens))
    counts = (
        texts.select(explode_outer(ids).alias("token_id")).groupBy("token_id").count()
    )
    usage = tokens.join(counts, "token_id", "left")
    return usage.select("token_id", "token", zeroifnull("count").alias("occurrences"))


def _base_tokens(word_chars: DataFrame, size: int) -> list[str]:
    max_chars = (size - len(SPECIAL_TOKENS)) // 2
    char_rows = (
        word_chars.select(explode("letters")).distinct().limit(max_chars + 1).collect()
    )
    if len(char_rows) > max_chars:
        raise ValueError(f"{size} tokens are too few for the corpus's characters")
    characters = sorted(character for (character,) in char_rows)
    return [
        *SPECIAL_TOKENS,
        *characters,
        *(CONTINUATION + character for character in characters),
    ]


def _most_frequent_pairs(words: DataFrame, n: int) -> list[tuple[str, str]]:
    n_pairs = F.size("pieces") - 1
    slices = (
        F.slice("pieces", start, n_pairs).alias(side)
        for start, side in ((1, "left"), (2, "right"))
    )
    counts = (
        words.select(inline(arrays_zip(*slices)), "occurrences")
        .groupBy("left", "right")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    top_pairs = counts.orderBy(desc("occurrences"), "left", "right").limit(n).toArrow()
    return list(zip(top_pairs["left"].to_pylist(), top_pairs["right"].to_pylist()))


def _distinct_pieces(words: DataFrame) -> set[str]:
    """Collect the distinct subwords. Each is a token, so the vocabulary size bounds the result."""
    return set(words.select(explode("pieces")).distinct().toArrow()[0].to_pylist())


def _merge_pair(pair: tuple[str, str]) -> str:
    return pair[0] + pair[1].removeprefix(CONTINUATION)


def _joined(pieces: str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Merge ``pairs`` within each word, resolving overlaps by list order, then leftmost first."""
    pair_keys = pa.array(map(" ".join, pairs))
    tokens = pa.array(map(_merge_pair, pairs))

    @arrow_udf("array<string>")
    def apply_merges(words: pa.Array) -> pa.Array:
        flat = words.flatten()
        lengths = words.value_lengths().to_numpy()
        sentinel = len(tokens)
        bigrams = pc.binary_join_element_wise(flat[:-1], flat[1:], " ")
        ranks = np.append(pc.index_in(bigrams, pair_keys).fill_null(sentinel), sentinel)
        ranks[np.cumsum(lengths) - 1] = sentinel
        pending = ranks.copy()
        merge_mask = np.zeros(len(flat), bool)
        while (pending < sentinel).any():
            merge_mask |= (pending < np.roll(pending, 1)) & (
                pending <= np.roll(pending, -1)
            )
            pending[merge_mask | np.roll(merge_mask, 1) | np.roll(merge_mask, -1)] = (
                sentinel
            )
        merged = pc.coalesce(tokens.take(pa.array(ranks, mask=~merge_mask)), flat)
        return filter_values(split_by_lengths(merged, lengths), ~np.roll(merge_mask, 1))

    return apply_merges(pieces)
