"""64-bit word hashes in NumPy arrays, for operators that compare texts within Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Hashing uses tens of bytes of memory per character, so batches are processed in slices.
_SLICE_BYTES = 128 << 10
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class HashedWords:
    """Flattened word hashes for a batch of texts. The words of text ``i`` start at ``bounds[i]``.

    ``starts`` and ``ends`` are code point offsets within the text that contains the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, self.bounds[1:-1])


def not_space(character: str) -> bool:
    """Check whether a character is part of a word under whitespace tokenization."""
    return not character.isspace()


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


def map_characters(char_codes: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Apply a function to every character, calling it once per distinct character."""
    lookup = np.bincount(char_codes)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup[char_codes]


def hash_words(
    texts: Sequence[str], is_word_char: Callable[[str], bool] = str.isalnum
) -> HashedWords:
    """Lowercase and hash each run of characters that satisfy ``is_word_char``."""
    values = map_characters(
        code_points(" ".join(texts)),
        lambda c: ord(c.lower()[0]) + 1 if is_word_char(c) else 0,
    ).view(np.uint64)
    word_boundaries = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    # Use one polynomial hash over all characters. Dividing by the power at each word's start
    # makes its hash independent of position.
    n = len(values)
    powers = np.cumprod(np.full(n, _HASH_BASE, np.uint64))
    inverses = powers[n - 1 - starts] * np.uint64(pow(_HASH_BASE, -n, 1 << 64))
    hashes = np.add.reduceat(values * powers, starts) * inverses
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_starts)
    offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return HashedWords(mix_bits(hashes), starts - offsets, ends - offsets, bounds)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(*parts: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * np.uint64(_HASH_BASE) + part
    return mix_bits(combined)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    return combine(
        *(hashes[offset : offset + n_ngrams] for offset in range(ngram_size))
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices totalling at most ``target_size``, excluding each slice's last row."""
    offsets = np.cumsum(sizes) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_texts(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices of roughly ``target_bytes`` each."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), target_bytes
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def map_texts(
    text: Column | str, kernel: Callable[[list[str]], pa.Array | list], result_type: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It takes whole texts and returns one value for each."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in slice_texts(texts):
            result = kernel(as_strings(texts[row_slice]))
            is_arrow = isinstance(result, pa.Array)
            results.append(
                result.cast(arrow_type) if is_arrow else pa.array(result, arrow_type)
            )
        return pa.concat_arrays(results)

    return arrow_udf(apply_kernel, spark_type)(text)
