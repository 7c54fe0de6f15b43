"""Text repetition metrics, implemented as column expressions that run in O(n log n)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tonemill.functions.binding import computed_once
from tonemill.llm.expressions import pipe, record, total

WINDOW = 8


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    n_duplicates = computed_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    return n_duplicates.cast("long")


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated 8-gram, including its first occurrence."""

    def count_covered(windows: Column) -> Column:
        all_distinct = size(array_distinct(windows)) == size(windows)
        n_covered = computed_once(
            _repeated_window_starts(windows), _count_covered_words
        )
        return when(all_distinct, 0).otherwise(n_covered).cast("long")

    return pipe(
        words,
        lambda unigrams: _merge_window_hashes(unigrams, 1),
        lambda bigrams: _merge_window_hashes(bigrams, 2),
        lambda four_grams: _merge_window_hashes(four_grams, 4),
        count_covered,
    )


def _merge_window_hashes(windows: Column, width: int) -> Column:
    """Hash pairs of adjacent ``width``-word windows into windows of ``2 * width`` words."""
    n = greatest(size(windows) - width, lit(0))
    return zip_with(
        F.slice(windows, 1, n),
        F.slice(windows, width + 1, n),
        lambda a, b: xxhash64(a, b),
    )


def _repeated_window_starts(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(current: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (before.window == current.window) | (after.window == current.window)

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    indexed_windows = transform(
        windows, lambda window, i: record(window=window, start=i)
    )
    return computed_once(sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW))
    )
    return total(lengths)
