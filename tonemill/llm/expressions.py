"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    get,
    inline,
    lit,
    log2,
    md5,
    replace,
    sequence,
    size,
    split,
    transform,
    unhex,
)

from tonemill.functions.binding import computed_once

_OTHER_WHITE_SPACE = "\t\n\v\f\r"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Replacing and then splitting on a single literal character is four times faster than a regex.
    for whitespace in _OTHER_WHITE_SPACE:
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def count_words(text: Column | str) -> Column:
    """Return the word count, or 0 for null."""
    return size(words(or_empty(text))).cast("long")


def digest(text: Column | str) -> Column:
    """Return the text's 16-byte MD5 hash. Eight bytes would collide across billions of documents."""
    return unhex(md5(or_empty(text)))


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def expand_struct(struct: Column) -> Column:
    """Expand a struct into one column per field in a ``select``, evaluating it once per row."""
    return inline(array(struct))


def pipe(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply functions in sequence. Each can reuse its input without re-evaluating it."""
    return reduce(transform, steps, array(value))[0]


def total(values: Column) -> Column:
    """Sum an array as a double, ignoring null elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative array, depending on ``combine``.

    Uses recursive doubling, because appending to an array once per element is quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_step)

    return computed_once(numbers, scan)


def numeric_array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty array literal, passed as a string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
