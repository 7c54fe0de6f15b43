"""Text spans: structs of ``kind``, ``start`` and exclusive ``end``, with code point offsets."""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from tonemill.functions.binding import computed_once
from tonemill.llm.expressions import record, prefix_scan


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``start``, ``end`` and ``value``.

    Spark does not report match offsets, so they are computed as a cumulative sum of match and gap
    lengths. The pattern must not match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda a, b: length(a) + length(b)), add
        )
        spans = zip_with(
            values, ends, lambda x, end: record(start=end - length(x), end=end, value=x)
        )
        return when(size(values) > 0, spans).otherwise(array())

    return computed_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column, mask: str = "*") -> Column:
    """Mask each character covered by a span, preserving offsets.

    Spans may overlap and need not be sorted. Null text returns null.
    """

    def apply_mask(inputs: Column) -> Column:
        uncovered = array_except(
            sequence(lit(0), size(inputs.characters) - 1), inputs.covered
        )
        unmasked = transform(
            uncovered, lambda i: record(at=i, shown=inputs.characters[i])
        )
        masked = transform(inputs.covered, lambda i: record(at=i, shown=lit(mask)))
        return array_join(sort_array(concat(unmasked, masked)).shown, "")

    def redact_if_needed(covered: Column) -> Column:
        redacted = computed_once(
            record(characters=split(text, ""), covered=covered), apply_mask
        )
        return when(size(covered) > 0, redacted).otherwise(text)

    positions = flatten(
        transform(spans, lambda span: sequence(span.start, span.end - 1))
    )
    return computed_once(array_distinct(positions), redact_if_needed)
