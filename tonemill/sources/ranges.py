"""Split large files at record boundaries by scanning byte ranges in parallel.

Each range is reduced to one transition per parser state (the ``crossings`` column). Transitions
compose, so a prefix scan yields each range's actual initial state, the number of preceding records
and the validation result for the whole file. The scan is hierarchical, so no step holds more than
a few hundred ranges.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tonemill.functions.csv_text import SYNTAX_ERROR, WRONG_FIELD_COUNT
from tonemill.session import parallelism
from tonemill.sources.blocks import RecordFormat
from tonemill.sources.buckets import Buckets
from tonemill.sources.scratch import materialize

TOO_LARGE = "record_too_large"
# A block may contain two records of this size and must still fit in one JVM array.
MAX_RECORD_BYTES = 10**9

_FAN_IN = 256
_TRANSITION_SCHEMA = (
    "struct<exit: int, records: bigint, first_end: bigint, last_end: bigint, ragged: boolean, "
    "longest: bigint>"
)


def plan_blocks(
    files_df: DataFrame,
    max_size: int,
    store: Buckets,
    file_format: RecordFormat,
    range_bytes: int,
) -> DataFrame:
    """Plan blocks for the objects ``file, bucket, key, size``, each at most ``max_size`` bytes.

    Each block has its ``file``, ``start`` and ``end`` byte offsets, ``records_before``, and
    ``first_end``, the end offset of the file's first record. Files are validated as a whole. A file
    that is rejected or has no records yields one empty block, with any error in ``refusal``.
    """
    return_type = DataType.fromDDL(f"array<{_TRANSITION_SCHEMA}>")
    arrow_type = to_arrow_type(return_type)

    def scan_range(bucket: str, key: str, size: int, place: int) -> list[dict]:
        start = place * range_bytes
        with store.open(bucket, key, size) as file:
            transitions = file_format.crossings(
                file, start, min(start + range_bytes, size)
            )
        return [transition._asdict() for transition in transitions]

    @arrow_udf(return_type)
    def scan_ranges(ranges: pa.Array) -> pa.Array:
        return pa.array([scan_range(**row) for row in ranges.to_pylist()], arrow_type)

    range_index = explode(expr(f"sequence(0, (size - 1) div {range_bytes})")).alias(
        "place"
    )
    transitions_df = materialize(
        files_df.select("*", range_index)
        .repartition(parallelism(files_df.sparkSession))
        .select("file", "place", scan_ranges(struct("bucket", "key", "size", "place")))
        .toDF("file", "place", "crossings")
    )
    rejection_reason = (
        when(col("whole.exit") != 0, SYNTAX_ERROR)
        .when(col("whole.ragged"), WRONG_FIELD_COUNT)
        .when(col("whole.longest") > MAX_RECORD_BYTES, TOO_LARGE)
    )
    # A header-only block would look like a file with no records, so merge it into the next block.
    is_block_end = (
        "after.records > before.records AND after.records >= least(2, whole.records)"
    )
    return (
        _prefix_scan(transitions_df, math.ceil(max_size / range_bytes))
        .withColumn("refusal", rejection_reason)
        .withColumn("has_records", expr("refusal IS NULL AND whole.records > 0"))
        .where(f"if(has_records, {is_block_end}, place = 0)")
        .selectExpr(
            "file",
            "if(before.records < 2, 0, before.last_end) AS start",
            "if(has_records, after.last_end, 0) AS end",
            "if(before.records < 2, 0, before.records) AS records_before",
            "whole.first_end",
            "refusal",
        )
    )


def _prefix_scan(ranges_df: DataFrame, max_ranges: int) -> DataFrame:
    """Accumulate transitions ``before`` and ``after`` each range, and over the ``whole`` file."""
    members = sort_array(collect_list(struct("place", "crossings"))).alias("members")
    groups_df = ranges_df.groupBy("file", expr(f"place div {_FAN_IN} AS group")).agg(
        members
    )
    transitions = col("members.crossings")
    if max_ranges <= _FAN_IN:
        initial = (
            _identity_transition(lit(0))
            .withField("last_end", lit(0))
            .cast(_TRANSITION_SCHEMA)
        )
        seeded_df = groups_df.withColumns(
            {
                "before": initial,
                "whole": aggregate(transitions, initial, _compose_transitions),
            }
        )
    else:
        groups_df = materialize(groups_df)
        composed = transform(
            transitions[0],
            lambda _, s: aggregate(
                transitions, _identity_transition(s), _compose_transitions
            ),
        )
        parent_df = groups_df.select(
            "file", col("group").alias("place"), composed.alias("crossings")
        )
        parent_scan_df = _prefix_scan(parent_df, math.ceil(max_ranges / _FAN_IN))
        seeded_df = groups_df.join(
            parent_scan_df.withColumnRenamed("place", "group"), ["file", "group"]
        )

    def append_prefix(prefixes: Column, crossings: Column) -> Column:
        return array_append(
            prefixes, _compose_transitions(element_at(prefixes, -1), crossings)
        )

    def build_range_row(member: Column, i: Column) -> Column:
        prefixes = col("way")
        bounds = prefixes[i].alias("before"), prefixes[i + 1].alias("after")
        return struct(member.place.alias("place"), *bounds)

    scan_df = seeded_df.withColumn(
        "way", aggregate(transitions, array("before"), append_prefix)
    )
    return scan_df.select(
        "file", "whole", inline_outer(transform("members", build_range_row))
    )


def _identity_transition(state: Column) -> Column:
    """Return the transition for an empty byte range."""
    null = lit(None)
    return struct(state, lit(0), null, null, lit(False), null).cast(_TRANSITION_SCHEMA)


def _compose_transitions(so_far: Column, crossings: Column) -> Column:
    """Apply the next range's transition. ``longest`` tracks records spanning range boundaries."""
    transition = crossings[so_far["exit"]]
    return struct(
        transition["exit"],
        so_far.records + transition.records,
        coalesce(so_far.first_end, transition.first_end),
        coalesce(transition.last_end, so_far.last_end),
        so_far.ragged | transition.ragged,
        greatest(
            so_far.longest, transition.longest, transition.first_end - so_far.last_end
        ),
    ).cast(_TRANSITION_SCHEMA)
