"""Parallel reader for arbitrarily large multiline CSV files with a header.

Spark reads a multiline CSV file in a single task, because a split may start inside a quoted field.
This module uses the prefix scan in ``ranges`` to split large files at record boundaries and parses
the blocks in parallel, shuffling only their offsets. It falls back to Spark's reader for files that
are small, compressed, accessible only through Hadoop, or not strictly quoted.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    get,
    input_file_name,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tonemill.functions.csv_text import (
    split_well_formed_records,
    parse_field,
    split_raw_fields,
)
from tonemill.session import parallelism
from tonemill.sources import files
from tonemill.sources.blocks import AnyCsv
from tonemill.sources.buckets import PlainFiles
from tonemill.sources.ranges import plan_blocks
from tonemill.sources.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal, and line breaks in fields are preserved.
DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

_SEEKABLE_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "gs:")
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class SplitConfig:
    """Files larger than ``above_bytes`` are split into blocks of about ``block_bytes``."""

    above_bytes: int = 256 << 20
    block_bytes: int = 8 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    splitting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Read CSV records as ``file``, ``order`` (increasing within a file) and string ``fields``.

    ``path`` is a file, directory or glob. If ``columns`` is omitted, names come from one file's
    header. Only empty, unquoted fields are null. A mismatched header or field count is an error.
    In files with CRLF line endings, a CRLF inside a field is read as LF.
    """
    columns = columns or _csv_reader(spark).csv(path).columns
    file_sizes = files.list_file_sizes(spark, path)
    splittable = {
        name: size
        for name, size in file_sizes.items()
        if _can_split(name, size, splitting)
    }
    if not splittable:
        return _read_whole_files(spark, [path], columns)
    blocks = _plan_file_blocks(spark, splittable, splitting.block_bytes).filter(
        "refusal IS NULL"
    )
    block_counts = dict(blocks.groupBy("key").count().collect())
    n_tasks = max(parallelism(spark), sum(block_counts.values()) // _BLOCKS_PER_TASK)
    records = _parse_blocks(blocks.repartition(n_tasks), columns)
    unsplit_paths = [
        _escape_glob(name) for name in file_sizes if name not in block_counts
    ]
    return (
        records.union(_read_whole_files(spark, unsplit_paths, columns))
        if unsplit_paths
        else records
    )


def _can_split(path: str, size: int, splitting: SplitConfig) -> bool:
    is_uncompressed = posixpath.splitext(path)[1] not in _COMPRESSED_EXTENSIONS
    return (
        size > splitting.above_bytes
        and is_uncompressed
        and path.startswith(_SEEKABLE_SCHEMES)
    )


def _plan_file_blocks(
    spark: SparkSession, file_sizes: dict[str, int], block_bytes: int
) -> DataFrame:
    """Return the materialized block plan, with the ``key`` and ``size`` of each block's file."""
    uris = [files.resolve(spark, path)[1].toUri().toString() for path in file_sizes]
    listing = pa.table(
        {"file": uris, "key": list(file_sizes), "size": list(file_sizes.values())}
    )
    files_df = spark.createDataFrame(listing).withColumn("bucket", lit(""))
    blocks = plan_blocks(
        files_df, max(file_sizes.values()), PlainFiles(), AnyCsv(), block_bytes
    )
    return materialize(blocks.join(files_df, "file"))


def _parse_blocks(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    contents = blocks.mapInArrow(
        _read_blocks, "file string, records_before bigint, content binary"
    )
    records = contents.select(
        "file",
        "records_before",
        posexplode(split_well_formed_records(col("content").cast("string"))),
    )
    # Wrapping the split in explode makes Spark evaluate it once per record, not once per field.
    split_df = records.select(
        _normalize_uri(col("file")),
        expr("records_before + pos AS order"),
        explode(array(split_raw_fields(col("col")))).alias("written"),
    )
    raw_fields = col("written")
    is_header = col("order") == 0
    values = [
        parse_field(get(raw_fields, i)).alias(name) for i, name in enumerate(columns)
    ]
    header_matches = array(*map(lower, values)) == lit(
        [name.lower() for name in columns]
    )
    is_valid = (F.size(raw_fields) == len(columns)) & (~is_header | header_matches)
    error_message = format_string(
        "record %s of %s does not fit the columns %s",
        "order",
        "file",
        lit(",".join(columns)),
    )
    validated_df = split_df.filter(
        when(is_valid, ~is_header).otherwise(raise_error(error_message))
    )
    return validated_df.select("file", "order", struct(*values).alias("fields"))


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block, so a task holds only one block in memory at a time."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        with PlainFiles().open(block["bucket"], block["key"], block["size"]) as file:
            content = AnyCsv().content(
                file, block["start"], block["end"], block["first_end"]
            )
        row = {
            "file": block["file"],
            "records_before": block["records_before"],
            "content": content,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_whole_files(
    spark: SparkSession, paths: list[str], columns: Sequence[str]
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in columns])
    return (
        _csv_reader(spark)
        .csv(paths, schema)
        .select(
            _normalize_uri(input_file_name()),
            monotonically_increasing_id().alias("order"),
            struct("*").alias("fields"),
        )
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Build a strict CSV reader, with a random ``nullValue`` so no real value is read as null."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**DIALECT, **strict_options, nullValue=uuid.uuid4().hex)


def _normalize_uri(uri: Column) -> Column:
    """Normalize ``:///`` to ``:/`` so both forms of a URI without a host sort the same."""
    return replace(uri, lit(":///"), lit(":/")).alias("file")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
