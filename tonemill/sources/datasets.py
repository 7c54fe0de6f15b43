"""Corpus readers and writers: Parquet partitioned by split, labeled CSV and encoded examples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    format_string,
    raise_error,
    size,
    when,
)

from tonemill.sources import files
from tonemill.sources.split_csv import DIALECT, SplitConfig, read_csv
from tonemill.sources.tables import overwrite_table

ENCODED_SCHEMA = "id bigint, label bigint, n_tokens int, input_ids array<bigint>, attention_mask array<int>"

# Splitting a multiline CSV file takes an extra pass, so keep each file small.
_RECORDS_PER_FILE = 200_000


def write_partitioned_by_split(corpus: DataFrame, folder: str) -> None:
    """Write a corpus partitioned by ``split`` so each split can be read independently."""
    overwrite_table(corpus, folder, partition_by="split")


def load_splits(
    spark: SparkSession, folder: str, splits: Sequence[str], schema: str
) -> DataFrame:
    """Read the given splits of a corpus. Partition pruning skips the other splits."""
    return spark.read.schema(schema).parquet(folder).filter(col("split").isin(*splits))


def write_labeled_csv(examples: DataFrame, folder: str) -> None:
    """Write ``id, label, text`` as UTF-8 CSV with a header, overwriting any existing dataset."""
    examples.select("id", "label", "text").write.options(
        **DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(
        files.check_safe_to_overwrite(examples.sparkSession, folder), mode="overwrite"
    )


def read_labeled_csv(
    spark: SparkSession, folder: str, split_config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Read a CSV dataset as ``id, label, text``, preserving the text exactly.

    Only empty, unquoted text is null; ``""``, ``NA`` and ``null`` are strings. Non-integer ids and
    labels become null. An unexpected header or a record without exactly three fields is an error.
    Large files are split across tasks.
    """
    parsed_df = read_csv(spark, folder, ["id", "label", "text"], split_config).select(
        "fields.*"
    )
    return parsed_df.selectExpr(
        "try_cast(id AS bigint)", "try_cast(label AS bigint)", "text"
    )


def read_unkeyed_csv(
    spark: SparkSession,
    path: str,
    text: str,
    label: str,
    split_config: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Read two named columns of any CSV with a header as ``label, text``.

    Each row also includes its source ``file`` and an ``order`` that increases within that file.
    """
    fields = col("fields")
    return read_csv(spark, path, splitting=split_config).select(
        "file",
        "order",
        fields[label].try_cast("bigint").alias("label"),
        fields[text].alias("text"),
    )


def write_encoded(examples: DataFrame, folder: str) -> None:
    """Overwrite the encoded dataset. ``attention_mask`` is optional for unpadded examples."""
    overwrite_table(examples.drop("truncated"), folder)


def read_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Read encoded examples. An invalid label or attention mask raises when evaluated."""

    def validate_column(name: str, is_valid: Column, message: str) -> Column:
        error = raise_error(format_string(f"example %s {message}", "id"))
        return when(is_valid, col(name)).otherwise(error)

    length = size("input_ids")
    mask = col("attention_mask")
    mask_ok = (length > 0) & (
        mask.isNull() | (size(mask) == length) & array_contains(mask, 1)
    )
    columns = {
        "label": validate_column(
            "label", col("label").isin(0, 1), "has a label other than 0 or 1"
        ),
        "input_ids": validate_column(
            "input_ids", mask_ok, "has a mask that does not fit its ids"
        ),
    }
    return spark.read.schema(ENCODED_SCHEMA).parquet(folder).withColumns(columns)
