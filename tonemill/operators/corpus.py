"""Filter a corpus to valid training examples and parse texts from files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    is_valid_utf8,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from tonemill.functions import csv_text
from tonemill.functions.text import decode_file_text

_INTEGER = r"\A-?[0-9]{1,18}\z"


def is_labelled() -> Column:
    """Check that a row has a non-null (possibly empty) ``text`` and a ``label`` of 0 or 1."""
    return col("text").isNotNull() & col("label").isin(0, 1)


def valid_examples(df: DataFrame) -> DataFrame:
    """Return ``id, label, text`` for the labelled rows that have a non-null id."""
    return df.filter(col("id").isNotNull() & is_labelled()).select(
        "id", "label", "text"
    )


def rejection_reason() -> Column:
    """Return the reason an ``id, label, text`` row fails validation, or null if it is valid."""
    return (
        when(col("id").isNull(), "no_id")
        .when(col("text").isNull(), "no_text")
        .when(~is_labelled().eqNullSafe(True), "invalid_label")
    )


def rejected_examples(df: DataFrame) -> DataFrame:
    """Return the invalid rows with all their columns and a rejection ``reason``."""
    return df.withColumn("reason", rejection_reason()).filter(col("reason").isNotNull())


def labeled_corpus(
    texts: DataFrame, labels: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    """Inner-join texts to their labels. ``join_key`` must be unique on both sides."""
    non_null_labels = labels.select(
        join_key, col(label_col).cast("bigint").alias("label")
    ).dropna()
    return texts.select(join_key, "text").dropna().join(non_null_labels, join_key)


def ensure_utf8(files: DataFrame) -> DataFrame:
    """Replace ``content`` with decoded ``text`` and a ``was_valid`` flag, repairing bad UTF-8."""
    content = col("content")
    columns = {
        "was_valid": is_valid_utf8(content.cast("string")),
        "text": decode_file_text(content),
    }
    return files.withColumns(columns).drop("content")


def parse_csv_files(
    files: DataFrame, require_header: bool = False, either_order: bool = False
) -> DataFrame:
    """Parse CSV ``content`` (whole files or blocks) into one ``pos, label, text`` row per record.

    ``label`` is the raw first field, or the second if ``either_order`` is set and the header is
    ``text,label``. Headers are skipped. To account for every file in one pass, a file without
    records yields one row with a null ``pos``. Its ``problem`` describes the error, or is null if
    the file is just empty. An existing ``problem`` value in the input takes precedence.
    """
    records = col("_records")
    record = col("_record")
    offset = col("records_before") if "records_before" in files.columns else lit(0)
    is_swapped = lit(either_order) & csv_text.has_header(records, "text", "label")
    has_header = is_swapped | csv_text.has_header(records)
    error = coalesce(
        *(name for name in ("problem", "refusal") if name in files.columns),
        when(records.isNull(), "missing_object"),
        csv_text.detect_csv_error(records),
        when(lit(require_header) & ~has_header, "no_header"),
    )
    # Every block after the first starts with a copy of the file's first record, header or not.
    data = when(
        has_header | (offset > 0), F.slice(records, 2, size(records))
    ).otherwise(records)
    first_pos = greatest(offset - has_header.cast("int"), lit(0)).cast("bigint")
    first = csv_text.first_field(record)
    second = csv_text.second_field(record)
    fields = {
        "pos": col("_first_pos") + col("pos"),
        "label": when(col("_swapped"), second).otherwise(first),
        "text": when(col("_swapped"), first).otherwise(second),
    }
    return (
        files.withColumn(
            "_records", csv_text.split_csv_records(decode_file_text(col("content")))
        )
        .withColumns(
            {"problem": error, "_first_pos": first_pos, "_swapped": is_swapped}
        )
        .select(
            "*", posexplode_outer(when(isnull("problem"), data)).alias("pos", "_record")
        )
        .withColumns(fields)
        .drop("content", "records_before", "refusal")
        .drop("_records", "_record", "_first_pos", "_swapped")
    )


def parse_integer_label(field: Column) -> Column:
    """Cast a label to bigint if it is an integer literal, else null. Whitespace is not trimmed."""
    return when(field.rlike(_INTEGER), field.try_cast("bigint"))
