"""Export a corpus as CSV datasets and prepare them for training.

Every job overwrites its previous output. Invalid rows are quarantined with a rejection reason.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tonemill.models.encoders import MeanEncoder
from tonemill.models.vocabulary import MAX_LENGTH, Vocabulary
from tonemill.operators import encoding, subwords, word_counts
from tonemill.operators.corpus import (
    parse_csv_files,
    rejected_examples,
    valid_examples,
    rejection_reason,
)
from tonemill.operators.joins import broadcast_or_salted_join
from tonemill.operators.ordering import Stripes, with_row_number, running_sum
from tonemill.operators.sampling import (
    SIDES,
    TEST,
    TRAIN,
    parse_test_fraction,
    sample_n,
    train_test_split,
)
from tonemill.session import run_concurrently
from tonemill.sources.datasets import (
    read_labeled_csv,
    read_unkeyed_csv,
    write_encoded,
    write_labeled_csv,
)
from tonemill.sources.objects import ADDRESS, ObjectSource
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import (
    read_with_schema,
    overwrite_table,
    repartition_small_scan,
)

FULL = "full"
SAMPLE = "sample"
QUARANTINE = "set_aside"
ORIGINS = "origins"
VOCABULARY = "vocabulary"
USAGE = "usage"

_MAX_BROADCAST_FILES = 100_000


def import_csv(
    spark: SparkSession, objects: ObjectSource, output: str, prefix: str = ""
) -> None:
    """Import CSV files that have text and label columns, but no key, as a training dataset.

    Writes the dataset to OUTPUT/full and each ID's source file and position to OUTPUT/origins.
    IDs are assigned in order of bucket, key and position, so they are deterministic for the same
    files. Malformed files, headerless files and records not labeled 0 or 1 are quarantined in
    OUTPUT/set_aside.
    """
    parsed = parse_csv_files(
        objects.scan(prefix), require_header=True, either_order=True
    )
    file_cols = [name for name in (*ADDRESS, "file_id") if name in parsed.columns]
    records = materialize(parsed).withColumn("file", struct(*file_cols))
    row_counts = records.groupBy("file").agg(count("pos").alias("size"))
    running_totals = (
        Stripes.cut(row_counts, [], ["file"])
        .with_columns(so_far=running_sum(col("size")))
        .rows
    )
    id_offsets = materialize(
        running_totals.selectExpr("file", "so_far - size AS first_id")
    )

    is_valid = col("label").isin("0", "1")
    valid_rows = broadcast_or_salted_join(
        records.filter(is_valid), id_offsets, "file", "pos", _MAX_BROADCAST_FILES
    )
    examples = valid_rows.withColumn("id", col("first_id") + col("pos"))
    reason = coalesce("problem", when(~is_valid, "invalid_label")).alias("reason")
    invalid_rows = records.select(*file_cols, "pos", "label", "text", reason).dropna(
        subset=["reason"]
    )
    run_concurrently(
        spark,
        lambda: write_labeled_csv(examples, f"{output}/{FULL}"),
        lambda: overwrite_table(
            examples.select("id", *file_cols, "pos"), f"{output}/{ORIGINS}"
        ),
        lambda: overwrite_table(invalid_rows, f"{output}/{QUARANTINE}"),
    )


def import_columns(
    spark: SparkSession,
    source: str,
    output: str,
    text: str = "text",
    label: str = "label",
) -> None:
    """Import the text and label columns of wider CSV files, assigning IDs by file and position."""
    rows = materialize(read_unkeyed_csv(spark, source, text, label))
    write_labeled_csv(with_row_number(rows, [], ["file", "order"], "id"), output)


def export_raw_dataset(
    spark: SparkSession,
    corpus: str,
    output: str,
    split: str = TRAIN,
    sample_size: int = 200,
    seed: int = 42,
) -> None:
    """Export one split as CSV to OUTPUT/full, with a sample in OUTPUT/sample."""
    reviews = read_with_schema(spark, corpus, "reviews").withColumnRenamed(
        "review_id", "id"
    )
    in_split = col("split") == split
    examples = valid_examples(reviews.filter(in_split))
    run_concurrently(
        spark,
        lambda: write_labeled_csv(
            repartition_small_scan(examples, "id"), f"{output}/{FULL}"
        ),
        lambda: write_labeled_csv(
            sample_n(examples, "id", sample_size, seed).hint("rebalance"),
            f"{output}/{SAMPLE}",
        ),
        lambda: quarantine_invalid_rows(
            reviews.filter(in_split), f"{output}/{QUARANTINE}"
        ),
    )


def export_split_datasets(
    spark: SparkSession,
    corpus: str,
    output: str,
    splits: Sequence[str] = SIDES,
    sample_size: int = 200,
    seed: int = 42,
) -> None:
    """Export full and sampled CSV datasets for each split under OUTPUT/SPLIT."""
    exports = [
        partial(
            export_raw_dataset,
            spark,
            corpus,
            f"{output}/{split}",
            split,
            sample_size,
            seed,
        )
        for split in dict.fromkeys(splits)
    ]
    run_concurrently(spark, *exports)


def split_dataset(
    spark: SparkSession,
    raw: str,
    train: str,
    test: str,
    set_aside: str,
    test_share: float = 0.3,
    seed: int = 42,
) -> None:
    """Randomly split a CSV dataset into train and test CSV datasets of exact sizes."""
    rows = materialize(read_labeled_csv(spark, raw))
    splits = train_test_split(valid_examples(rows), "id", test_share, seed)
    run_concurrently(
        spark,
        lambda: write_labeled_csv(splits.filter(col("side") == TRAIN), train),
        lambda: write_labeled_csv(splits.filter(col("side") == TEST), test),
        lambda: quarantine_invalid_rows(rows, set_aside),
    )


def prepare_examples(
    spark: SparkSession,
    raw: str,
    train: str,
    test: str,
    set_aside: str,
    vocabulary: str,
    test_share: float = 0.3,
    seed: int = 42,
    max_length: int = MAX_LENGTH,
    padded: bool = True,
) -> dict[str, int]:
    """Split a CSV dataset and write each split as token IDs padded to its longest example.

    This library's trainers do not require padding, and unpadded output is several times smaller.
    Returns the number of examples in each split.
    """
    test_fraction = parse_test_fraction(test_share)
    vocab = Vocabulary.from_table(read_with_schema(spark, vocabulary, "wordpieces"))
    encode = partial(encoding.encode, vocabulary=vocab, max_length=max_length)
    encoded, invalid_rows = parse_once(spark, raw, encode)
    splits = train_test_split(encoded, "id", test_fraction, seed)
    stats_rows = (
        splits.groupBy("side").agg(struct(count("*"), F.max("n_tokens"))).collect()
    )
    stats = dict.fromkeys(SIDES, (0, 0)) | dict(stats_rows)

    def write_split(split: str, path: str) -> None:
        examples, (_, pad_length) = (
            splits.filter(col("side") == split).drop("side"),
            stats[split],
        )
        write_encoded(
            encoding.pad_fixed(examples, vocab, pad_length) if padded else examples,
            path,
        )

    run_concurrently(
        spark,
        lambda: write_split(TRAIN, train),
        lambda: write_split(TEST, test),
        lambda: quarantine_invalid_rows(invalid_rows, set_aside),
    )
    return {f"n_{split}": n_rows for split, (n_rows, _) in stats.items()}


def build_vocabulary(
    spark: SparkSession, corpus: str, output: str, size: int = 2000, split: str = TRAIN
) -> None:
    """Build and save a tokenizer vocabulary from the texts of one split."""
    texts = repartition_small_scan(
        read_with_schema(spark, corpus, "reviews"), "review_id"
    ).filter(col("split") == split)
    overwrite_table(word_counts.build_vocabulary(texts, size), output)


def learn_vocabulary(
    spark: SparkSession,
    corpus: str,
    output: str,
    size: int = 8000,
    split: str = TRAIN,
    growth: float = subwords.GROWTH_RATE,
) -> None:
    """Learn a subword vocabulary from one split, so that rare words need only a few tokens.

    Writes the tokenizer vocabulary to OUTPUT/vocabulary and the split's token counts to
    OUTPUT/usage.
    """
    texts = repartition_small_scan(
        read_with_schema(spark, corpus, "reviews"), "review_id"
    ).filter(col("split") == split)
    overwrite_table(
        subwords.learn_subwords(texts, size, growth), f"{output}/{VOCABULARY}"
    )
    tokens = read_with_schema(spark, f"{output}/{VOCABULARY}", "wordpieces")
    overwrite_table(subwords.count_token_usage(texts, tokens), f"{output}/{USAGE}")


def embed_corpus(
    spark: SparkSession, corpus: str, wordpieces: str, output: str
) -> None:
    """Embed every text with the frozen encoder and write a ``review_id, features`` table."""
    encoder = MeanEncoder.from_table(read_with_schema(spark, wordpieces, "wordpieces"))
    texts = repartition_small_scan(
        read_with_schema(spark, corpus, "reviews"), "review_id"
    ).dropna(subset=["text"])
    embeddings = texts.select(
        "review_id", encoding.text_vector("text", encoder).alias("features")
    )
    overwrite_table(embeddings, output)


def parse_once(
    spark: SparkSession, dataset: str, prepare: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Scan a CSV dataset once and return its prepared valid rows and unmodified invalid rows.

    ``prepare`` must replace the nullable ``text`` column with derived columns and preserve all
    other columns.
    """
    invalid_record = when(rejection_reason().isNotNull(), struct("id", "label", "text"))
    prepared = materialize(
        prepare(read_labeled_csv(spark, dataset).withColumn("unusable", invalid_record))
    )
    is_valid = col("unusable").isNull()
    return prepared.filter(is_valid).drop("unusable"), prepared.filter(
        ~is_valid
    ).select("unusable.*")


def quarantine_invalid_rows(rows: DataFrame, path: str) -> None:
    """Write invalid rows to a quarantine table for later inspection."""
    overwrite_table(rejected_examples(rows).hint("rebalance"), path)
