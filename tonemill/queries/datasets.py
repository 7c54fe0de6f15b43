"""Queries that store, export, sample and split the corpus."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from tonemill.operators import corpus, sampling
from tonemill.operators.sampling import SIDES, TRAIN
from tonemill.plans import datasets as jobs
from tonemill.plans.datasets import FULL, ORIGINS, SAMPLE, QUARANTINE
from tonemill.queries import inputs
from tonemill.sources import datasets
from tonemill.sources.objects import WorkingCopy
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import SCHEMAS, read_table, table_path


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus partitioned by split, and load its train and test splits unchanged."""
    folder = scratch_folder(spark, "corpus")
    datasets.write_partitioned_by_split(read_table(spark, data_dir, "reviews"), folder)
    splits_df = datasets.load_splits(spark, folder, SIDES, SCHEMAS["reviews"])
    return splits_df.select("review_id", "film_id", "split", "text", "label")


def labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each document's text to its quality label from the labels table."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return corpus.labeled_corpus(documents, labels, "doc_id", "quality")


def import_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the uploaded files and return the dataset with each row's source file and position."""
    folder = scratch_folder(spark, "imported")
    jobs.import_csv(
        spark, WorkingCopy(inputs.uploaded_objects(spark, data_dir)), folder
    )
    origins = spark.read.parquet(f"{folder}/{ORIGINS}")
    examples = datasets.read_labeled_csv(spark, f"{folder}/{FULL}")
    return examples.join(origins, "id").select("id", "file_id", "pos", "text", "label")


def export_split_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and test splits as CSV with 200-row samples, and read them back."""
    folder = scratch_folder(spark, "published")
    jobs.export_split_datasets(spark, table_path(data_dir, "reviews"), folder)

    def read_split(split: str) -> DataFrame:
        full_df = datasets.read_labeled_csv(spark, f"{folder}/{split}/{FULL}")
        sample_df = datasets.read_labeled_csv(spark, f"{folder}/{split}/{SAMPLE}")
        return full_df.join(
            sample_df.selectExpr("id", "true AS sampled"), "id", "left"
        ).select(
            col("id").alias("review_id"),
            lit(split).alias("split"),
            "text",
            "label",
            col("sampled").isNotNull().alias("in_sample"),
        )

    return reduce(DataFrame.union, map(read_split, SIDES))


def export_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw CSV dataset and return its 200-row sample with the full row count."""
    folder = scratch_folder(spark, "raw")
    jobs.export_raw_dataset(spark, table_path(data_dir, "reviews"), folder)
    row_count = (
        datasets.read_labeled_csv(spark, f"{folder}/{FULL}").select(count("*")).scalar()
    )
    sample_df = datasets.read_labeled_csv(spark, f"{folder}/{SAMPLE}")
    return sample_df.select(
        expr("id AS review_id"), "text", "label", row_count.alias("raw_rows")
    )


def preprocess_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw CSV dataset 80/20 into train and test, and read both splits back."""
    (raw,), folders = inputs.write_csv_datasets(spark, data_dir, TRAIN), _split_folders(
        spark
    )
    jobs.split_dataset(spark, raw, **folders, test_share=0.2)
    splits_df = union_splits(
        {split: datasets.read_labeled_csv(spark, folders[split]) for split in SIDES}
    )
    return splits_df.select("review_id", "side", "text", "label")


def preprocess_encode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and encode the raw CSV dataset, and return the stored examples from both splits."""
    (raw,), folders = inputs.write_csv_datasets(spark, data_dir, TRAIN), _split_folders(
        spark
    )
    vocabulary = table_path(data_dir, "wordpieces")
    jobs.prepare_examples(spark, raw, **folders, vocabulary=vocabulary, test_share=0.2)
    splits_df = union_splits(
        {split: datasets.read_encoded(spark, folders[split]) for split in SIDES}
    )
    return splits_df.select(
        "review_id", "side", "label", "n_tokens", "input_ids", "attention_mask"
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled review a batch and slot, in batches of 32 for train and 64 for test."""
    reviews = read_table(spark, data_dir, "reviews")
    examples = reviews.filter(corpus.is_labelled() & col("split").isin(*SIDES))
    batch_size = when(col("split") == TRAIN, 32).otherwise(64)
    ids = examples.select("review_id", "split")
    return sampling.assign_batches(ids, "review_id", batch_size, by=["split"])


def union_splits(dfs_by_split: dict[str, DataFrame]) -> DataFrame:
    """Union the splits, adding the split name as ``side`` and renaming ``id`` to ``review_id``."""
    tagged_dfs = (
        df.withColumn("side", lit(split)) for split, df in dfs_by_split.items()
    )
    return reduce(DataFrame.union, tagged_dfs).withColumnRenamed("id", "review_id")


def _split_folders(spark: SparkSession) -> dict[str, str]:
    folder = scratch_folder(spark, "sides")
    return {name: f"{folder}/{name}" for name in (*SIDES, QUARANTINE)}
