"""Load the tables of a data directory as inputs for operators and jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.models.encoders import MeanEncoder
from tonemill.models.model import Head, Model, load_head, load_heads, save_model
from tonemill.models.vocabulary import Vocabulary
from tonemill.operators import encoding
from tonemill.operators.corpus import valid_examples
from tonemill.session import run_concurrently
from tonemill.sources.datasets import write_encoded, write_labeled_csv
from tonemill.sources.objects import ObjectTable
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import read_table, repartition_small_scan, table_path

MAIN_CLASSIFIER = "classifier-main"
MAIN_SVM = "svm-main"
MAIN_GROUP = "sentiment-main"


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the pretrained vocabulary."""
    return Vocabulary.from_table(read_table(spark, data_dir, "wordpieces"))


def encoder(spark: SparkSession, data_dir: str) -> MeanEncoder:
    """Load the frozen pretrained encoder."""
    return MeanEncoder.from_table(read_table(spark, data_dir, "wordpieces"))


def heads(spark: SparkSession, data_dir: str, *families: str) -> dict[str, Head]:
    """Load the model heads of the given families, keyed by model name."""
    heads_df = read_table(spark, data_dir, "model_heads")
    return load_heads(heads_df.filter(col("family").isin(*families)))


def model(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Build a model from the frozen encoder and the named head."""
    heads_df = read_table(spark, data_dir, "model_heads")
    components = run_concurrently(
        spark, partial(encoder, spark, data_dir), partial(load_head, heads_df, name)
    )
    return Model(*components)


def export_model(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export the named head as a self-contained model and return its directory."""
    model_dir = scratch_folder(spark, "model")
    save_model(spark, model(spark, data_dir, name), model_dir)
    return model_dir


def uploaded_objects(spark: SparkSession, data_dir: str) -> ObjectTable:
    """Return the uploaded files in ``batch_files`` as an object table."""
    return ObjectTable(spark, table_path(data_dir, "batch_files"))


def read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``review_id, text`` for every review with non-null text."""
    texts_df = (
        read_table(spark, data_dir, "reviews").select("review_id", "text").dropna()
    )
    return repartition_small_scan(texts_df, "review_id")


def read_labelled_reviews(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read ``id, label, text`` for the labelled reviews in a split."""
    reviews_df = read_table(spark, data_dir, "reviews").withColumnRenamed(
        "review_id", "id"
    )
    return repartition_small_scan(
        valid_examples(reviews_df.filter(col("split") == split)), "id"
    )


def write_csv_datasets(spark: SparkSession, data_dir: str, *splits: str) -> list[str]:
    """Write each split's labelled reviews as CSV and return the output directories."""

    def write_split(split: str) -> str:
        output_dir = scratch_folder(spark, "csv")
        write_labeled_csv(read_labelled_reviews(spark, data_dir, split), output_dir)
        return output_dir

    return run_concurrently(spark, *(partial(write_split, split) for split in splits))


def write_encoded_datasets(
    spark: SparkSession, data_dir: str, *splits: str, padded: bool = False
) -> list[str]:
    """Encode and write each split's labelled reviews, and return the output directories."""
    vocab = vocabulary(spark, data_dir)

    def write_split(split: str) -> str:
        output_dir = scratch_folder(spark, "examples")
        encoded_df = encoding.encode(
            read_labelled_reviews(spark, data_dir, split), vocab
        )
        write_encoded(
            encoding.pad_fixed(encoded_df, vocab) if padded else encoded_df, output_dir
        )
        return output_dir

    return run_concurrently(spark, *(partial(write_split, split) for split in splits))
