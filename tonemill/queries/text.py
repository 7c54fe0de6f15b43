"""Queries that build vocabularies, token IDs and embeddings from the reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tonemill.models.encoders import attention_layer
from tonemill.operators import encoding, word_counts
from tonemill.operators.sampling import TRAIN
from tonemill.plans import datasets as jobs
from tonemill.queries import inputs
from tonemill.sources.scratch import scratch_folder
from tonemill.sources.tables import read_table, repartition_small_scan, table_path


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a vocabulary of the 2,000 most frequent training words and all characters."""
    output_dir = scratch_folder(spark, "vocabulary")
    jobs.build_vocabulary(spark, table_path(data_dir, "reviews"), output_dir)
    return spark.read.schema(
        "token_id bigint, token string, occurrences bigint"
    ).parquet(output_dir)


def learn_subword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save 8,000 subwords from the training texts, and return per-token usage counts."""
    output_dir = scratch_folder(spark, "vocabulary")
    jobs.learn_vocabulary(spark, table_path(data_dir, "reviews"), output_dir)
    return spark.read.parquet(f"{output_dir}/{jobs.USAGE}")


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2,000 most frequent training words using bounded-size sketches."""
    reviews_df = repartition_small_scan(
        read_table(spark, data_dir, "reviews"), "review_id"
    )
    counts_df = word_counts.approx_word_counts(reviews_df.filter(col("split") == TRAIN))
    return word_counts.most_frequent(counts_df, 2000)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into uncased subword IDs, without truncation."""
    token_ids = encoding.token_ids("text", inputs.vocabulary(spark, data_dir))
    tokenized_df = inputs.read_review_texts(spark, data_dir).select(
        "review_id", token_ids.alias("token_ids")
    )
    return tokenized_df.withColumn("n_tokens", size("token_ids"))


def encode_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as exactly 512 token IDs, with an attention mask and a truncation flag."""
    vocab = inputs.vocabulary(spark, data_dir)
    encoded_df = encoding.encode(inputs.read_review_texts(spark, data_dir), vocab)
    padded_df = encoding.pad_fixed(encoded_df, vocab)
    return padded_df.select("review_id", "input_ids", "attention_mask", "truncated")


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each review with the frozen encoder, then write and return the embeddings."""
    output_dir = scratch_folder(spark, "vectors")
    reviews_path = table_path(data_dir, "reviews")
    wordpieces_path = table_path(data_dir, "wordpieces")
    jobs.embed_corpus(spark, reviews_path, wordpieces_path, output_dir)
    return spark.read.schema("review_id bigint, features array<double>").parquet(
        output_dir
    )


def embed_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's first-token hidden state from a custom encoder (one attention layer)."""
    encoder = inputs.encoder(spark, data_dir)
    hidden_state = encoding.first_token_state(
        "text", encoder.vocabulary, lambda: attention_layer(encoder)
    )
    return inputs.read_review_texts(spark, data_dir).select(
        "review_id", hidden_state.alias("features")
    )
