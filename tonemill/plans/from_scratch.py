"""End-to-end training for a corpus with no pretrained vocabulary or encoder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.models import linear
from tonemill.models.encoders import HashedEncoder
from tonemill.models.model import Model, save_model
from tonemill.models.shards import Shards
from tonemill.models.vocabulary import Vocabulary
from tonemill.operators.corpus import is_labelled, labeled_corpus
from tonemill.operators.encoding import text_vector
from tonemill.operators.sampling import TEST, TRAIN, train_test_split
from tonemill.operators.scoring import head_outputs, add_prediction_columns
from tonemill.operators.word_counts import build_vocabulary
from tonemill.plans.evaluation import write_binary_report
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import read_with_schema, repartition_small_scan


def train_from_scratch(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    label: str = "quality",
    test_share: float = 0.2,
    seed: int = 42,
    vocabulary_size: int = 2000,
    width: int = 256,
) -> DataFrame:
    """Join labels to documents, split the data, build a vocabulary, embed, and fit an SVM.

    The vocabulary and model are fitted on the train split only. Saves the model to OUTPUT/model
    and the test report to OUTPUT/evaluation. Returns each document's split (``side``), label,
    margin and prediction.
    """
    documents_df = read_with_schema(spark, documents, "documents")
    labels_df = read_with_schema(spark, labels, "labels")
    corpus = labeled_corpus(
        repartition_small_scan(documents_df, "doc_id"), labels_df, "doc_id", label
    )
    splits = train_test_split(
        materialize(corpus.filter(is_labelled())), "doc_id", test_share, seed
    )
    is_train = col("side") == TRAIN

    vocabulary = Vocabulary.from_table(
        build_vocabulary(splits.filter(is_train), vocabulary_size)
    )
    encoder = HashedEncoder.over(vocabulary, width)
    embeddings = materialize(
        splits.withColumn("features", text_vector("text", encoder)).drop("text")
    )
    with Shards.deal(embeddings.filter(is_train).drop("side"), key="doc_id") as shards:
        head, _ = linear.fit_svm(shards, encoder.width)
    save_model(spark, Model(encoder, head), f"{output}/model")

    scored = add_prediction_columns(
        embeddings, head_outputs(col("features"), head), head
    )
    write_binary_report(scored.filter(col("side") == TEST), f"{output}/evaluation")
    return scored.select("doc_id", "side", "label", "margin", "prediction")
